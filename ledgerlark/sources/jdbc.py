"""JDBC readers and writers for an external warehouse database.

Reads are split into parallel range queries on a numeric column; writes
replace whole tables.  Connection details always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table (or ``(SELECT ...) alias``) in parallel ranges of a numeric column.

    Without a partition column the read is a single query, which suits only
    small tables such as dimensions.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, num_partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``table`` (schema-qualified names allowed).

    By default the table must be new; ``mode="append"`` adds rows.
    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
