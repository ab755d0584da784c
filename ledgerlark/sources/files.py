"""CSV and Parquet readers and writers for sale files, stage tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How reports write a missing value, so that it differs from an empty text.
NULL_TEXT = r"\N"

# Options that make a CSV round trip keep values as they are: quotes are
# escaped by doubling and padding is kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NULL_TEXT,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a new CSV folder with a header; reports go to one file.

    The folder must not exist: nothing is overwritten.  To replace a report
    that readers use, publish it as a new version (``sources.publish``).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             never_null: tuple[str, ...] = ()) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with a known schema.

    Missing values, empty texts and line breaks come back as they were.  Text
    columns named in ``never_null`` are read as "" where a file from another
    writer leaves them out.
    """
    df = (spark.read.options(**CSV_READ_OPTIONS).options(nullValue=NULL_TEXT, emptyValue="", multiLine="true")
          .schema(schema).csv(path))
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in never_null}) if never_null else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet stage table (the folder must not exist)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Create the catalog table ``name`` (Parquet in the warehouse folder).

    The table must not exist yet; a run names its own stage tables.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the catalog table an earlier stage saved."""
    return spark.table(name)
