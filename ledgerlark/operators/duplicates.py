"""Repeated order numbers and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.numbers import order_key
from ledgerlark.session import materialize


def with_order_key(df: DataFrame, source: str = "Order_ID", name: str = "order_key") -> DataFrame:
    """Add the order key of each row (see :func:`order_key`)."""
    return df.withColumn(name, order_key(source))


def flag_duplicate_keys(df: DataFrame, key: str, count_name: str = "order_rows",
                        flag_name: str = "Duplicate_Order_ID") -> DataFrame:
    """Add the number of rows sharing each row's key and a repeat flag.

    The counts are a partial aggregation (combined on the map side), not a
    window, which would put every row of a hot key in one task.  Only repeated
    keys are stored and joined back: while they are few, the planner sends them
    to the rows instead of moving every row.  Null keys count as one key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    repeated = materialize(counts.where(F.col(count_name) > 1), "repeated-keys")
    joined = df.alias("_rows").join(repeated.alias("_counts"),
                                    F.col(f"_rows.{key}").eqNullSafe(F.col(f"_counts.{key}")), "left")
    count = F.col(f"_counts.{count_name}")
    return joined.select(*[F.col(f"_rows.{c}") for c in df.columns],
                         F.coalesce(count, F.lit(1)).cast("long").alias(count_name), count.isNotNull().alias(flag_name))


def duplicate_counts(df: DataFrame, key: str, fields=sales.RAW_FIELDS) -> DataFrame:
    """One row: rows, surplus key repeats, rows sharing a key, repeated records.

    surplus_order_rows = rows - distinct keys (null is one key);
    member_order_rows = rows whose key occurs more than once;
    duplicate_full_rows = rows - distinct tuples of ``fields``.

    ``key`` must be a function of ``fields`` (the order key is derived from
    Order_ID).  Rows are counted per record, then per key, then overall:
    three partial aggregations and no join.
    """
    per_record = df.groupBy(*fields, key).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_record.groupBy(key).agg(F.sum("_rows").alias("_rows"),
                                          F.count(F.lit(1)).alias("_records"))
    rows = F.coalesce(F.sum("_rows"), F.lit(0))
    return per_key.agg(
        rows.cast("long").alias("rows"),
        (rows - F.count(F.lit(1))).cast("long").alias("surplus_order_rows"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("long")
        .alias("member_order_rows"),
        (rows - F.coalesce(F.sum("_records"), F.lit(0))).cast("long").alias("duplicate_full_rows"),
    )
