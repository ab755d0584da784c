"""Final revenue per delivery day, published once later files have arrived.

A delivery day closes when a row of a later one has been taken.  Spark's
watermark does the waiting: it closes days, drops copies of rows already
counted and forgets the state of closed days.  Rows that still arrive for a closed
day never reach the sums; they are set aside in a table of late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark import sales
from ledgerlark.functions.dates import drop_date
from ledgerlark.functions.numbers import parse_number
from ledgerlark.session import materialize
from ledgerlark.streaming.changelog import BATCH, read_batch, read_changelog, run_until_caught_up, write_batch
from ledgerlark.streaming.monitors import (RAW_STREAM_SCHEMA, decimal_part, keep_state_on_disk, read_stream, recorded_total)

DAY_SECONDS = 86_400
LATEST_SCHEMA = T.StructType([T.StructField("latest", T.DateType())])


def _closed_days(rows: DataFrame) -> DataFrame:
    """Lines and recorded revenue of each day, once the watermark has passed it."""
    exact, rest = decimal_part("_value")
    # A row's time is noon of its day and the watermark keeps half a day behind, so
    # it stands between the latest day and the days before it.
    noon = F.timestamp_seconds(F.datediff("delivery_day", F.lit("1970-01-01").cast("date")).cast("long") * DAY_SECONDS + DAY_SECONDS // 2)
    return (rows.select("delivery_day", *sales.LINEAGE, parse_number("Revenue").alias("_value"), noon.alias("_noon"))
            .withWatermark("_noon", "12 hours").dropDuplicates([*sales.LINEAGE, "_noon"])
            .groupBy(F.window("_noon", "1 day"), "delivery_day")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(exact).alias("_sum"), F.sum(rest).alias("_rest"))
            .select("delivery_day", "lines", recorded_total("_sum", "_rest").alias("revenue")))


def _write(work: str):
    """Write what a batch closed, its late rows, and the latest day it has seen."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(batch.sparkSession, f"{work}/latest", batch_id - 1, LATEST_SCHEMA).first()["latest"] if batch_id else None
        late = F.col("delivery_day").isNull() | F.coalesce(F.col("delivery_day") < F.lit(before).cast("date"), F.lit(False))
        # Rows in time are only needed for their day.
        held = materialize(batch.withColumn("_row", F.when(late, F.col("_row"))), "delivery-batch")
        rows = held.where("lines IS NULL")
        latest = rows.agg(F.greatest(F.max("delivery_day"), F.lit(before).cast("date")).alias("latest"))
        write_batch(held.where("lines IS NOT NULL").select("delivery_day", "lines", "revenue"), f"{work}/closed", batch_id)
        write_batch(rows.where(late).select("delivery_day", "_row.*"), f"{work}/late", batch_id)
        write_batch(latest, f"{work}/latest", batch_id)
    return handle


def close_delivery_days(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Take the raw rows that have arrived under ``source``; return every closed day so far.

    One row per delivery day but the latest: ``delivery_day, lines, revenue``.  Copies of
    a row (same file and line) count once.  A day's row is written once and never
    changes; :func:`late_rows` has what came too late for it.  Run again with the same
    ``work`` folder, the job resumes where it stopped.
    """
    keep_state_on_disk(spark)
    raw = read_stream(spark, source, RAW_STREAM_SCHEMA, files_per_batch).withColumn("delivery_day", drop_date("src_file"))
    closed = _closed_days(raw).withColumn("_row", F.lit(None).cast(RAW_STREAM_SCHEMA))
    rows = raw.select("delivery_day", F.lit(None).cast("long").alias("lines"), F.lit(None).cast("double").alias("revenue"),
                      F.struct(*RAW_STREAM_SCHEMA.names).alias("_row"))
    query = (closed.unionByName(rows).writeStream.outputMode("append").option("checkpointLocation", f"{work}/checkpoint")
             .foreachBatch(_write(work)).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_changelog(spark, f"{work}/closed").drop(BATCH)


def late_rows(spark: SparkSession, work: str) -> DataFrame:
    """Rows that arrived after their delivery day had closed, and rows whose path names no day."""
    return read_changelog(spark, f"{work}/late").drop(BATCH)
