"""Streaming monitors over arriving sale rows and facts.

Each monitor is a Structured Streaming aggregation whose state lives in the
query's checkpoint; updated keys go to an exactly-once changelog (see
``changelog``).  No watermark is set: late rows (up to a year after the
order) must still update old days, and every aggregate's key space is
bounded by the calendar, the regions or the orders themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark import sales
from ledgerlark.functions.dates import parse_order_date
from ledgerlark.functions.money import money_total
from ledgerlark.functions.numbers import order_key, parse_number
from ledgerlark.operators.quality import audit_from_key_counts, audit_key_counts
from ledgerlark.streaming.changelog import changelog_writer, latest_per_key, run_until_caught_up

RAW_STREAM_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in sales.RAW_FIELDS])


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Watch ``source`` for new Parquet files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# Keyed state (one entry per order number) can outgrow executor memory, so
# streaming aggregations keep it in RocksDB, spilling to local disk and
# checkpointing to the shared folder.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

# To report how many keys the state has, RocksDB looks up each key again before it
# writes or removes it.  No job reads that figure.
COUNT_STATE_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Choose that state store and leave its keys uncounted, unless the session says otherwise."""
    for key, value in ((STATE_STORE_KEY, STATE_STORE), (COUNT_STATE_KEY, "false")):
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def _run(stream: DataFrame, work: str, name: str, keys: list[str]) -> None:
    keep_state_on_disk(stream.sparkSession)
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", f"{work}/checkpoint")
             .foreachBatch(changelog_writer(f"{work}/changes", keys))
             .trigger(availableNow=True)
             .queryName(f"{name}_{abs(hash(work)) % 10_000_000}")
             .start())
    run_until_caught_up(query)


def audit_counts(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """The sixteen audit checks over every raw row that has arrived.

    State: rows and check hits per order key, so order numbers repeated in
    different batches still count as duplicates.
    """
    _run(audit_key_counts(read_stream(spark, source, RAW_STREAM_SCHEMA, files_per_batch)), work, "audit_counts", ["_key"])
    return audit_from_key_counts(latest_per_key(spark, f"{work}/changes", ["_key"]))


def duplicate_orders(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Order keys seen on more than one row, with the first and last file."""
    stream = read_stream(spark, source, RAW_STREAM_SCHEMA, files_per_batch)
    per_key = (stream.groupBy(order_key("Order_ID").alias("order_key"))
               .agg(F.count(F.lit(1)).alias("rows"), F.min("src_file").alias("first_file"),
                    F.max("src_file").alias("last_file")))
    _run(per_key, work, "duplicate_orders", ["order_key"])
    return latest_per_key(spark, f"{work}/changes", ["order_key"]).where(F.col("rows") > 1)


# Recorded revenue is summed exactly where this decimal holds it whole; values
# beyond it (1e30, 1e-13) are summed apart as doubles, so none is lost.
REVENUE_DECIMAL = "decimal(38,12)"
LARGEST_EXACT = 1e14


def decimal_part(value: str) -> tuple[Column, Column]:
    """A recorded revenue as a decimal if one holds it whole, else as a double; the other is null."""
    exact = F.when(F.abs(F.col(value)) < LARGEST_EXACT, F.col(value)).cast(REVENUE_DECIMAL)
    held = F.coalesce(exact.cast("double") == F.col(value), F.lit(False))
    return F.when(held, exact), F.when(~held, F.col(value))


def recorded_total(exact: str, rest: str) -> Column:
    """The sum of both parts; null if neither has a value."""
    whole = F.col(exact).cast("double")
    return F.coalesce(whole + F.col(rest), whole, F.col(rest))


def daily_raw_revenue(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows and recorded revenue per order day; late rows update old days."""
    stream = read_stream(spark, source, RAW_STREAM_SCHEMA, files_per_batch)
    exact, rest = decimal_part("_value")
    per_day = (stream.select(parse_order_date("Order_Date").alias("order_date"), parse_number("Revenue").alias("_value"))
               .select("order_date", "_value", exact.alias("_rev"), rest.alias("_rest"))
               .where(F.col("order_date").isNotNull())
               .groupBy("order_date")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("_value").alias("revenue_rows"),
                    F.sum("_rev").alias("_sum"), F.sum("_rest").alias("_rest")))
    _run(per_day, work, "daily_raw_revenue", ["order_date"])
    latest = latest_per_key(spark, f"{work}/changes", ["order_date"])
    return latest.select("order_date", "rows", "revenue_rows", recorded_total("_sum", "_rest").alias("revenue"))


FACT_STREAM_SCHEMA = T.StructType([
    T.StructField(c, T.LongType()) for c in ("Sales_ID", "Order_ID", "Product_ID", "Region_ID",
                                             "Channel_ID", "Date_ID")
] + [T.StructField(c, T.DoubleType()) for c in ("Units_Sold", "MRP", "Discount_Applied",
                                                "Calculated_Revenue", "Profit")])


def region_revenue(spark: SparkSession, source: str, regions: DataFrame, work: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Revenue, profit and lines per region while facts arrive.

    The region dimension is static and small; each micro-batch of facts
    joins it (a stream-static join) before the stateful aggregation.
    """
    facts = read_stream(spark, source, FACT_STREAM_SCHEMA, files_per_batch)
    per_region = (facts.join(regions.select("Region_ID", "Region"), "Region_ID")
                  .groupBy("Region")
                  .agg(money_total("Calculated_Revenue").alias("_rev"), money_total("Profit").alias("_profit"),
                       F.count(F.lit(1)).alias("lines")))
    _run(per_region, work, "region_revenue", ["Region"])
    latest = latest_per_key(spark, f"{work}/changes", ["Region"])
    return latest.select("Region", F.col("_rev").cast("double").alias("revenue"),
                         F.col("_profit").cast("double").alias("profit"), "lines")
