"""Streaming jobs over the tables of a data folder.

Each job watches its table as a stream of files, runs until it has caught
up (``availableNow``) with its checkpoint and state under a fresh folder in
the session's shared folder, and returns the current result.  Run again
with the same ``work`` folder, a job resumes from its checkpoint and only
reads files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.plans import reference_sql
from ledgerlark.session import fresh_path
from ledgerlark.sources.tables import read_table, table_path
from ledgerlark.streaming import closing, ingest, monitors
from ledgerlark.streaming.changelog import table_glob


def stream_ingest_landing(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Landing lines ingested as they arrive into the raw stage table."""
    work = work or fresh_path(spark, "stream_ingest")
    return ingest.ingest_stream(spark, table_glob(table_path(folder, "landing_lines")), work)


def stream_audit_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The sixteen audit checks kept current as raw rows arrive."""
    work = work or fresh_path(spark, "stream_audit")
    return monitors.audit_counts(spark, table_glob(table_path(folder, "raw_sale_rows")), work)


def stream_duplicate_orders(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Alerts for order numbers seen on more than one raw row."""
    work = work or fresh_path(spark, "stream_duplicates")
    return monitors.duplicate_orders(spark, table_glob(table_path(folder, "raw_sale_rows")), work)


def stream_daily_raw_revenue(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per-order-day rows and recorded revenue, late rows included."""
    work = work or fresh_path(spark, "stream_daily")
    return monitors.daily_raw_revenue(spark, table_glob(table_path(folder, "raw_sale_rows")), work)


def stream_region_revenue(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Revenue and profit per region kept current as facts arrive."""
    work = work or fresh_path(spark, "stream_region")
    regions = read_table(spark, folder, "wh_dim_region")
    return monitors.region_revenue(spark, table_glob(table_path(folder, "wh_fact_sales")), regions, work)


def closed_delivery_days(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final lines and recorded revenue of every delivery day that later files have closed."""
    work = work or fresh_path(spark, "stream_closing")
    return closing.close_delivery_days(spark, table_glob(table_path(folder, "raw_sale_rows")), work)


# Reference SQL (DuckDB, tables registered as views): the result each stream
# must reach once every file has arrived, whatever the batching.
_R = reference_sql

STREAM_DUPLICATE_ORDERS_SQL = f"""
SELECT k AS order_key, CAST(count(*) AS BIGINT) AS rows, min(src_file) AS first_file, max(src_file) AS last_file
FROM (SELECT *, {_R.order_key('Order_ID')} AS k FROM raw_sale_rows) GROUP BY k HAVING count(*) > 1"""

STREAM_DAILY_RAW_REVENUE_SQL = f"""
WITH r AS (SELECT {_R.order_date('Order_Date')} AS order_date, {_R.num('Revenue')} AS v FROM raw_sale_rows)
SELECT order_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(v) AS BIGINT) AS revenue_rows,
       CAST(sum(CAST(v AS DECIMAL(38,12))) AS DOUBLE) AS revenue
FROM r WHERE order_date IS NOT NULL GROUP BY order_date"""

CLOSED_DELIVERY_DAYS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (src_file, line_no) make_date(CAST(p[1] AS INT), CAST(p[2] AS INT), CAST(p[3] AS INT)) AS delivery_day, {_R.num('Revenue')} AS v
  FROM (SELECT *, regexp_extract_all(src_file, '[0-9]+') AS p FROM raw_sale_rows))
SELECT delivery_day, count(*) AS lines, CAST(sum(CAST(v AS DECIMAL(38,12))) AS DOUBLE) AS revenue
FROM r WHERE delivery_day < (SELECT max(delivery_day) FROM r) GROUP BY delivery_day"""
