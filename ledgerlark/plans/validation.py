"""Rule jobs: rejection reasons, warnings and status, and quality trends.

The ``*_raw`` jobs apply the rules to typed but unrepaired raw rows, which
shows what each feed would lose before any repair; ``validate_sales`` applies
them to the cleaned table, as the sales job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.dates import drop_date, parse_order_date
from ledgerlark.functions.numbers import order_key, parse_number
from ledgerlark.operators import quality, rules, stages
from ledgerlark.operators.duplicates import flag_duplicate_keys
from ledgerlark.operators.reconcile import calculated_revenue
from ledgerlark.plans import reference_sql
from ledgerlark.plans.cleaning import raw_rows
from ledgerlark.session import fresh_path, materialize

LINEAGE = list(sales.LINEAGE)


def raw_with_status(raw: DataFrame) -> DataFrame:
    """Rejection reason, warning and status of each unrepaired raw row.

    Keeps the lineage columns and the parsed Order_Date.
    """
    typed = (raw.select(*LINEAGE, "Order_ID", "Units_Sold", "MRP", "Discount_Applied", "Order_Date")
             .withColumns({c: parse_number(c) for c in ("Units_Sold", "MRP", "Discount_Applied")})
             .withColumn("Order_Date", parse_order_date("Order_Date"))
             .withColumn("order_key", order_key("Order_ID"))
             .withColumn("Calculated_Revenue", calculated_revenue()))
    flagged = flag_duplicate_keys(typed, "order_key")
    return (flagged.withColumns({"rejection_reason": rules.rejection_reason(),
                                 "warning_reason": rules.warning_reason()})
            .withColumn("Record_Status", rules.record_status()))


def rejection_rules_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The rejection reasons of each unrepaired raw row ("" when none)."""
    raw = raw_rows(spark, folder).select(*LINEAGE, "Units_Sold", "MRP", "Discount_Applied", "Order_Date")
    typed = (raw.withColumns({c: parse_number(c) for c in ("Units_Sold", "MRP", "Discount_Applied")})
             .withColumn("Order_Date", parse_order_date("Order_Date"))
             .withColumn("Calculated_Revenue", calculated_revenue()))
    return typed.select(*LINEAGE, rules.rejection_reason().alias("rejection_reason"))


def flag_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose order number is used on more than one row, with the group size."""
    keyed = raw_rows(spark, folder).select(*LINEAGE, order_key("Order_ID").alias("order_key"))
    flagged = flag_duplicate_keys(keyed, "order_key")
    return flagged.select(*LINEAGE, "order_rows", "Duplicate_Order_ID",
                          rules.warning_reason().alias("warning_reason"))


def record_status_raw(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Sort unrepaired rows into Valid, Warning and Rejected.

    The rows are written once, partitioned by status, so the three sets are
    disjoint folders of one table; the result is read back from there.
    """
    out_path = out_path or fresh_path(spark, "record_status")
    status = raw_with_status(raw_rows(spark, folder)).select(
        *LINEAGE, "rejection_reason", "warning_reason", "Record_Status")
    rules.write_by_status(status, out_path)
    return spark.read.parquet(out_path).select(*LINEAGE, "rejection_reason", "warning_reason", "Record_Status")


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per whole rejection-reason string, most frequent first."""
    return quality.reason_counts(rejection_rules_raw(spark, folder))


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, warned and rejected rows per delivered file."""
    status = raw_with_status(raw_rows(spark, folder))
    s = F.col("Record_Status")
    return (status.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(s == sales.VALID).alias("valid_rows"),
                 F.count_if(s == sales.WARNING).alias("warning_rows"),
                 F.count_if(s == sales.REJECTED).alias("rejected_rows"))
            .select("src_file", drop_date("src_file").alias("drop_date"), "rows", "valid_rows",
                    "warning_rows", "rejected_rows",
                    (F.col("rejected_rows") * 100.0 / F.col("rows")).alias("rejected_pct")))


def monthly_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rejected rows per order month; rows without a date form one month."""
    status = raw_with_status(raw_rows(spark, folder))
    s = F.col("Record_Status")
    return (status.groupBy(F.trunc("Order_Date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(s == sales.REJECTED).alias("rejected_rows"),
                 F.count_if(s == sales.WARNING).alias("warning_rows"))
            .withColumn("rejected_pct", F.col("rejected_rows") * 100.0 / F.col("rows"))
            .orderBy(F.col("order_month").asc_nulls_last()))


LATE_AFTER_DAYS = 30


def late_rows_by_file(spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files holding rows that arrived more than ``late_after_days`` after the order."""
    rows = raw_rows(spark, folder).select(
        "src_file", drop_date("src_file").alias("drop_date"),
        parse_order_date("Order_Date").alias("order_date"))
    lag = F.datediff("drop_date", "order_date")
    return (rows.groupBy("src_file", "drop_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > late_after_days).alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days"))
            .where(F.col("late_rows") > 0))


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with reasons, notes, flags and Record_Status (30 columns)."""
    return stages.validate(materialize(stages.clean(raw_rows(spark, folder)), "cleaned")).select(
        *sales.CLEANED_COLUMNS, *sales.VALIDATION_COLUMNS)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seventeen (Metric, Count) rows over the validated rows."""
    return quality.validation_report(stages.validate(materialize(stages.clean(raw_rows(spark, folder)), "cleaned")))


# Reference SQL (DuckDB, tables registered as views) for the jobs above.
_R = reference_sql

REJECTION_RULES_RAW_SQL = f"WITH {_R.RAW_STATUS_CTE} SELECT src_file, line_no, rejection_reason FROM ruled"

FLAG_DUPLICATE_ORDERS_SQL = f"""
WITH {_R.RAW_STATUS_CTE}
SELECT src_file, line_no, CAST(order_rows AS BIGINT) AS order_rows, order_rows > 1 AS Duplicate_Order_ID,
       warning_reason FROM ruled"""

RECORD_STATUS_RAW_SQL = f"""
WITH {_R.RAW_STATUS_CTE}
SELECT src_file, line_no, rejection_reason, warning_reason, Record_Status FROM ruled"""

REJECTION_REASON_COUNTS_SQL = f"""
WITH {_R.RAW_STATUS_CTE}
SELECT rejection_reason, CAST(count(*) AS BIGINT) AS rows FROM ruled WHERE rejection_reason <> ''
GROUP BY rejection_reason ORDER BY rows DESC, rejection_reason"""

_DROP = ("make_date(CAST(regexp_extract(src_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 2) AS INTEGER), "
         "CAST(regexp_extract(src_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 3) AS INTEGER), "
         "CAST(regexp_extract(src_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$', 4) AS INTEGER))")

QUALITY_BY_FILE_SQL = f"""
WITH {_R.RAW_STATUS_CTE}
SELECT src_file, {_DROP} AS drop_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(Record_Status = 'Valid') AS BIGINT) AS valid_rows,
       CAST(count_if(Record_Status = 'Warning') AS BIGINT) AS warning_rows,
       CAST(count_if(Record_Status = 'Rejected') AS BIGINT) AS rejected_rows,
       count_if(Record_Status = 'Rejected') * 100.0 / count(*) AS rejected_pct
FROM ruled GROUP BY src_file"""

MONTHLY_QUALITY_TREND_SQL = f"""
WITH {_R.RAW_STATUS_CTE}
SELECT CAST(date_trunc('month', od) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(Record_Status = 'Rejected') AS BIGINT) AS rejected_rows,
       CAST(count_if(Record_Status = 'Warning') AS BIGINT) AS warning_rows,
       count_if(Record_Status = 'Rejected') * 100.0 / count(*) AS rejected_pct
FROM ruled GROUP BY 1"""

LATE_ROWS_BY_FILE_SQL = f"""
WITH r AS (SELECT src_file, {_DROP} AS drop_date, {_R.order_date('Order_Date')} AS od FROM raw_sale_rows)
SELECT src_file, drop_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(drop_date - od > 30) AS BIGINT) AS late_rows, CAST(max(drop_date - od) AS INTEGER) AS max_lag_days
FROM r GROUP BY src_file, drop_date HAVING count_if(drop_date - od > 30) > 0"""
