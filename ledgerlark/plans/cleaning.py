"""Jobs over raw sale rows: standardization, typing, flags, repairs, reconciliation.

Each job takes a SparkSession and the folder holding the ``raw_sale_rows``
table and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.money import exact_sum
from ledgerlark.functions.numbers import parse_number
from ledgerlark.functions.text import standard_text
from ledgerlark.operators import impute, kpis, quality, rules, stages
from ledgerlark.operators.reconcile import reconcile_revenue
from ledgerlark.operators.standardize import coerce_measures as coerce
from ledgerlark.operators.standardize import flag_defects as flags
from ledgerlark.operators.standardize import parse_dates, standardize_text as standardize
from ledgerlark.operators.standardize import typed_sales
from ledgerlark.plans import reference_sql
from ledgerlark.session import materialize
from ledgerlark.sources.tables import read_table

RAW = "raw_sale_rows"
LINEAGE = list(sales.LINEAGE)


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sale rows, spread over all cores for the text work.

    Only a table of fewer splits than there are cores, so a small one, is moved for it.
    """
    rows, cores = read_table(spark, folder, RAW), spark.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, title-cased text fields and canonical regions per raw row."""
    return standardize(raw_rows(spark, folder)).select(
        *LINEAGE, "Gender_Category", "Product_Line", "Product_Name", "Size", "Sales_Channel", "Region")


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Order number and five measures typed, junk as null."""
    return coerce(raw_rows(spark, folder)).select(
        *LINEAGE, "Order_ID", "Units_Sold", "MRP", "Discount_Applied", "Revenue", "Original_Revenue", "Profit")


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed-format order dates parsed to calendar dates."""
    return parse_dates(raw_rows(spark, folder).select(*LINEAGE, "Order_Date"))


def flag_defects(spark: SparkSession, folder: str) -> DataFrame:
    """The six repair flags of each raw row, from unrepaired values."""
    raw = raw_rows(spark, folder).select(*LINEAGE, "Units_Sold", "MRP", "Discount_Applied", "Order_Date")
    typed = raw.withColumns({c: parse_number(c) for c in ("Units_Sold", "MRP", "Discount_Applied")})
    return flags(parse_dates(typed)).select(*LINEAGE, *sales.REPAIR_FLAGS)


def _impute_input(spark: SparkSession, folder: str, value: str, keys) -> DataFrame:
    raw = raw_rows(spark, folder).select(*LINEAGE, value, *keys)
    return standardize_keys(raw, keys).withColumn(value, parse_number(value))


def standardize_keys(df: DataFrame, keys) -> DataFrame:
    """Trim and title-case the group-key columns of a median repair."""
    return df.withColumns({k: standard_text(k) for k in keys})


def impute_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units repaired by product-and-channel medians, then the overall median."""
    df = _impute_input(spark, folder, "Units_Sold", impute.UNITS_KEYS)
    flagged = df.withColumns({
        "Units_Was_Missing": F.col("Units_Sold").isNull(),
        "Units_Was_Invalid": F.coalesce(F.col("Units_Sold") <= 0, F.lit(False)),
    })
    return impute.impute_units(flagged).select(*LINEAGE, "Units_Sold", "Units_Was_Missing", "Units_Was_Invalid")


def impute_price(spark: SparkSession, folder: str) -> DataFrame:
    """Prices filled by product medians, then the overall median."""
    df = _impute_input(spark, folder, "MRP", impute.PRICE_KEYS)
    flagged = df.withColumn("MRP_Was_Missing", F.col("MRP").isNull())
    return impute.impute_price(flagged).select(*LINEAGE, "MRP", "MRP_Was_Missing")


def impute_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts repaired by sales-channel medians, then the overall median."""
    df = _impute_input(spark, folder, "Discount_Applied", impute.DISCOUNT_KEYS)
    d = F.col("Discount_Applied")
    flagged = df.withColumns({
        "Discount_Was_Missing": d.isNull(),
        "Discount_Was_Invalid": F.coalesce(~d.between(0, 1), F.lit(False)),
    })
    return impute.impute_discount(flagged).select(
        *LINEAGE, "Discount_Applied", "Discount_Was_Missing", "Discount_Was_Invalid")


def reconcile_raw_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed net revenue of unrepaired rows against the recorded revenue."""
    raw = raw_rows(spark, folder).select(*LINEAGE, "Units_Sold", "MRP", "Discount_Applied", "Revenue")
    typed = raw.withColumns({c: parse_number(c) for c in ("Units_Sold", "MRP", "Discount_Applied")}) \
        .withColumn("Original_Revenue", parse_number("Revenue"))
    return reconcile_revenue(typed).select(*LINEAGE, "Original_Revenue", "Calculated_Revenue",
                                           "Revenue_Difference", "Revenue_Match", "Revenue_Mismatch")


def audit_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The repair notes each raw row will carry, from its own flags."""
    raw = raw_rows(spark, folder).select(*LINEAGE, "Units_Sold", "MRP", "Discount_Applied")
    typed = raw.withColumns({c: parse_number(c) for c in ("Units_Sold", "MRP", "Discount_Applied")})
    u, d = F.col("Units_Sold"), F.col("Discount_Applied")
    noted = typed.withColumns({
        "Units_Was_Missing": u.isNull(),
        "Units_Was_Invalid": F.coalesce(u <= 0, F.lit(False)),
        "MRP_Was_Missing": F.col("MRP").isNull(),
        "Discount_Was_Missing": d.isNull(),
        "Discount_Was_Invalid": F.coalesce(~d.between(0, 1), F.lit(False)),
    })
    return noted.select(*LINEAGE, rules.audit_note().alias("audit_note"))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-column cleaned table (lineage columns dropped)."""
    return stages.clean(raw_rows(spark, folder)).select(*sales.CLEANED_COLUMNS)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ten (Metric, Count) rows on what cleaning found."""
    return quality.cleaning_report(materialize(stages.clean(raw_rows(spark, folder)), "cleaned"))


def typed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized, typed, unrepaired raw rows (used by the rule jobs)."""
    return typed_sales(raw_rows(spark, folder))


# Reference SQL (DuckDB, tables registered as views) for the jobs above.
_R = reference_sql

STANDARDIZE_TEXT_SQL = f"""
SELECT src_file, line_no, {_R.std_text('Gender_Category')} AS Gender_Category,
       {_R.std_text('Product_Line')} AS Product_Line, {_R.std_text('Product_Name')} AS Product_Name,
       {_R.std_size('Size')} AS Size, {_R.std_text('Sales_Channel')} AS Sales_Channel,
       {_R.region('Region')} AS Region
FROM raw_sale_rows"""

COERCE_MEASURES_SQL = f"""
SELECT src_file, line_no, {_R.whole('Order_ID')} AS Order_ID, {_R.num('Units_Sold')} AS Units_Sold,
       {_R.num('MRP')} AS MRP, {_R.num('Discount_Applied')} AS Discount_Applied,
       {_R.num('Revenue')} AS Revenue, {_R.num('Revenue')} AS Original_Revenue, {_R.num('Profit')} AS Profit
FROM raw_sale_rows"""

PARSE_ORDER_DATES_SQL = f"""
SELECT src_file, line_no, {_R.order_date('Order_Date')} AS Order_Date FROM raw_sale_rows"""

FLAG_DEFECTS_SQL = f"""
WITH t AS (
  SELECT src_file, line_no, {_R.num('Units_Sold')} AS u, {_R.num('MRP')} AS m,
         {_R.num('Discount_Applied')} AS d, {_R.order_date('Order_Date')} AS od
  FROM raw_sale_rows)
SELECT src_file, line_no, u IS NULL AS Units_Was_Missing, coalesce(u <= 0, false) AS Units_Was_Invalid,
       m IS NULL AS MRP_Was_Missing, d IS NULL AS Discount_Was_Missing,
       coalesce(NOT (d BETWEEN 0 AND 1), false) AS Discount_Was_Invalid, od IS NULL AS Date_Was_Missing
FROM t"""

RECONCILE_REVENUE_SQL = f"""
WITH t AS (
  SELECT src_file, line_no, {_R.num('Revenue')} AS o,
         {_R.calculated(_R.num('Units_Sold'), _R.num('MRP'), _R.num('Discount_Applied'))} AS c
  FROM raw_sale_rows), d AS (
  SELECT *, {_R.round_even_cents('o - c')} AS diff FROM t)
SELECT src_file, line_no, o AS Original_Revenue, c AS Calculated_Revenue, diff AS Revenue_Difference,
       abs(o - c) <= 0.01 + 0.00001 * abs(c) AS Revenue_Match, coalesce(abs(diff) > 0.01, false) AS Revenue_Mismatch
FROM d"""

AUDIT_NOTES_SQL = f"""
WITH t AS (
  SELECT src_file, line_no, {_R.num('Units_Sold')} AS u, {_R.num('MRP')} AS m,
         {_R.num('Discount_Applied')} AS d FROM raw_sale_rows)
SELECT src_file, line_no, {_R.labels(('u IS NULL', 'Units Imputed in V1'),
                                     ('u <= 0', 'Invalid Units Corrected in V1'),
                                     ('m IS NULL', 'MRP Imputed in V1'),
                                     ('d IS NULL', 'Discount Imputed in V1'),
                                     ('NOT (d BETWEEN 0 AND 1)', 'Invalid Discount Corrected in V1'))} AS audit_note
FROM t"""


def _impute_sql(value_expr: str, keys: dict[str, str], out: str, flags: str) -> str:
    key_cols = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    key_names = ", ".join(keys)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    join = " AND ".join(f"b.{k} = g.{k}" for k in keys)
    return f"""
WITH b AS (
  SELECT src_file, line_no, {key_cols}, {value_expr} AS v, {flags} FROM raw_sale_rows
), g AS (
  SELECT {key_names}, median(v) AS gm FROM b WHERE {complete} AND v IS NOT NULL GROUP BY {key_names}
), s1 AS (
  SELECT b.*, coalesce(b.v, g.gm) AS v1 FROM b LEFT JOIN g ON {join}
), o AS (SELECT median(v1) AS om FROM s1)
SELECT src_file, line_no, coalesce(v1, om) AS {out}, * EXCLUDE (src_file, line_no, {key_names}, v, v1, om)
FROM s1, o"""


IMPUTE_UNITS_SQL = _impute_sql(
    f"CASE WHEN {_R.num('Units_Sold')} > 0 THEN {_R.num('Units_Sold')} END",
    {"k1": _R.std_text("Product_Name"), "k2": _R.std_text("Sales_Channel")}, "Units_Sold",
    f"{_R.num('Units_Sold')} IS NULL AS Units_Was_Missing, coalesce({_R.num('Units_Sold')} <= 0, false) AS Units_Was_Invalid")

IMPUTE_PRICE_SQL = _impute_sql(
    _R.num("MRP"), {"k1": _R.std_text("Product_Name")}, "MRP", f"{_R.num('MRP')} IS NULL AS MRP_Was_Missing")

IMPUTE_DISCOUNT_SQL = _impute_sql(
    f"CASE WHEN {_R.num('Discount_Applied')} BETWEEN 0 AND 1 THEN {_R.num('Discount_Applied')} END",
    {"k1": _R.std_text("Sales_Channel")}, "Discount_Applied",
    f"{_R.num('Discount_Applied')} IS NULL AS Discount_Was_Missing, "
    f"coalesce(NOT ({_R.num('Discount_Applied')} BETWEEN 0 AND 1), false) AS Discount_Was_Invalid")


def describe_cleaned_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the recorded and the recomputed revenue after cleaning.

    One row per (revenue, statistic): count, mean, std, min, quartiles, max
    for Original_Revenue and Calculated_Revenue, to show how far the till's
    figures drift from prices, units and discounts.
    """
    # Stored once: both revenues and all statistics read it.
    cleaned = materialize(stages.clean(raw_rows(spark, folder)), "cleaned")
    parts = [quality.describe(cleaned.select(F.col(c).alias("v")), "v")
             .select(F.lit(c).alias("revenue"), "statistic", "value")
             for c in ("Original_Revenue", "Calculated_Revenue")]
    return parts[0].unionByName(parts[1])


def revenue_drift_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded minus recomputed revenue per canonical region and order month.

    Rows where either side is missing are left out; ``lines`` counts the
    compared rows and ``mismatches`` those more than a cent apart.
    """
    typed = typed_sales(raw_rows(spark, folder))
    compared = reconcile_revenue(typed).where(F.col("Revenue_Difference").isNotNull())
    return (compared.groupBy("Region", F.trunc("Order_Date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("Revenue_Mismatch")).alias("mismatches"),
                 exact_sum("Revenue_Difference").alias("drift")))


def cleaned_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten cleaned rows by Sales_ID: the quick look after a cleaning run."""
    return kpis.preview(stages.clean(raw_rows(spark, folder)).select(*sales.CLEANED_COLUMNS))
