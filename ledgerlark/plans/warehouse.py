"""Jobs over the warehouse star schema: KPI files, dashboard answers, checks.

The star tables (``wh_fact_sales`` and the four ``wh_dim_*`` tables) live in
the given folder.  Jobs that publish a result file write it as CSV with a
header under a fresh folder (the session's shared folder unless a path is
given) and return the computed result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import integrity, kpis
from ledgerlark.session import fresh_path, materialize
from ledgerlark.sources.files import read_csv
from ledgerlark.sources.publish import publish_reports, publish_tables, read_published, version_path
from ledgerlark.sources.tables import WAREHOUSE_TABLES, read_star, read_table


def _published(spark: SparkSession, df: DataFrame, name: str, out_path: str | None,
               order: list[Column] | None = None) -> DataFrame:
    """Publish ``df`` as a new version of CSV report ``name`` and return the computed result.

    The stored rows lie in several files, so those with an ``order`` are sorted again.
    """
    result = materialize(df, f"{name}-result")
    if order:
        result = result.orderBy(*order)
    publish_reports(spark, {name: result}, out_path or fresh_path(spark, name))
    return result


def total_revenue(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Total net revenue over all facts, written as a CSV report."""
    df = kpis.total_revenue(read_table(spark, folder, "wh_fact_sales"))
    return _published(spark, df, "total_revenue", out_path)


def total_profit(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Total profit, losses included, written as a CSV report."""
    df = kpis.total_profit(read_table(spark, folder, "wh_fact_sales"))
    return _published(spark, df, "total_profit", out_path)


def profit_margin(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Overall margin percentage to two decimals, written as a CSV report."""
    df = kpis.profit_margin(read_table(spark, folder, "wh_fact_sales"))
    return _published(spark, df, "profit_margin", out_path)


def top_products(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The ten product names with the most revenue, written as a CSV report."""
    df = kpis.top_products(read_star(spark, folder))
    return _published(spark, df, "top_products", out_path, kpis.most_revenue_first("Product_Name"))


def region_performance(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Revenue and profit of every region, written as a CSV report."""
    df = kpis.region_performance(read_star(spark, folder))
    return _published(spark, df, "region_performance", out_path, kpis.most_revenue_first("Region"))


def monthly_trend(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Revenue per month of each year in calendar order, written as a CSV report."""
    df = kpis.monthly_trend(read_star(spark, folder))
    return _published(spark, df, "monthly_trend", out_path, kpis.calendar_order())


def month_of_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month of the year, all years merged."""
    return kpis.month_of_year_revenue(read_star(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable years, regions and channels."""
    return kpis.filter_options(read_star(spark, folder))


def filtered_kpis(spark: SparkSession, folder: str, years=None, regions=None,
                  channels=None) -> DataFrame:
    """Revenue, profit and order lines for one dashboard selection."""
    return kpis.filtered_kpis(read_star(spark, folder), years, regions, channels)


def revenue_by_region(spark: SparkSession, folder: str, years=None) -> DataFrame:
    """Revenue per region for the selected years."""
    return kpis.revenue_by_region(read_star(spark, folder), years)


def revenue_by_channel(spark: SparkSession, folder: str, years=None) -> DataFrame:
    """Revenue per sales channel for the selected years."""
    return kpis.revenue_by_channel(read_star(spark, folder), years)


def channel_share(spark: SparkSession, folder: str, years=None) -> DataFrame:
    """Each channel's share of revenue in the selected years."""
    return kpis.channel_share(read_star(spark, folder), years)


def yearly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, order lines and margin per year."""
    return kpis.yearly_kpis(read_star(spark, folder))


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and order lines per year, region and channel."""
    return kpis.kpi_cube(read_star(spark, folder))


def region_channel_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and mean discount per region and channel."""
    return kpis.region_channel_margin(read_star(spark, folder))


def product_line_gender_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines per product line and gender."""
    return kpis.product_line_gender_revenue(read_star(spark, folder))


def size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each size in the units sold of every product and gender."""
    return kpis.size_curve(read_star(spark, folder))


def preview_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten facts by Sales_ID."""
    return kpis.preview(read_table(spark, folder, "wh_fact_sales"))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null and orphan foreign keys of the facts."""
    return integrity.star_integrity(read_star(spark, folder))


def repeated_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys stored more than once."""
    return integrity.repeated_dimension_keys(read_star(spark, folder))


REPORT_SCHEMAS = {
    "total_revenue": "total_revenue double",
    "total_profit": "total_profit double",
    "profit_margin": "profit_margin_percentage double",
    "top_products": "Product_Name string, revenue double",
    "region_performance": "Region string, revenue double, profit double",
    "monthly_trend": "Year int, Month_Name string, revenue double",
    "preview": ("Sales_ID long, Order_ID long, Product_ID long, Region_ID long, Channel_ID long, "
                "Date_ID long, Units_Sold double, MRP double, Discount_Applied double, "
                "Calculated_Revenue double, Profit double"),
}


def kpi_report_batch(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Publish the six KPI reports and a preview as one new version of CSV files.

    Returns one row per written report with its row count, read back from
    the files.
    """
    out_path = out_path or fresh_path(spark, "kpi_reports")
    star = read_star(spark, folder)
    results = {
        "total_revenue": kpis.total_revenue(star.fact),
        "total_profit": kpis.total_profit(star.fact),
        "profit_margin": kpis.profit_margin(star.fact),
        "top_products": kpis.top_products(star),
        "region_performance": kpis.region_performance(star),
        "monthly_trend": kpis.monthly_trend(star),
        "preview": kpis.preview(star.fact),
    }
    version = publish_reports(spark, results, out_path)
    summary = None
    for name in results:
        back = (read_csv(spark, version_path(out_path, version, name), REPORT_SCHEMAS[name])
                .agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
        summary = back if summary is None else summary.unionByName(back)
    return summary


def dashboard_refresh(spark: SparkSession, folder: str, years=None, regions=None,
                      channels=None, chart_years=None) -> DataFrame:
    """Everything one dashboard selection shows, as one long table.

    Columns: section, item, revenue, profit, orders, share_pct.  Sections:
    ``option:<dimension>`` (filter choices), ``totals`` (filtered KPIs),
    ``region`` and ``channel`` (revenue for the chart years, with channel
    shares), ``month`` (month-of-year revenue) and ``top_product``.
    """
    star = read_star(spark, folder)
    daily = replace(star, fact=materialize(kpis.daily_cells(star.fact), "daily-cells"))
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    parts = [
        kpis.filter_options(star).select(F.concat(F.lit("option:"), "dimension").alias("section"),
                                         F.col("value").alias("item"), null_d.alias("revenue"),
                                         null_d.alias("profit"), null_l.alias("orders"),
                                         null_d.alias("share_pct")),
        kpis.filtered_kpis(daily, years, regions, channels).select(
            F.lit("totals").alias("section"), F.lit(None).cast("string").alias("item"), "revenue", "profit",
            "orders", null_d.alias("share_pct")),
        kpis.revenue_by_region(daily, chart_years).select(
            F.lit("region").alias("section"), F.col("Region").alias("item"), "revenue",
            null_d.alias("profit"), null_l.alias("orders"), null_d.alias("share_pct")),
        kpis.channel_share(daily, chart_years).select(
            F.lit("channel").alias("section"), F.col("Sales_Channel").alias("item"), "revenue",
            null_d.alias("profit"), null_l.alias("orders"), "share_pct"),
        kpis.month_of_year_revenue(daily).select(
            F.lit("month").alias("section"), F.col("Month_Name").alias("item"), "revenue",
            null_d.alias("profit"), null_l.alias("orders"), null_d.alias("share_pct")),
        kpis.top_products(star).select(
            F.lit("top_product").alias("section"), F.col("Product_Name").alias("item"), "revenue",
            null_d.alias("profit"), null_l.alias("orders"), null_d.alias("share_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the five star tables as one new version; return the facts as published."""
    root = root or fresh_path(spark, "warehouse")
    tables = {name: read_table(spark, folder, name) for name in WAREHOUSE_TABLES}
    version = publish_tables(spark, tables, root)
    return read_published(spark, root, "wh_fact_sales", version)


# Probabilities of the revenue distribution report, and the sketch accuracy
# (rank error at most 1/accuracy of the row count).
REVENUE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and tail percentiles of line revenue from a bounded sketch.

    Each returned value is a revenue value present in the table whose rank
    lies within 1/accuracy of the requested one.
    """
    facts = read_table(spark, folder, "wh_fact_sales")
    row = facts.agg(F.percentile_approx("Calculated_Revenue", list(REVENUE_PROBABILITIES),
                                        QUANTILE_ACCURACY).alias("_q"))
    return row.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in REVENUE_PROBABILITIES]).alias("p"), F.col("_q").alias("value")))
        .alias("_z")).select(F.col("_z.p").cast("double").alias("p"), F.col("_z.value").alias("value"))


# Reference SQL (DuckDB, tables registered as views) for the jobs above.
_CAL = ("(SELECT DISTINCT Date_ID, Year, Month, Month_Name, Quarter, Day FROM wh_dim_date)")
_REV = "CAST(sum(CAST(Calculated_Revenue AS DECIMAL(18,2))) AS DOUBLE)"
_PROFIT = "CAST(sum(CAST(Profit AS DECIMAL(18,2))) AS DOUBLE)"
_MARGIN = ("CAST(round(sum(CAST(Profit AS DECIMAL(18,2))) * 100 / "
           "nullif(sum(CAST(Calculated_Revenue AS DECIMAL(18,2))), 0), 2) AS DOUBLE)")

TOTAL_REVENUE_SQL = f"SELECT {_REV} AS total_revenue FROM wh_fact_sales"
TOTAL_PROFIT_SQL = f"SELECT {_PROFIT} AS total_profit FROM wh_fact_sales"
PROFIT_MARGIN_SQL = f"SELECT {_MARGIN} AS profit_margin_percentage FROM wh_fact_sales"

TOP_PRODUCTS_SQL = f"""
SELECT p.Product_Name, {_REV} AS revenue FROM wh_fact_sales f JOIN wh_dim_product p USING (Product_ID)
GROUP BY p.Product_Name ORDER BY revenue DESC NULLS FIRST, p.Product_Name LIMIT 10"""

REGION_PERFORMANCE_SQL = f"""
SELECT r.Region, {_REV} AS revenue, {_PROFIT} AS profit FROM wh_fact_sales f JOIN wh_dim_region r USING (Region_ID)
GROUP BY r.Region ORDER BY revenue DESC NULLS FIRST, r.Region NULLS LAST"""

MONTHLY_TREND_SQL = f"""
SELECT Year, Month_Name, revenue FROM (
  SELECT d.Year, d.Month, d.Month_Name, {_REV} AS revenue FROM wh_fact_sales f JOIN {_CAL} d USING (Date_ID)
  GROUP BY ALL) ORDER BY Year, Month"""

MONTH_OF_YEAR_REVENUE_SQL = f"""
SELECT d.Month_Name, d.Month, {_REV} AS revenue FROM wh_fact_sales f JOIN {_CAL} d USING (Date_ID)
GROUP BY ALL ORDER BY d.Month"""

FILTER_OPTIONS_SQL = """
SELECT dimension, value FROM (
  SELECT DISTINCT 'year' AS dimension, 0 AS o, Year AS n, CAST(Year AS VARCHAR) AS value FROM wh_dim_date
  UNION ALL SELECT DISTINCT 'region', 1, NULL, Region FROM wh_dim_region
  UNION ALL SELECT DISTINCT 'channel', 2, NULL, Sales_Channel FROM wh_dim_channel)
ORDER BY o, n NULLS LAST, value NULLS LAST"""

_STAR3 = (f"wh_fact_sales f JOIN {_CAL} d USING (Date_ID) JOIN wh_dim_region r USING (Region_ID) "
          "JOIN wh_dim_channel c USING (Channel_ID)")

FILTERED_KPIS_SQL = f"""
SELECT {_REV} AS revenue, {_PROFIT} AS profit, CAST(count(Order_ID) AS BIGINT) AS orders FROM {_STAR3}
WHERE d.Year IN (2024, 2025) AND r.Region IN ('Mumbai', 'Pune', 'Hyderabad') AND c.Sales_Channel IN ('Online')"""

REVENUE_BY_REGION_SQL = f"""
SELECT r.Region, {_REV} AS revenue FROM wh_fact_sales f JOIN {_CAL} d USING (Date_ID)
JOIN wh_dim_region r USING (Region_ID) WHERE d.Year IN (2024)
GROUP BY r.Region ORDER BY revenue DESC NULLS FIRST, r.Region NULLS LAST"""

REVENUE_BY_CHANNEL_SQL = f"""
SELECT c.Sales_Channel, {_REV} AS revenue FROM wh_fact_sales f JOIN {_CAL} d USING (Date_ID)
JOIN wh_dim_channel c USING (Channel_ID) WHERE d.Year IN (2024)
GROUP BY c.Sales_Channel ORDER BY revenue DESC NULLS FIRST, c.Sales_Channel NULLS LAST"""

CHANNEL_SHARE_SQL = f"""
WITH t AS ({REVENUE_BY_CHANNEL_SQL})
SELECT Sales_Channel, revenue, CASE WHEN sum(revenue) OVER () <> 0
       THEN revenue * 100 / sum(revenue) OVER () END AS share_pct FROM t"""

YEARLY_KPIS_SQL = f"""
SELECT d.Year, {_REV} AS revenue, {_PROFIT} AS profit, CAST(count(Order_ID) AS BIGINT) AS orders,
       {_MARGIN} AS margin_pct
FROM wh_fact_sales f JOIN {_CAL} d USING (Date_ID) GROUP BY d.Year ORDER BY d.Year"""

KPI_CUBE_SQL = f"""
SELECT d.Year, r.Region, c.Sales_Channel, {_REV} AS revenue, {_PROFIT} AS profit,
       CAST(count(Order_ID) AS BIGINT) AS orders
FROM {_STAR3} GROUP BY ALL"""

REGION_CHANNEL_MARGIN_SQL = f"""
SELECT r.Region, c.Sales_Channel, {_REV} AS revenue, {_PROFIT} AS profit, avg(Discount_Applied) AS avg_discount,
       {_MARGIN} AS margin_pct
FROM wh_fact_sales f JOIN wh_dim_region r USING (Region_ID) JOIN wh_dim_channel c USING (Channel_ID)
GROUP BY ALL"""

PRODUCT_LINE_GENDER_REVENUE_SQL = f"""
SELECT p.Product_Line, p.Gender_Category, {_REV} AS revenue, sum(Units_Sold) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM wh_fact_sales f JOIN wh_dim_product p USING (Product_ID) GROUP BY ALL"""

PREVIEW_FACTS_SQL = "SELECT * FROM wh_fact_sales ORDER BY Sales_ID LIMIT 10"

STAR_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    [f"SELECT 'Null {k}' AS \"Check\", CAST(count_if({k} IS NULL) AS BIGINT) AS \"Count\" FROM wh_fact_sales"
     for k in ("Product_ID", "Region_ID", "Channel_ID", "Date_ID")]
    + [f"SELECT 'Orphan {k}', CAST(count(*) AS BIGINT) FROM wh_fact_sales f "
       f"WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL)"
       for k, t in (("Product_ID", "wh_dim_product"), ("Region_ID", "wh_dim_region"),
                    ("Channel_ID", "wh_dim_channel"), ("Date_ID", "wh_dim_date"))])

REPEATED_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS copies "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1"
    for d, k, t in (("product", "Product_ID", "wh_dim_product"), ("region", "Region_ID", "wh_dim_region"),
                    ("channel", "Channel_ID", "wh_dim_channel"), ("date", "Date_ID", "wh_dim_date")))

STREAM_REGION_REVENUE_SQL = f"""
SELECT r.Region, {_REV} AS revenue, {_PROFIT} AS profit, CAST(count(*) AS BIGINT) AS lines
FROM wh_fact_sales f JOIN wh_dim_region r USING (Region_ID) GROUP BY r.Region"""

SIZE_CURVE_SQL = """
SELECT Product_Name, Gender_Category, Size, sum(Units_Sold) AS units,
       CASE WHEN sum(sum(Units_Sold)) OVER g <> 0 THEN sum(Units_Sold) * 100 / sum(sum(Units_Sold)) OVER g END AS units_pct
FROM wh_fact_sales JOIN wh_dim_product USING (Product_ID) GROUP BY Product_Name, Gender_Category, Size
WINDOW g AS (PARTITION BY Product_Name, Gender_Category)"""
