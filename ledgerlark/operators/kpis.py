"""Revenue, profit and margin queries over a sales star schema.

Money is summed exactly: each value is taken at two decimals and summed as a
decimal, so totals do not drift with partitioning.  Facts join dimensions on
their IDs with inner joins; a fact whose ID is null or unknown drops out of
the queries that join that dimension.  Dimension tables are small and are
broadcast by the planner's size check; partial aggregation keeps a hot product
or region from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.dates import MONTH_NAMES
from ledgerlark.functions.money import margin_pct, money_total

TOP_PRODUCTS = 10
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Star:
    """The five tables of a sales star schema."""

    fact: DataFrame
    product: DataFrame
    region: DataFrame
    channel: DataFrame
    date: DataFrame

    def calendar(self, *parts: str) -> DataFrame:
        """One row per Date_ID with the calendar ``parts`` a query needs.

        A day stored twice (midnight and a time of day) shares its calendar
        parts, so it counts once; only the named parts are read.
        """
        return self.date.select("Date_ID", *parts).distinct()


def _revenue() -> Column:
    return money_total("Calculated_Revenue").cast("double").alias("revenue")


def _profit() -> Column:
    return money_total("Profit").cast("double").alias("profit")


def _orders(fact: DataFrame) -> Column:
    """Order lines: counted on facts, added up on :func:`daily_cells`."""
    lines = F.coalesce(F.sum("orders"), F.lit(0)) if "orders" in fact.columns else F.count("Order_ID")
    return lines.cast("long").alias("orders")


def daily_cells(fact: DataFrame) -> DataFrame:
    """Revenue, profit and order lines per day, region and channel.

    Stands in for the facts in queries that need no product, so several of
    them share one pass over the facts.
    """
    return fact.groupBy("Date_ID", "Region_ID", "Channel_ID").agg(
        money_total("Calculated_Revenue").alias("Calculated_Revenue"), money_total("Profit").alias("Profit"),
        F.count("Order_ID").alias("orders"))


def selection(column: str, values: Sequence | None) -> Column:
    """Filter for one dashboard selection.

    ``None`` means no filter; an empty list matches nothing; values match
    exactly, so a quote is an ordinary character.
    """
    if values is None:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(*list(values))


def most_revenue_first(name: str) -> list[Column]:
    """The order of rankings: by revenue, then by ``name``."""
    return [F.col("revenue").desc_nulls_first(), F.col(name).asc_nulls_last()]


def calendar_order() -> list[Column]:
    """The order of trends: by year, then by month."""
    return [F.col("Year"), F.array_position(F.array(*map(F.lit, MONTH_NAMES)), F.col("Month_Name"))]


def total_revenue(fact: DataFrame) -> DataFrame:
    """Total net revenue over all facts (no dimension joined)."""
    return fact.agg(money_total("Calculated_Revenue").cast("double").alias("total_revenue"))


def total_profit(fact: DataFrame) -> DataFrame:
    """Total profit, losses included, over all facts."""
    return fact.agg(money_total("Profit").cast("double").alias("total_profit"))


def profit_margin(fact: DataFrame) -> DataFrame:
    """Overall profit as a percentage of revenue, to two decimals."""
    return (fact.agg(money_total("Profit").alias("p"), money_total("Calculated_Revenue").alias("r"))
            .select(margin_pct("p", "r").alias("profit_margin_percentage")))


def top_products(star: Star, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` product names with the most revenue; ties broken by name."""
    return (star.fact.join(star.product, "Product_ID")
            .groupBy("Product_Name").agg(_revenue())
            .orderBy(*most_revenue_first("Product_Name"))
            .limit(n))


def region_performance(star: Star) -> DataFrame:
    """Revenue and profit of every region, largest revenue first."""
    return (star.fact.join(star.region, "Region_ID")
            .groupBy("Region").agg(_revenue(), _profit())
            .orderBy(*most_revenue_first("Region")))


def monthly_trend(star: Star) -> DataFrame:
    """Revenue per month of each year in calendar order; empty months absent."""
    return (star.fact.join(star.calendar("Year", "Month", "Month_Name"), "Date_ID")
            .groupBy("Year", "Month", "Month_Name").agg(_revenue())
            .orderBy("Year", "Month")
            .select("Year", "Month_Name", "revenue"))


def month_of_year_revenue(star: Star) -> DataFrame:
    """Revenue per month of the year with all years merged."""
    return (star.fact.join(star.calendar("Month", "Month_Name"), "Date_ID")
            .groupBy("Month_Name", "Month").agg(_revenue())
            .orderBy("Month")
            .select("Month_Name", "Month", "revenue"))


def filter_options(star: Star) -> DataFrame:
    """Selectable years, regions and channels as (dimension, value) rows.

    Values sort ascending within a dimension (years numerically), nulls last.
    """
    years = star.date.select(F.lit("year").alias("dimension"), F.lit(0).alias("_d"),
                             F.col("Year").cast("long").alias("_n"),
                             F.col("Year").cast("string").alias("value")).distinct()
    regions = star.region.select(F.lit("region"), F.lit(1), F.lit(None).cast("long"),
                                 F.col("Region")).distinct()
    channels = star.channel.select(F.lit("channel"), F.lit(2), F.lit(None).cast("long"),
                                   F.col("Sales_Channel")).distinct()
    return (years.unionAll(regions).unionAll(channels)
            .orderBy("_d", F.col("_n").asc_nulls_last(), F.col("value").asc_nulls_last())
            .select("dimension", "value"))


def _selected_facts(star: Star, years=None, regions=None, channels=None) -> DataFrame:
    return (star.fact.join(star.calendar("Year"), "Date_ID").where(selection("Year", years))
            .join(star.region, "Region_ID").where(selection("Region", regions))
            .join(star.channel, "Channel_ID").where(selection("Sales_Channel", channels)))


def filtered_kpis(star: Star, years=None, regions=None, channels=None) -> DataFrame:
    """Totals of revenue, profit and order lines under all three selections."""
    return (_selected_facts(star, years, regions, channels)
            .agg(_revenue(), _profit(), _orders(star.fact)))


def revenue_by_region(star: Star, years=None) -> DataFrame:
    """Revenue per region for the selected years, largest first."""
    return (star.fact.join(star.calendar("Year"), "Date_ID").where(selection("Year", years))
            .join(star.region, "Region_ID")
            .groupBy("Region").agg(_revenue())
            .orderBy(*most_revenue_first("Region")))


def revenue_by_channel(star: Star, years=None) -> DataFrame:
    """Revenue per sales channel for the selected years, largest first."""
    return (star.fact.join(star.calendar("Year"), "Date_ID").where(selection("Year", years))
            .join(star.channel, "Channel_ID")
            .groupBy("Sales_Channel").agg(_revenue())
            .orderBy(*most_revenue_first("Sales_Channel")))


def channel_share(star: Star, years=None) -> DataFrame:
    """Each channel's percentage share of revenue in the selected years.

    The channel totals are a handful of rows, so the grand total is a window
    over that small result, not over the facts.
    """
    by_channel = (star.fact.join(star.calendar("Year"), "Date_ID").where(selection("Year", years))
                  .join(star.channel, "Channel_ID")
                  .groupBy("Sales_Channel").agg(money_total("Calculated_Revenue").alias("_rev")))
    total = F.sum("_rev").over(Window.partitionBy())
    return by_channel.select(
        "Sales_Channel", F.col("_rev").cast("double").alias("revenue"),
        F.when(total != 0, F.col("_rev").cast("double") * 100 / total.cast("double")).alias("share_pct"))


def yearly_kpis(star: Star) -> DataFrame:
    """Revenue, profit, order lines and margin for each year."""
    return (star.fact.join(star.calendar("Year"), "Date_ID")
            .groupBy("Year")
            .agg(money_total("Calculated_Revenue").alias("_r"), money_total("Profit").alias("_p"),
                 F.count("Order_ID").alias("orders"))
            .select("Year", F.col("_r").cast("double").alias("revenue"),
                    F.col("_p").cast("double").alias("profit"), "orders",
                    margin_pct("_p", "_r").alias("margin_pct"))
            .orderBy("Year"))


def kpi_cube(star: Star) -> DataFrame:
    """Revenue, profit and order lines per (Year, Region, Sales_Channel) cell.

    Any dashboard selection is the sum of its cells, so a dashboard can answer
    from this small table instead of the facts.
    """
    return (star.fact.join(star.calendar("Year"), "Date_ID")
            .join(star.region, "Region_ID").join(star.channel, "Channel_ID")
            .groupBy("Year", "Region", "Sales_Channel")
            .agg(_revenue(), _profit(), F.count("Order_ID").alias("orders")))


def region_channel_margin(star: Star) -> DataFrame:
    """Revenue, profit, mean discount and margin per region and channel."""
    return (star.fact.join(star.region, "Region_ID").join(star.channel, "Channel_ID")
            .groupBy("Region", "Sales_Channel")
            .agg(money_total("Calculated_Revenue").alias("_r"), money_total("Profit").alias("_p"),
                 F.avg("Discount_Applied").alias("avg_discount"))
            .select("Region", "Sales_Channel", F.col("_r").cast("double").alias("revenue"),
                    F.col("_p").cast("double").alias("profit"), "avg_discount",
                    margin_pct("_p", "_r").alias("margin_pct")))


def product_line_gender_revenue(star: Star) -> DataFrame:
    """Revenue, units and fact lines per product line and gender."""
    return (star.fact.join(star.product, "Product_ID")
            .groupBy("Product_Line", "Gender_Category")
            .agg(_revenue(), F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("lines")))


def size_curve(star: Star) -> DataFrame:
    """Units per size of each product name and gender, and each size's share of them.

    Units are summed per Product_ID before the dimension is joined, so a
    best-selling product moves as one row.
    """
    sold = star.fact.groupBy("Product_ID").agg(F.sum("Units_Sold").alias("units"))
    sizes = (sold.join(star.product, "Product_ID").groupBy("Product_Name", "Gender_Category", "Size")
             .agg(F.sum("units").alias("units")))
    total = F.sum("units").over(Window.partitionBy("Product_Name", "Gender_Category"))
    return (sizes.withColumn("_total", total)
            .withColumn("units_pct", F.when(F.col("_total") != 0, F.col("units") * 100 / F.col("_total")))
            .drop("_total"))


def preview(fact: DataFrame, n: int = PREVIEW_ROWS, order: str = "Sales_ID") -> DataFrame:
    """The ``n`` facts with the smallest key, in key order."""
    return fact.orderBy(order).limit(n)
