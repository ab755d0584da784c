"""Forecast unit sales, and judge the forecast on months that are known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.session import fresh_path, materialize
from ledgerlark.sources.publish import publish_reports
from ledgerlark.sources.tables import read_table

#: Months over which a product's sales may be averaged; the plain forecast takes a year.
HISTORIES = (6, 12, 18, 24)
PLAIN = 12
HORIZON = 3


def monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product name and month with sales."""
    sold = read_table(spark, folder, "wh_fact_sales").groupBy("Product_ID", F.floor(F.col("Date_ID") / 100).alias("_month")).agg(
        F.sum("Units_Sold").alias("units"))
    month = F.to_date(F.concat(F.col("_month").cast("string"), F.lit("01")), "yyyyMMdd")
    return (sold.join(read_table(spark, folder, "wh_dim_product").select("Product_ID", "Product_Name"), "Product_ID")
            .groupBy("Product_Name", month.alias("month")).agg(F.sum("units").alias("units")))


def forecast(units: DataFrame, first_month: dt.date) -> DataFrame:
    """Expected units of each product sold before ``first_month``, for it and the two months after.

    ``units`` has ``Product_Name, month, units``; months from ``first_month`` on are not
    looked at.  A product is expected to sell its mean over the last months.  How many
    months those are is learned: each of ``HISTORIES`` is tried on all earlier months
    that have the longest of them before, and the one with the smallest squared error is
    taken, so steady trade is averaged for long and changing trade is followed.
    ``plain`` is the mean over 12 months, which also serves while too little is known.
    """
    first = F.lit(first_month).cast("date")
    known = materialize(units.where(F.col("month") < first), "known-units")
    last = F.add_months(first, HORIZON - 1)
    calendar = known.agg(F.explode(F.sequence(F.least(F.min("month"), first), last, F.expr("interval 1 month"))).alias("month"))
    # Every product has a row for every month of the calendar.
    grid = (known.select("Product_Name").distinct().join(F.broadcast(calendar))
            .join(known, ["Product_Name", "month"], "left"))
    by_month = Window.partitionBy("Product_Name").orderBy("month")
    sold = F.coalesce("units", F.lit(0.0))

    def mean(months: int, step: int) -> Column:
        total = F.sum(sold).over(by_month.rowsBetween(-months - step, -1 - step))
        return (F.coalesce(total, F.lit(0.0)) / months).alias(f"mean_{months}")

    # The mean that was known one, two or three months before.
    means = F.array(*[F.struct(F.lit(step).alias("step"), *[mean(months, step) for months in HISTORIES]) for step in range(HORIZON)])
    ahead = F.when(F.col("month") >= first, F.months_between("month", first).cast("int"))
    rows = materialize(grid.select("Product_Name", "month", sold.alias("units"), F.row_number().over(by_month).alias("_at"),
                                   ahead.alias("_ahead"), means.alias("_means"))
                       .select("*", F.inline("_means")).drop("_means"), "unit-means")
    past = rows.where(F.col("_ahead").isNull() & (F.col("_at") > max(HISTORIES) + F.col("step")))
    errors = past.agg(*[F.sum(F.pow(F.col(f"mean_{months}") - F.col("units"), 2)).alias(f"error_{months}") for months in HISTORIES])
    least = F.least(*[f"error_{months}" for months in HISTORIES])
    chosen = F.coalesce(*[F.when(F.col(f"error_{months}") == least, F.col(f"mean_{months}")) for months in HISTORIES], f"mean_{PLAIN}")
    return (rows.where(F.col("_ahead") == F.col("step")).join(F.broadcast(errors))
            .select("Product_Name", "month", F.greatest(chosen, F.lit(0.0)).alias("units"), F.col(f"mean_{PLAIN}").alias("plain")))


def forecast_errors(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """Squared error of a forecast and of the plain mean, per month, against the units really sold."""
    real = units.withColumnRenamed("units", "_real")
    off = lambda name: F.sum(F.pow(F.col(name) - F.coalesce("_real", F.lit(0.0)), 2))
    return (forecasts.join(real, ["Product_Name", "month"], "left").groupBy("month")
            .agg(off("units").alias("forecast_error"), off("plain").alias("plain_error")).orderBy("month"))


def forecast_units(spark: SparkSession, folder: str, first_month: dt.date | None = None, out_path: str | None = None) -> DataFrame:
    """Units each product is expected to sell in ``first_month`` and the two months after it.

    Without ``first_month`` the last three months with sales are forecast from the
    ones before, to see how good the forecast is.  The error on the last three known months
    before ``first_month`` or, without it, on the forecast months is published as the report
    ``forecast_errors``.
    """
    units = materialize(monthly_units(spark, folder), "monthly-units")
    latest = units.agg(F.max("month")).first()[0]
    if latest is None:
        return units.select("Product_Name", "month", "units")
    held_back = _months_before(min(latest, _months_before(first_month, 1)) if first_month else latest, HORIZON - 1)
    judged = materialize(forecast(units, held_back), "held-back-forecast")
    publish_reports(spark, {"forecast_errors": forecast_errors(judged, units)}, out_path or fresh_path(spark, "forecast"))
    wanted = forecast(units, first_month) if first_month else judged
    return wanted.select("Product_Name", "month", "units")


def _months_before(month: dt.date, count: int) -> dt.date:
    number = month.year * 12 + month.month - 1 - count
    return dt.date(number // 12, number % 12 + 1, 1)
