"""Row-level standardization of raw sale lines: text, measures, dates, flags.

Every function here is a narrow projection: it keeps one output row per input
row, runs inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.dates import parse_order_date
from ledgerlark.functions.numbers import parse_number, parse_whole_number
from ledgerlark.functions.text import canonical_region, standard_size, standard_text


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip column names and turn each inner space into ``_``; case is kept.

    Raises when two columns end up with the same name.
    """
    names = ["_".join(c.strip().split(" ")) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalization: {names}")
    return df.toDF(*names)


def standardize_text(df: DataFrame) -> DataFrame:
    """Trim and title-case the text fields and map regions to their city.

    Missing tokens become null; Size is only trimmed.
    """
    return df.withColumns({
        **{c: standard_text(c) for c in sales.TITLE_FIELDS},
        "Size": standard_size("Size"),
        "Region": canonical_region("Region"),
    })


def coerce_measures(df: DataFrame) -> DataFrame:
    """Type Order_ID as a whole number and the five measures as doubles.

    Junk becomes null; no range check or repair happens here.  The recorded
    revenue is kept as Original_Revenue.
    """
    return df.withColumns({
        "Order_ID": parse_whole_number("Order_ID"),
        **{c: parse_number(c) for c in sales.MEASURES},
        "Original_Revenue": parse_number("Revenue"),
    })


def parse_dates(df: DataFrame, column: str = "Order_Date") -> DataFrame:
    """Parse the mixed-format order date into a calendar date."""
    return df.withColumn(column, parse_order_date(column))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Standardized text, typed measures and parsed dates, not yet repaired."""
    return parse_dates(coerce_measures(standardize_text(raw)))


def flag_defects(typed: DataFrame) -> DataFrame:
    """Set the six repair flags from typed, unrepaired values.

    Flags are never null.  A non-positive price is not flagged: only missing
    prices are repaired.
    """
    units, discount = F.col("Units_Sold"), F.col("Discount_Applied")
    return typed.withColumns({
        "Units_Was_Missing": units.isNull(),
        "Units_Was_Invalid": F.coalesce(units <= 0, F.lit(False)),
        "MRP_Was_Missing": F.col("MRP").isNull(),
        "Discount_Was_Missing": discount.isNull(),
        "Discount_Was_Invalid": F.coalesce(~discount.between(0, 1), F.lit(False)),
        "Date_Was_Missing": F.col("Order_Date").isNull(),
    })


def nullify_invalid(flagged: DataFrame) -> DataFrame:
    """Blank units and discounts the flags mark invalid, ready for repair."""
    return flagged.withColumns({
        "Units_Sold": F.when(~F.col("Units_Was_Invalid"), F.col("Units_Sold")),
        "Discount_Applied": F.when(~F.col("Discount_Was_Invalid"), F.col("Discount_Applied")),
    })
