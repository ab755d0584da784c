"""Validation rules: rejection reasons, warnings, repair notes and status.

Each rule appends its label when it fires; labels are joined with ``"; "`` in
a fixed order and no hit gives the empty string, never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark import sales

SEPARATOR = "; "


def join_labels(*rules: tuple[Column, str]) -> Column:
    """Join the labels of the rules that fire, in order; "" when none does."""
    return F.concat_ws(SEPARATOR, *[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                                    for cond, label in rules])


def rejection_reason(units: str = "Units_Sold", price: str = "MRP",
                     discount: str = "Discount_Applied",
                     calculated: str = "Calculated_Revenue",
                     order_date: str = "Order_Date") -> Column:
    """Five required-field rules, then four range rules.

    A missing discount is both missing and invalid: the range test is
    two-valued, so a comparison with a missing value counts as a failure.
    """
    u, p, d, c = F.col(units), F.col(price), F.col(discount), F.col(calculated)
    return join_labels(
        (u.isNull(), sales.MISSING_UNITS),
        (p.isNull(), sales.MISSING_MRP),
        (d.isNull(), sales.MISSING_DISCOUNT),
        (c.isNull(), sales.MISSING_CALCULATED),
        (F.col(order_date).isNull(), sales.MISSING_DATE),
        (u <= 0, sales.INVALID_UNITS),
        (p <= 0, sales.INVALID_MRP),
        (~F.coalesce(d.between(0, 1), F.lit(False)), sales.INVALID_DISCOUNT),
        (c < 0, sales.NEGATIVE_REVENUE),
    )


def warning_reason(duplicate_flag: str = "Duplicate_Order_ID") -> Column:
    """``Duplicate Order_ID`` for a row whose order number repeats."""
    return join_labels((F.col(duplicate_flag), sales.DUPLICATE_ORDER))


def audit_note() -> Column:
    """The repair notes of a row, from that row's own repair flags."""
    return join_labels(
        (F.col("Units_Was_Missing"), sales.NOTE_UNITS_IMPUTED),
        (F.col("Units_Was_Invalid"), sales.NOTE_UNITS_CORRECTED),
        (F.col("MRP_Was_Missing"), sales.NOTE_MRP_IMPUTED),
        (F.col("Discount_Was_Missing"), sales.NOTE_DISCOUNT_IMPUTED),
        (F.col("Discount_Was_Invalid"), sales.NOTE_DISCOUNT_CORRECTED),
    )


def record_status(rejection: str = "rejection_reason", warning: str = "warning_reason") -> Column:
    """Rejected beats Warning beats Valid."""
    return (F.when(F.col(rejection) != "", F.lit(sales.REJECTED))
            .when(F.col(warning) != "", F.lit(sales.WARNING))
            .otherwise(F.lit(sales.VALID)))


def apply_rules(df: DataFrame) -> DataFrame:
    """Add rejection_reason, warning_reason and Record_Status.

    Expects typed values, Calculated_Revenue and a Duplicate_Order_ID flag.
    """
    return (df.withColumns({"rejection_reason": rejection_reason(),
                            "warning_reason": warning_reason()})
            .withColumn("Record_Status", record_status()))


def write_by_status(df: DataFrame, path: str, status: str = "Record_Status") -> None:
    """Write the rows as one new table partitioned by status.

    The valid, warning and rejected sets are disjoint folders of one dataset
    (``Record_Status=Valid`` and so on); a reader that filters on the status
    reads only its folder.
    """
    df.write.mode("errorifexists").partitionBy(status).parquet(path)


def read_status(spark, path: str, status: str) -> DataFrame:
    """Read back one status set written by :func:`write_by_status`."""
    return spark.read.parquet(path).where(F.col("Record_Status") == status)
