"""Revenue reconciliation: recompute net revenue and compare it with the till."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.money import round_cents_even

# Revenue_Match tolerances: absolute one cent plus a relative part of the
# calculated value.  Revenue_Mismatch uses the absolute cent alone.
MATCH_ABS_TOL = 0.01
MATCH_REL_TOL = 1e-5
MISMATCH_TOL = 0.01


def calculated_revenue(units: str = "Units_Sold", price: str = "MRP",
                       discount: str = "Discount_Applied"):
    """(units * price) * (1 - discount), rounded to cents halves to even."""
    return round_cents_even((F.col(units) * F.col(price)) * (1 - F.col(discount)))


def reconcile_revenue(df: DataFrame, original: str = "Original_Revenue") -> DataFrame:
    """Add Calculated_Revenue, Revenue_Difference, Revenue_Match and Revenue_Mismatch.

    Revenue_Match is null when a side is missing; Revenue_Mismatch is false then.
    """
    calc, orig = F.col("Calculated_Revenue"), F.col(original)
    return (df.withColumn("Calculated_Revenue", calculated_revenue())
            .withColumns({
                "Revenue_Difference": round_cents_even(orig - calc),
                "Revenue_Match": F.abs(orig - calc) <= MATCH_ABS_TOL + MATCH_REL_TOL * F.abs(calc),
            })
            .withColumn("Revenue_Mismatch",
                        F.coalesce(F.abs(F.col("Revenue_Difference")) > MISMATCH_TOL, F.lit(False))))
