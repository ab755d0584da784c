"""Money column functions: cent rounding and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlark.functions.text import _col

# Money sums run in decimal so they do not depend on partitioning; the
# precision leaves 26 digits before the point for a value and 36 for a sum.
CENTS = "decimal(28,2)"


def round_cents_even(c: Column | str) -> Column:
    """Round a double to cents, halves to even, on x*100 in double arithmetic.

    ``rint(x * 100) / 100`` reproduces the published rounding of revenue
    (5773.245 -> 5773.24, 9575.325 -> 9575.33).  Adding 0.0 turns -0.0 into 0.0.
    """
    return F.rint(_col(c) * 100) / 100 + F.lit(0.0)


def cents(c: Column | str) -> Column:
    """A money value at two decimals (half up), as an exact decimal."""
    return _col(c).cast(CENTS)


def money_total(c: Column | str) -> Column:
    """Exact decimal sum of values taken at two decimals (an aggregate)."""
    return F.sum(cents(c))


def money_sum(c: Column | str) -> Column:
    """Exact sum of values taken at two decimals, returned as a double."""
    return money_total(c).cast("double")


def exact_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of values taken at two decimals; values too large for that are added as doubles.

    An aggregate, or a running sum when ``over`` names a window.
    """
    value = _col(c)
    small = F.abs(value) < 1e15

    def total(part: Column) -> Column:
        return F.sum(part) if over is None else F.sum(part).over(over)

    exact = total(F.when(small, value).cast(CENTS)).cast("double")
    rest = total(F.when(~small, value))
    return F.coalesce(exact + rest, exact, rest)


def margin_pct(profit: Column | str, revenue: Column | str) -> Column:
    """profit * 100 / revenue to two decimals, halves away from zero.

    Takes totals in cents' precision and rounds once, by whole-number division;
    null when revenue is zero or null.
    """
    whole = "decimal(38,0)"
    parts = (F.abs(_col(profit)) * 1_000_000).cast(whole)
    revenue_cents = (_col(revenue) * 100).cast(whole)
    size = F.when(revenue_cents != 0, F.abs(revenue_cents))
    rest = parts % size
    hundredths = (parts - rest).cast("double") / size.cast("double")
    rounded = F.round(hundredths) + F.when(rest * 2 >= size, 1).otherwise(0)
    return F.when(_col(profit) * F.sign(_col(revenue)) < 0, -rounded).otherwise(rounded) / 100
