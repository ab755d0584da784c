"""Exact quantiles and medians that scale with the data.

``percentile``/``median`` aggregates keep a group's distinct values in one
task's hash map, and a window over raw rows sorts a whole group in one task;
both break when one group (a best-selling product, one sales channel) holds a
third of all rows.  Here rows are first counted per distinct (group, value) -
a partial aggregation, so a hot group is combined on the map side and spread
by value.  The distinct values are dealt into ranges of about equal size,
whatever their distribution, the totals of a group's ranges show which ranges
hold the wanted ranks, and only those ranges are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.numbering import ordered_ranges


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key.

    Both sides are aliased, so a table joined with an aggregate of itself
    stays unambiguous.  With no keys the (single-row) right side is broadcast.
    """
    if not keys:
        return left.join(F.broadcast(right), how=how)
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")
    cond = None
    for k in keys:
        c = F.col(f"_lhs.{k}").eqNullSafe(F.col(f"_rhs.{k}"))
        cond = c if cond is None else cond & c
    rest = [c for c in right.columns if c not in keys]
    return lhs.join(rhs, cond, how).select(*[F.col(f"_lhs.{c}") for c in left.columns],
                                           *[F.col(f"_rhs.{c}") for c in rest])


def _rank_columns(probs: Sequence[float], n: Column) -> tuple[list[Column], list[Column]]:
    """0-based ranks each quantile reads: below and above position p * (n - 1)."""
    positions = [F.lit(float(p)) * (n - 1) for p in probs]
    lows = [F.floor(pos) for pos in positions]
    highs = [F.least(F.ceil(pos), n - 1) for pos in positions]
    return lows, highs


def _interpolate(picked: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str],
                 midpoint_mean: bool) -> DataFrame:
    k = len(probs)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        lo, hi = F.col(f"_r{i}"), F.col(f"_r{i + k}")
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        value_at = lo + (hi - lo) * frac
        if midpoint_mean:
            value_at = F.when(frac == 0.5, (lo + hi) / 2).otherwise(value_at)
        out.append(F.when(frac == 0, lo).otherwise(value_at).alias(name))
    return picked.select(*keys, F.col("_n").cast("long").alias("n"), *out)


def order_statistics(df: DataFrame, keys: Sequence[str], value: str, ranks: Callable[[Column], list[Column]],
                     weight: str | None = None) -> DataFrame:
    """The values at some ranks of each group of ``keys`` (the whole column when empty).

    ``ranks`` turns the number of values in a group into 0-based ranks.
    Returns the keys, ``_n`` (that number) and ``_r0``, ``_r1``, ... with the
    value at each rank, null for a rank outside the group.  Rows with a null
    value are ignored; ``weight`` (a positive whole count) lets one row stand
    for several equal values.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.sum(F.col(weight) if weight else F.lit(1)).cast("long").alias("_w")))
    ranged = ordered_ranges(counts, [*keys, "_v"])

    # One row per group and range it touches: where the range starts in the group.
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "_range").agg(F.sum("_w").alias("_size"))
              .withColumn("_n", F.sum("_size").over(group))
              .withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0))))
    wanted = ranks(F.col("_n"))
    hit = F.lit(False)
    for rank in wanted:
        hit = hit | ((rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_size")))

    inside = null_safe_join(ranged, starts.where(hit).drop("_size"), [*keys, "_range"])
    within = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = inside.withColumn("_first", F.col("_start") + F.coalesce(F.sum("_w").over(within), F.lit(0)))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_w")), F.col("_v")))

    return (placed.groupBy(*keys).agg(F.max("_n").alias("_n"),
                                      *[value_at(r).alias(f"_r{i}") for i, r in enumerate(wanted)])
            .where(F.col("_n").isNotNull()))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, weight: str | None = None,
                    midpoint_mean: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (the whole column when empty).

    Quantile p interpolates linearly between the order statistics at
    position p * (n - 1) (values 1, 2, 3, 4 give 1.75, 2.5, 3.25 for the
    quartiles).  Rows with a null value are ignored; ``weight`` is that of
    :func:`order_statistics`.  With ``midpoint_mean`` a quantile that falls
    half way is the mean of its two neighbours, the usual definition of an
    even-count median.

    Returns one row per group with values: the keys, ``n`` and one column per
    probability (named by ``names``).
    """
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    picked = order_statistics(df, keys, value, lambda n: sum(_rank_columns(probs, n), []), weight)
    return _interpolate(picked, keys, probs, names, midpoint_mean)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                 name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (all rows when empty).

    The middle value, or the mean of the two middle values for an even count.
    Returns the keys, ``n`` (the number of values) and ``name``.
    """
    return exact_quantiles(df, keys, value, [0.5], [name], weight=weight, midpoint_mean=True)
