"""Median repairs of missing measures: group median first, overall median next."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.medians import exact_median, null_safe_join, order_statistics
from ledgerlark.session import materialize


def _complete(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_medians(df: DataFrame, value: str, keys: Sequence[str], name: str) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``; groups with a null key part are left out."""
    return exact_median(df.where(_complete(keys)), keys, value, name=name).drop("n")


def _with_group_median(df: DataFrame, medians: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Left join the group medians with plain equality: null keys never match."""
    lhs, rhs = df.alias("_rows"), medians.alias("_med")
    cond = None
    for k in keys:
        c = F.col(f"_rows.{k}") == F.col(f"_med.{k}")
        cond = c if cond is None else cond & c
    return lhs.join(rhs, cond, "left").select(*[F.col(f"_rows.{c}") for c in df.columns], F.col(f"_med.{name}"))


def median_fill_values(df: DataFrame, value: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The two small tables a median repair needs.

    Returns the group medians (keys, ``_gm_<value>``) and a single row with
    the overall median of the column after the group fill
    (``_om_<value>``), filled values included.
    """
    keys = list(keys)
    gm, om = f"_gm_{value}", f"_om_{value}"
    # Stored, so that the planner knows their size and moves the rows only when they are large.
    medians = materialize(group_medians(df, value, keys, gm), "group-medians")
    narrow = df.select(*keys, value)
    step1 = (_with_group_median(narrow, medians, keys, gm)
             .select(F.coalesce(F.col(value), F.col(gm)).alias(value)))
    overall = exact_median(step1, [], value, name=om).drop("n")
    return medians, overall


def fill_with_medians(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls in ``value`` with the group median, then the overall median.

    Step 1: a null takes the exact median of the non-null values of its group
    of ``keys``; rows with a null key part, or groups without values, stay
    null (a plain join, so null keys never match).  Step 2: what is still null
    takes the exact median of the column after step 1, filled values included.
    A column without any value stays null.  Observed values never change.
    """
    medians, overall = median_fill_values(df, value, keys)
    gm, om = f"_gm_{value}", f"_om_{value}"
    return (null_safe_join(_with_group_median(df, medians, keys, gm), overall, [], how="left")
            .withColumn(value, F.coalesce(F.col(value), F.col(gm), F.col(om)))
            .drop(gm, om))


def stack_measures(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]]) -> tuple[DataFrame, list[str], Column]:
    """Stack several (value, keys) pairs into one long table.

    Returns the table (``_set`` numbers the pair, ``_k<j>`` its key parts,
    ``_v`` the value), the key columns and the condition that no key part of
    a row is null.  Unused key parts hold "", so plain equality still matches
    them, while a real null never matches.
    """
    key_cols = [f"_k{j}" for j in range(max(len(keys) for _, keys in specs))]
    rows = [F.struct(F.lit(i).alias("_set"),
                     *[(F.col(keys[j]).cast("string") if j < len(keys) else F.lit("")).alias(k)
                       for j, k in enumerate(key_cols)],
                     F.col(value).cast("double").alias("_v"))
            for i, (value, keys) in enumerate(specs)]
    return df.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*"), key_cols, _complete(key_cols)


def fill_many_with_medians(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]],
                           store: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Apply several independent median repairs with shared passes.

    ``specs`` lists (value, keys) pairs whose keys are not among the repaired
    values, so every median comes from the same input.  The repairs are
    stacked into one long (repair, key..., value) table, so one pipeline
    finds every group median and one more every overall median, instead of
    a pipeline per repair.  Results equal :func:`fill_with_medians` applied
    to each pair.

    ``store`` (for example a write to the shared folder and read back) is
    applied to the group-median and overall-median tables: they are small
    and each is read several times, so storing them once keeps every reader
    from recomputing them and keeps the final plan short.
    """
    store = store or (lambda frame, _name: frame)
    stacked, key_cols, complete = stack_measures(df, specs)
    groups = ["_set", *key_cols]
    medians = store(exact_median(stacked.where(complete), groups, "_v", name="_gm").drop("n"), "group-medians")
    step1 = _with_group_median(stacked, medians, groups, "_gm").select(
        "_set", F.coalesce("_v", "_gm").alias("_v"))
    overall = exact_median(step1, ["_set"], "_v", name="_om")
    # One row holding every overall median.
    overall_row = store(overall.agg(*[F.max(F.when(F.col("_set") == i, F.col("_om"))).alias(f"_om_{v}")
                                      for i, (v, _) in enumerate(specs)]), "overall-medians")

    out = df
    for i, (value, keys) in enumerate(specs):
        per_set = medians.where(F.col("_set") == i).select(
            *[F.col(key_cols[j]).alias(k) for j, k in enumerate(keys)], F.col("_gm").alias(f"_gm_{value}"))
        out = _with_group_median(out, per_set, list(keys), f"_gm_{value}")
    out = out.join(F.broadcast(overall_row), how="left")
    return (out.withColumns({v: F.coalesce(F.col(v), F.col(f"_gm_{v}"), F.col(f"_om_{v}")) for v, _ in specs})
            .drop(*[f"_gm_{v}" for v, _ in specs], *[f"_om_{v}" for v, _ in specs]))


UNITS_KEYS = ("Product_Name", "Sales_Channel")
PRICE_KEYS = ("Product_Name",)
DISCOUNT_KEYS = ("Sales_Channel",)
REPAIRS = (("Units_Sold", UNITS_KEYS), ("MRP", PRICE_KEYS), ("Discount_Applied", DISCOUNT_KEYS))


def blank_invalid(df: DataFrame) -> DataFrame:
    """Units <= 0 and discounts outside [0, 1] become null before repair."""
    return df.withColumns({
        "Units_Sold": F.when(F.col("Units_Sold") > 0, F.col("Units_Sold")),
        "Discount_Applied": F.when(F.col("Discount_Applied").between(0, 1), F.col("Discount_Applied")),
    })


def impute_units(flagged: DataFrame, keys=UNITS_KEYS) -> DataFrame:
    """Repair missing or non-positive units by product and channel medians."""
    blanked = flagged.withColumn("Units_Sold", F.when(F.col("Units_Sold") > 0, F.col("Units_Sold")))
    return fill_with_medians(blanked, "Units_Sold", keys)


def impute_price(flagged: DataFrame, keys=PRICE_KEYS) -> DataFrame:
    """Fill missing prices by product medians; zero and negative prices stay and count."""
    return fill_with_medians(flagged, "MRP", keys)


def impute_discount(flagged: DataFrame, keys=DISCOUNT_KEYS) -> DataFrame:
    """Repair missing or out-of-range discounts by sales-channel medians."""
    blanked = flagged.withColumn("Discount_Applied",
                                 F.when(F.col("Discount_Applied").between(0, 1), F.col("Discount_Applied")))
    return fill_with_medians(blanked, "Discount_Applied", keys)


def backtest_medians(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]] = REPAIRS) -> DataFrame:
    """How far median repairs would be off on values that are known.

    Each known value is estimated by the median of the other known values of
    its group.  Leaving one value out only shifts the middle by a place, so
    the three values around each group's middle give every estimate: rows are
    counted per distinct value and never compared with each other.

    Returns one row per measure: known_rows, tested_rows (those with a whole
    key and company in their group), mean_error, mean_abs_error and
    median_abs_error (null when nothing was tested).
    """
    stacked, key_cols, complete = stack_measures(df, specs)
    groups = ["_set", *key_cols]
    counts = materialize(stacked.where(F.col("_v").isNotNull()).groupBy(*groups, "_v")
                         .agg(F.count(F.lit(1)).alias("_w")), "known-values")
    middle = order_statistics(counts.where(complete), groups, "_v",
                              lambda n: [F.floor(n / 2) + step for step in (-1, 0, 1)], weight="_w")
    v, below, mid, above = (F.col(c) for c in ("_v", "_r0", "_r1", "_r2"))
    even = F.when(v <= below, mid).otherwise(below)
    odd = F.when(v < mid, (mid + above) / 2).when(v == mid, (below + above) / 2).otherwise((below + mid) / 2)
    errors = materialize(
        null_safe_join(counts.where(complete), middle.where(F.col("_n") > 1), groups)
        .select("_set", "_w", (F.when(F.col("_n") % 2 == 0, even).otherwise(odd) - v).alias("_error"))
        .groupBy("_set", "_error").agg(F.sum("_w").alias("_w")), "repair-errors")

    size = F.abs(F.col("_error"))
    tested = errors.groupBy("_set").agg(
        F.sum("_w").alias("tested_rows"),
        (F.sum(F.col("_error") * F.col("_w")) / F.sum("_w")).alias("mean_error"),
        (F.sum(size * F.col("_w")) / F.sum("_w")).alias("mean_abs_error"))
    median = exact_median(errors.withColumn("_size", size), ["_set"], "_size", weight="_w", name="median_abs_error")
    measures = df.sparkSession.createDataFrame([(i, value) for i, (value, _) in enumerate(specs)],
                                               "_set int, measure string")
    known = counts.groupBy("_set").agg(F.sum("_w").alias("known_rows"))
    return (measures.join(known, "_set", "left").join(tested, "_set", "left").join(median.drop("n"), "_set", "left")
            .select("measure", F.coalesce("known_rows", F.lit(0)).cast("long").alias("known_rows"),
                    F.coalesce("tested_rows", F.lit(0)).cast("long").alias("tested_rows"),
                    "mean_error", "mean_abs_error", "median_abs_error"))
