"""Profiling and quality reports: one aggregate pass, then unpivoted rows.

Each report computes all of its metrics in a single ``agg`` (one scan, partial
aggregation on the map side) and turns the one result row into labelled
(label, count) rows with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.numbers import order_key, parse_number
from ledgerlark.functions.text import is_missing
from ledgerlark.operators.duplicates import flag_duplicate_keys
from ledgerlark.operators.medians import exact_quantiles


def labelled_counts(df: DataFrame, metrics: Sequence[tuple[str, Column]],
                    label: str = "Check", value: str = "Count") -> DataFrame:
    """Aggregate ``metrics`` in one pass and return one (label, value) row each."""
    aliases = [f"m{i}" for i in range(len(metrics))]
    row = df.agg(*[m.cast("long").alias(a) for (_, m), a in zip(metrics, aliases)])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(lbl).alias(label), F.col(a).alias(value))
        for i, ((lbl, _), a) in enumerate(zip(metrics, aliases))])).alias("_m"))
    return stacked.select(f"_m.{label}", f"_m.{value}")


def table_shape(df: DataFrame, ignore: Sequence[str] = ("src_file", "line_no")) -> DataFrame:
    """One row: the number of rows and of data columns (lineage columns left out)."""
    columns = len([c for c in df.columns if c not in ignore])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(columns).cast("long").alias("columns"))


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


AUDIT_RANGE_CHECKS = ("Negative Units", "Discount > 1", "Negative Revenue")


def audit_key_counts(raw: DataFrame) -> DataFrame:
    """Rows and audit-check hits per order key (the first half of the audit).

    Columns: ``_key``, ``_rows`` and one count per check (``c0``, ``c1``...,
    in :func:`audit_check_names` order).  Summing these over keys gives the
    audit; the same table is the state a streaming audit keeps.
    """
    flags = _audit_flags()
    return (raw.groupBy(order_key("Order_ID").alias("_key"))
            .agg(F.count(F.lit(1)).alias("_rows"),
                 *[count_if(cond).alias(f"c{i}") for i, cond in enumerate(flags.values())]))


def audit_check_names() -> list[str]:
    return list(_audit_flags())


def _audit_flags() -> dict[str, Column]:
    flags = {f"Missing {c}": is_missing(c) for c in sales.AUDIT_MISSING_FIELDS}
    flags.update({
        "Negative Units": parse_number("Units_Sold") < 0,
        "Discount > 1": parse_number("Discount_Applied") > 1,
        "Negative Revenue": parse_number("Revenue") < 0,
    })
    return flags


def audit_from_key_counts(per_key: DataFrame) -> DataFrame:
    """The sixteen (Check, Count) rows from per-order-key counts."""
    names = {label: f"c{i}" for i, label in enumerate(audit_check_names())}

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    checks: list[tuple[str, Column]] = [
        ("Total Rows", total("_rows")),
        ("Total Columns", F.lit(len(sales.RAW_FIELDS))),
    ]
    checks += [(f"Missing {c}", total(names[f"Missing {c}"])) for c in sales.AUDIT_MISSING_FIELDS]
    checks.append(("Duplicate Order_ID", total("_rows") - F.count(F.lit(1))))
    checks += [(label, total(names[label])) for label in AUDIT_RANGE_CHECKS]
    return labelled_counts(per_key, checks)


def audit_report(raw: DataFrame) -> DataFrame:
    """The sixteen audit checks on uncleaned sale rows, as (Check, Count) rows.

    Missing means null or a missing token.  The duplicate check is rows minus
    distinct order keys; the range checks compare strictly parsed numbers.
    Rows are first summed per order key (partial aggregation, so a hot key
    is combined on the map side), then over keys: two aggregations, no join.
    """
    return audit_from_key_counts(audit_key_counts(raw))


def null_counts(raw: DataFrame, fields: Sequence[str] = sales.RAW_FIELDS) -> DataFrame:
    """Missing values per raw field: (column_name, missing, rows)."""
    row = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[count_if(is_missing(c)).alias(f"_m{i}") for i, c in enumerate(fields)])
    stacked = row.select(F.col("_rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias("missing"))
        for i, c in enumerate(fields)])).alias("_m"))
    return stacked.select("_m.column_name", "_m.missing", F.col("_rows").cast("long").alias("rows"))


DESCRIBE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max.

    Returns (statistic, value) rows.  Quartiles come from the exact bucketed
    quantile operator, so no task holds the whole column.
    """
    x = F.col(value)
    basic = df.agg(F.count(x).cast("double").alias("count"), F.avg(x).alias("mean"),
                   F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = exact_quantiles(df, [], value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    # Both sides are single rows.
    row = basic.join(F.broadcast(quartiles), how="left")
    cols = {"count": "count", "mean": "mean", "std": "std", "min": "min",
            "25%": "q25", "50%": "q50", "75%": "q75", "max": "max"}
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(c).cast("double").alias("value"))
        for s, c in cols.items()])).alias("_s"))
    return stacked.select("_s.statistic", "_s.value")


def cleaning_report(cleaned: DataFrame) -> DataFrame:
    """Ten metrics on what cleaning found, as (Metric, Count) rows.

    Whole-row duplicates compare every column but the generated Sales_ID, so a
    repaired value does not equal a recorded one.  Equal records share their
    order key, so only rows of repeated keys are compared; ``cleaned`` may have
    the flag of those rows (Duplicate_Order_ID) already.
    """
    key = "order_key" if "order_key" in cleaned.columns else "Order_ID"
    repeated = F.col("Duplicate_Order_ID")
    flagged = cleaned if "Duplicate_Order_ID" in cleaned.columns else flag_duplicate_keys(cleaned, key)
    fields = dict.fromkeys([c for c in sales.CLEANED_COLUMNS if c != "Sales_ID"] + [key])
    surplus = (flagged.where(repeated).groupBy(*fields).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
               .agg(F.coalesce(F.sum("_surplus"), F.lit(0)).alias("_surplus")))

    metrics = [
        ("Total rows", F.count(F.lit(1))),
        ("Duplicate full rows", F.coalesce(F.max("_surplus"), F.lit(0))),
        ("Rows with duplicate Order_ID", count_if(repeated)),
        ("Original missing units", count_if(F.col("Units_Was_Missing"))),
        ("Original invalid units", count_if(F.col("Units_Was_Invalid"))),
        ("Original missing MRP", count_if(F.col("MRP_Was_Missing"))),
        ("Original missing discount", count_if(F.col("Discount_Was_Missing"))),
        ("Original invalid discount", count_if(F.col("Discount_Was_Invalid"))),
        ("Missing or invalid dates", count_if(F.col("Date_Was_Missing"))),
        ("Revenue mismatches", count_if(~F.col("Revenue_Match"))),
    ]
    return labelled_counts(flagged.join(F.broadcast(surplus)), metrics, "Metric", "Count")


def validation_report(validated: DataFrame) -> DataFrame:
    """Seventeen metrics over validated rows, as (Metric, Count) rows."""
    status = F.col("Record_Status")
    u, p, d = F.col("Units_Sold"), F.col("MRP"), F.col("Discount_Applied")
    metrics = [
        ("Total Rows", F.count(F.lit(1))),
        ("Valid Rows", count_if(status == sales.VALID)),
        ("Warning Rows", count_if(status == sales.WARNING)),
        ("Rejected Rows", count_if(status == sales.REJECTED)),
        ("Missing Units After V1", count_if(u.isNull())),
        ("Missing MRP After V1", count_if(p.isNull())),
        ("Missing Discount After V1", count_if(d.isNull())),
        ("Missing Order Date After V1", count_if(F.col("Order_Date").isNull())),
        ("Invalid Units", count_if(u <= 0)),
        ("Invalid MRP", count_if(p <= 0)),
        ("Invalid Discount", count_if(~F.coalesce(d.between(0, 1), F.lit(False)))),
        ("Negative Revenue", count_if(F.col("Calculated_Revenue") < 0)),
        ("Revenue Mismatch", count_if(F.col("Revenue_Mismatch"))),
        ("Duplicate Order ID", count_if(F.col("Duplicate_Order_ID"))),
        ("Units Imputed in V1", count_if(F.col("Units_Was_Missing"))),
        ("MRP Imputed in V1", count_if(F.col("MRP_Was_Missing"))),
        ("Discount Imputed in V1", count_if(F.col("Discount_Was_Missing"))),
    ]
    return labelled_counts(validated, metrics, "Metric", "Count")


def reason_counts(df: DataFrame, reason: str = "rejection_reason") -> DataFrame:
    """Rows per whole non-empty reason string, most frequent first."""
    return (df.where(F.col(reason) != "").groupBy(reason).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col(reason)))
