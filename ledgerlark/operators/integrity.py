"""Checks a star schema must pass before it is served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.kpis import Star
from ledgerlark.operators.quality import count_if, labelled_counts

# (fact key, dimension name) pairs checked, in report order.
FOREIGN_KEYS = (("Product_ID", "product"), ("Region_ID", "region"),
                ("Channel_ID", "channel"), ("Date_ID", "date"))


def _dims(star: Star) -> dict[str, DataFrame]:
    return {"product": star.product, "region": star.region, "channel": star.channel, "date": star.date}


def star_integrity(star: Star) -> DataFrame:
    """Null and orphan foreign keys of the facts, as eight (Check, Count) rows.

    Each dimension contributes its distinct keys with a marker; one left join
    per key and a single aggregation count the facts whose non-null key has
    no dimension row.
    """
    facts = star.fact.select(*[k for k, _ in FOREIGN_KEYS])
    dims = _dims(star)
    for key, dim in FOREIGN_KEYS:
        known = dims[dim].select(F.col(key).alias(f"_{key}")).distinct().withColumn(f"_has_{key}", F.lit(True))
        facts = facts.join(known, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")
    checks = [(f"Null {k}", count_if(F.col(k).isNull())) for k, _ in FOREIGN_KEYS]
    checks += [(f"Orphan {k}", count_if(F.col(k).isNotNull() & F.col(f"_has_{k}").isNull()))
               for k, _ in FOREIGN_KEYS]
    return labelled_counts(facts, checks)


def repeated_dimension_keys(star: Star) -> DataFrame:
    """Dimension keys stored on more than one row, with their number of copies."""
    parts = []
    for key, dim in FOREIGN_KEYS:
        parts.append(_dims(star)[dim].groupBy(F.col(key).cast("long").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1)
                     .select(F.lit(dim).alias("dimension"), "key_value", "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
