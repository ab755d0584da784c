import random
import statistics

import numpy as np

from ledgerlark.operators.medians import exact_median, exact_quantiles
from ledgerlark.operators.numbering import ordered_ranges


def rows_with_hot_group():
    rnd = random.Random(7)
    rows = []
    # One group holds most of the rows; others are small; a null key and a
    # group with only nulls are included.
    for g, n in (("hot", 3000), ("a", 5), ("b", 1), (None, 40), ("empty", 3)):
        for _ in range(n):
            v = None if g == "empty" or rnd.random() < 0.1 else rnd.choice([rnd.randint(1, 9) * 1.0,
                                                                              round(rnd.uniform(-50, 500), 2)])
            rows.append((g, v))
    return rows


def expected_medians(rows):
    out = {}
    for g in {k for k, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            out[g] = (len(vals), statistics.median(vals))
    return out


def test_group_medians_are_exact(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v").collect()}
    assert got == expected_medians(rows)


def test_column_median_is_exact(spark):
    rows = rows_with_hot_group()
    df = spark.createDataFrame(rows, "g string, v double")
    vals = [v for _, v in rows if v is not None]
    got = exact_median(df, [], "v").first()
    assert (got["n"], got["median"]) == (len(vals), statistics.median(vals))


def test_median_of_no_values_has_no_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_median(df, [], "v").count() == 0


def test_weights_stand_for_repeated_values(spark):
    df = spark.createDataFrame([(1.0, 3), (10.0, 1), (4.0, 2)], "v double, w long")
    assert exact_median(df, [], "v", weight="w").first()["median"] == 2.5


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (row["n"], row["a"], row["b"], row["c"]) == (4, 1.75, 2.5, 3.25)


def test_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [round(rnd.uniform(0, 1000), 2) for _ in range(2001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    row = exact_quantiles(df, [], "v", probs).first()
    for i, p in enumerate(probs):
        assert abs(row[f"q{i}"] - float(np.quantile(vals, p))) < 1e-9


def test_one_outlier_leaves_the_values_spread_over_ranges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(4000)] + [(1e12,)], "v double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes = [r["count"] for r in ordered_ranges(df, ["v"]).groupBy("_range").count().collect()]
        assert exact_median(df, [], "v").first()["median"] == 2000.0
    finally:
        spark.conf.set(setting, before)
    assert max(sizes) < 1500
