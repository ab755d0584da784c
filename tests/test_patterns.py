"""Prices over time, misspelt names, shared orders, promotions and forecasts, on made-up rows."""

import datetime as dt
import random

import pytest
from ledgerlark.operators.spelling import suggest_names
from ledgerlark.plans import forecasts


def day(text):
    return dt.date.fromisoformat(text)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abÄé", k=rng.randrange(0, 9)))
    known = [("k", word()) for _ in range(60)] + [("k", None), ("other", "abab"), ("k", "Abba"), ("k", "Air Max")]
    names = [("k", word(), rng.randrange(1, 5)) for _ in range(300)] + [("k", "air mx", 1), ("k", "AIR MAX", 1), ("k", None, 3), ("new", "abab", 1)]
    got = {(r["kind"], r["name"]): (r["rows"], r["suggestion"], r["distance"]) for r in suggest_names(
        spark.createDataFrame(names, "kind string, name string, rows long"), spark.createDataFrame(known, "kind string, name string")).collect()}
    expected, spelt = {}, {}
    for kind, name in known:
        if name:
            spelt[kind, name.lower()] = min(name, spelt.get((kind, name.lower()), name))
    for kind, name, rows in names:
        if name and (kind, name.lower()) not in spelt:
            near = sorted((distance(name.lower(), other), text) for (k, other), text in spelt.items() if k == kind)
            best = near[0][0] if near and near[0][0] <= 2 else None
            alone = best is not None and sum(d == best for d, _ in near) == 1
            before = expected.get((kind, name.lower()), (0,))[0]
            expected[kind, name.lower()] = (before + rows, near[0][1] if alone else None, best)
    assert got == expected


def units_frame(spark, rows):
    return spark.createDataFrame(rows, "Product_Name string, month date, units double")


def test_forecast_ignores_later_months_and_averages_steady_sales_for_long(spark):
    rng = random.Random(2)
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(36)]
    levels = {f"P{i}": 30 + 5 * i for i in range(60)}
    rows = [(name, month, float(level + rng.randrange(-20, 21))) for name, level in levels.items() for month in months]
    first = months[33]
    got = {tuple(r[:2]): (r["units"], r["plain"]) for r in forecasts.forecast(units_frame(spark, rows), first).collect()}
    changed = [(n, m, u if m < first else 1e9) for n, m, u in rows] + [("C", months[35], 5.0)]
    assert got == {tuple(r[:2]): (r["units"], r["plain"]) for r in forecasts.forecast(units_frame(spark, changed), first).collect()}
    assert set(got) == {(n, m) for n in levels for m in months[33:]}
    error = lambda at: sum((got[n, m][at] - u) ** 2 for n, m, u in rows if m >= first)
    assert error(0) < error(1)


def test_forecast_with_little_history(spark):
    got = forecasts.forecast(units_frame(spark, [("A", dt.date(2024, 3, 1), 24.0), ("B", dt.date(2024, 4, 1), -5.0)]), dt.date(2024, 4, 1)).collect()
    assert sorted((r["Product_Name"], r["month"].month, r["units"]) for r in got) == [("A", month, 2.0) for month in (4, 5, 6)]
