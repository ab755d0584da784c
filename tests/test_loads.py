"""Repeated loads: a folder of CSV files to the star, and batches added to a star.

All sale lines here are made up for the tests.
"""

import os

import pytest

from ledgerlark import sales
from ledgerlark.operators.impute import backtest_medians
from ledgerlark.session import materialize
from ledgerlark.sources.landing import read_lines
from ledgerlark.sources.publish import publish_tables

HEADER = ",".join(sales.RAW_FIELDS)
LINE = '{order},Men,Running,"Glide, Pro",M,{units},100,0.1,0,2024-01-03,Online,Pune,1'


def write_file(folder, name, lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, scratch_dir):
    write_file(scratch_dir, "in/a.csv", [f"line {i}\r" for i in range(1, 501)])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000b")
    try:
        rows = read_lines(spark, f"{scratch_dir}/in").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(i, f"line {i}\r") for i in range(1, 501)]


@pytest.fixture()
def small_star(spark, scratch_dir):
    """A published star with one fact; one product is stored under two keys."""
    tables = {
        "wh_fact_sales": spark.createDataFrame(
            [(50, 1, 8, 4, 2, 20240103, 1.0, 100.0, 0.0, 100.0, 5.0)],
            "Sales_ID long, Order_ID long, Product_ID long, Region_ID long, Channel_ID long, Date_ID long, "
            "Units_Sold double, MRP double, Discount_Applied double, Calculated_Revenue double, Profit double"),
        "wh_dim_product": spark.createDataFrame(
            [(8, "Glide", "Running", "Men", None), (9, "Glide", "Running", "Men", None)],
            "Product_ID long, Product_Name string, Product_Line string, Gender_Category string, Size string"),
        "wh_dim_region": spark.createDataFrame([(4, "Pune")], "Region_ID long, Region string"),
        "wh_dim_channel": spark.createDataFrame([(2, "Online")], "Channel_ID long, Sales_Channel string"),
        "wh_dim_date": spark.sql(
            "SELECT 20240103L AS Date_ID, timestamp_ntz'2024-01-03 00:00:00' AS Full_Date, 2024 AS Year, 1 AS Month, "
            "'January' AS Month_Name, 1 AS Quarter, 3 AS Day"),
    }
    root = f"{scratch_dir}/star"
    publish_tables(spark, tables, root)
    return root


def test_backtest_leaves_each_value_out_of_its_own_estimate(spark):
    rows = [("g", 1.0), ("g", 2.0), ("g", 4.0), ("g", None), ("alone", 7.0), (None, 9.0),
            ("ties", 3.0), ("ties", 3.0), ("ties", 5.0), ("ties", 11.0)]
    df = spark.createDataFrame(rows, "k string, v double").selectExpr("*", "CAST(NULL AS DOUBLE) AS w")
    got = {r["measure"]: tuple(r)[1:] for r in backtest_medians(df, [("v", ["k"]), ("w", ["k"])]).collect()}
    # g: estimates 3, 2.5, 1.5; ties: 5, 5, 3, 3.
    errors = [2, 0.5, -2.5, 2, 2, -2, -8]
    known, tested, mean, mean_abs, median_abs = got["v"]
    assert (known, tested, median_abs) == (9, 7, 2.0)
    assert mean == pytest.approx(sum(errors) / 7) and mean_abs == pytest.approx(sum(map(abs, errors)) / 7)
    assert got["w"] == (0, 0, None, None, None)
