"""Physical-plan checks: built-in expressions only, pruned scans, pushed filters."""

import re

import pytest

from ledgerlark.operators import numbering
from ledgerlark.plans import cleaning, validation, warehouse
from ledgerlark.session import materialize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cleaning.standardize_text, cleaning.coerce_measures, cleaning.parse_order_dates, cleaning.impute_units,
     validation.record_status_raw,
    warehouse.kpi_cube, warehouse.top_products,
])
def test_no_python_in_plans(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_repeated_orders_are_sent_to_the_rows(spark, small_dir):
    plan = physical(validation.flag_duplicate_orders(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan


def test_dashboard_reads_the_facts_only_for_top_products(spark, small_dir):
    plan = physical(warehouse.dashboard_refresh(spark, small_dir, years=(2024,)))
    assert len(re.findall(r"FileScan parquet [^\n]*wh_fact_sales", plan)) == 1


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(warehouse.kpis.total_revenue(spark.read.parquet(f"{small_dir}/wh_fact_sales.parquet")))
    assert re.search(r"ReadSchema: struct<Calculated_Revenue:double>", plan)


def test_dimension_filters_reach_the_scan(spark, small_dir):
    plan = physical(warehouse.filtered_kpis(spark, small_dir, years=(2024, 2025), regions=("Mumbai", "Pune", "Hyderabad"), channels=("Online",)))
    assert "PushedFilters: [In(Year, [2024,2025])" in plan
    assert "BroadcastHashJoin" in plan


def test_values_are_numbered_without_sorting_all_rows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(numbering, "materialize", lambda df, name: plans.append(physical(df)) or materialize(df, name))
    rows = spark.createDataFrame([(3, "a"), (1, "b"), (2, "a"), (4, None)], "Sales_ID long, v string")
    got = numbering.first_appearance_ids(rows, ["v"], ["Sales_ID"], "id").collect()
    assert sorted((r["id"], r["v"]) for r in got) == [(1, "b"), (2, "a"), (3, None)]
    assert "SortAggregate" not in plans[0]


def test_lines_delivered_twice_are_dropped_in_the_sort_that_numbers_them(spark):
    rows = [("b", 2, "z"), ("a", 3, "y"), ("a", 2, "x"), ("a", 2, "x"), ("b", 70000, "w"), ("b", 2, "z")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, v string")
    numbered = numbering.sequential_ids(df, once=True)
    assert sorted((r["Sales_ID"], r["v"]) for r in numbered.collect()) == [(1, "x"), (2, "y"), (3, "z"), (4, "w")]
    assert "SortAggregate" not in physical(numbered)
