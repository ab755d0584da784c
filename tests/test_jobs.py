"""Jobs whose output SQL cannot state exactly: sketches within their bounds,
reports and whole-stage jobs checked against brute force and invariants."""

import bisect

import pytest
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.numbers import order_key, parse_number
from ledgerlark.operators import kpis
from ledgerlark.plans import cleaning, etl, validation, warehouse
from ledgerlark.sources.publish import read_published, table_paths
from ledgerlark.sources.tables import read_star

SELECTION = dict(years=(2024, 2025), regions=("Mumbai", "Pune", "Hyderabad"), channels=("Online",))


def raw(spark, folder):
    return spark.read.parquet(f"{folder}/raw_sale_rows.parquet")


def test_revenue_quantiles_are_present_values_within_rank(spark, small_dir):
    vals = sorted(r[0] for r in spark.read.parquet(f"{small_dir}/wh_fact_sales.parquet")
                  .select("Calculated_Revenue").collect())
    n = len(vals)
    got = warehouse.approx_revenue_quantiles(spark, small_dir).collect()
    assert [r["p"] for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for p, v in got:
        lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
        assert lo < hi and hi >= p * n - 0.01 * n and lo <= p * n + 0.01 * n


@pytest.fixture(scope="module")
def reports(spark, small_dir):
    clean = {r["Metric"]: r["Count"] for r in cleaning.cleaning_report(spark, small_dir).collect()}
    valid = {r["Metric"]: r["Count"] for r in validation.validation_report(spark, small_dir).collect()}
    return clean, valid


def test_cleaning_report_labels_and_counts(spark, small_dir, reports):
    clean, _ = reports
    assert list(clean) == ["Total rows", "Duplicate full rows", "Rows with duplicate Order_ID",
                           "Original missing units", "Original invalid units", "Original missing MRP",
                           "Original missing discount", "Original invalid discount", "Missing or invalid dates",
                           "Revenue mismatches"]
    assert clean["Total rows"] == raw(spark, small_dir).count()
    flags = cleaning.flag_defects(spark, small_dir)
    assert clean["Original missing units"] == flags.where("Units_Was_Missing").count() > 0
    assert clean["Original invalid discount"] == flags.where("Discount_Was_Invalid").count() > 0
    # A file delivered twice repeats its lines, so copies exist.
    assert clean["Duplicate full rows"] > 0


def test_validation_report_statuses_add_up(reports):
    clean, valid = reports
    assert len(valid) == 17
    assert valid["Valid Rows"] + valid["Warning Rows"] + valid["Rejected Rows"] == valid["Total Rows"]
    assert valid["Total Rows"] == clean["Total rows"]
    # Repairs leave no missing units, prices or discounts once any value exists.
    assert valid["Missing Units After V1"] == valid["Missing MRP After V1"] == 0
    assert valid["Units Imputed in V1"] == clean["Original missing units"]


def test_sales_etl_publishes_the_valid_rows(spark, small_dir, scratch_dir):
    facts = etl.run_sales_etl(spark, small_dir, scratch_dir)
    valid = read_published(spark, scratch_dir, "validated_sales").where(F.col("Record_Status") == sales.VALID)
    assert facts.count() == valid.count() > 0
    assert facts.columns == list(sales.FACT_COLUMNS)
    regions = read_published(spark, scratch_dir, "dim_region")
    assert regions.count() == valid.select("Region").distinct().count()
    audit = spark.read.option("header", True).csv(table_paths(spark, scratch_dir)["audit_report"])
    assert audit.count() == 16


def test_kpi_report_batch_writes_every_report(spark, small_dir, scratch_dir):
    got = {r["report"]: r["rows"] for r in warehouse.kpi_report_batch(spark, small_dir, scratch_dir).collect()}
    assert got["total_revenue"] == got["total_profit"] == got["profit_margin"] == 1
    assert got["top_products"] == 10 and got["preview"] == 10
    assert got["region_performance"] == spark.read.parquet(f"{small_dir}/wh_dim_region.parquet").count()


def test_dashboard_sections_agree_with_the_single_queries(spark, small_dir):
    board = warehouse.dashboard_refresh(spark, small_dir, **SELECTION, chart_years=(2024,))
    totals = board.where("section = 'totals'").first()
    single = warehouse.filtered_kpis(spark, small_dir, **SELECTION).first()
    assert (totals["revenue"], totals["profit"], totals["orders"]) == tuple(single)
    shares = board.where("section = 'channel'").agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100) < 1e-9
    star = read_star(spark, small_dir)
    assert board.where("section = 'top_product'").count() == kpis.top_products(star).count()


def test_cube_cells_add_up_to_any_selection(spark, small_dir):
    cube = warehouse.kpi_cube(spark, small_dir)
    sel = cube.where(F.col("Year").isin(2024, 2025) & F.col("Region").isin("Mumbai", "Pune", "Hyderabad")
                     & F.col("Sales_Channel").isin("Online"))
    summed = sel.agg(F.sum(F.col("revenue").cast("decimal(18,2)")), F.sum("orders")).first()
    direct = warehouse.filtered_kpis(spark, small_dir, **SELECTION).first()
    assert float(summed[0]) == direct["revenue"] and summed[1] == direct["orders"]
