import datetime as dt

import pytest

from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.operators import stages
from ledgerlark.operators.duplicates import duplicate_counts, flag_duplicate_keys
from ledgerlark.operators.impute import fill_many_with_medians, fill_with_medians
from ledgerlark.operators.kpis import Star, filtered_kpis, top_products
from ledgerlark.operators.numbering import first_appearance_ids, sequential_ids
from ledgerlark.operators.quality import audit_report, describe, table_shape
from ledgerlark.operators.rules import rejection_reason
from ledgerlark.sources.files import read_csv, write_csv
from ledgerlark.plans.cleaning import cleaned_preview
from tests.helpers import raw_frame, raw_row


def test_group_fill_then_overall_fill_counts_filled_values(spark):
    # Group A: 1, null, null; B: 4, 6; C: null.  C takes the median of
    # 1, 1, 1, 4, 6 (filled values included), which is 1.
    df = spark.createDataFrame([("A", 1.0), ("A", None), ("A", None), ("B", 4.0), ("B", 6.0), ("C", None)],
                               "g string, v double")
    got = sorted((r["g"], r["v"]) for r in fill_with_medians(df, "v", ["g"]).collect())
    assert got == [("A", 1.0), ("A", 1.0), ("A", 1.0), ("B", 4.0), ("B", 6.0), ("C", 1.0)]


def test_null_group_keeps_observed_value(spark):
    df = spark.createDataFrame([(None, 7.0), (None, None), ("A", 3.0)], "g string, v double")
    got = sorted((r["g"] or "", r["v"]) for r in fill_with_medians(df, "v", ["g"]).collect())
    # The gap with a null key skips the group step and takes the overall median of 7 and 3.
    assert got == [("", 5.0), ("", 7.0), ("A", 3.0)]


def test_stacked_repairs_equal_single_repairs(spark):
    rows = [("p1", "on", 1.0, 10.0), ("p1", "on", None, None), ("p1", "off", 5.0, 12.0), ("p2", None, None, 30.0),
            (None, "on", 2.0, None), ("p2", "off", None, None)]
    df = spark.createDataFrame(rows, "name string, ch string, u double, m double")
    many = fill_many_with_medians(df, [("u", ["name", "ch"]), ("m", ["name"])])
    one = fill_with_medians(fill_with_medians(df, "u", ["name", "ch"]), "m", ["name"])

    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    assert sorted(many.collect(), key=key) == sorted(one.select(*many.columns).collect(), key=key)


def test_duplicate_counts_treat_missing_ids_as_one_key(spark):
    df = spark.createDataFrame([(k,) for k in ["1", "1", "1", "2", None, None]], "order_key string")
    df = df.withColumn("Order_ID", F.col("order_key"))
    row = duplicate_counts(df, "order_key", fields=["Order_ID"]).first()
    assert (row["rows"], row["surplus_order_rows"], row["member_order_rows"]) == (6, 3, 5)
    flags = flag_duplicate_keys(df, "order_key").where("Duplicate_Order_ID").count()
    assert flags == 5


def test_missing_discount_is_missing_and_invalid(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,)], "Discount_Applied double").select(
        F.lit(1.0).alias("Units_Sold"), F.lit(5.0).alias("MRP"), "Discount_Applied",
        F.lit(3.0).alias("Calculated_Revenue"), F.current_date().alias("Order_Date"))
    got = [r[0] for r in df.select(rejection_reason()).collect()]
    assert got == ["Missing Discount; Invalid Discount", "", ""]


def test_audit_note_comes_from_the_row_itself(spark):
    raw = raw_frame(spark, [raw_row(line_no=2), raw_row(line_no=3), raw_row(line_no=4, MRP="NA")])
    validated = stages.validate(stages.clean(raw, materialize_base=False))
    notes = {r["Sales_ID"]: r["audit_note"] for r in validated.collect()}
    assert notes == {1: "", 2: "", 3: "MRP Imputed in V1"}


def test_repeated_order_warns_and_never_reaches_the_star(spark):
    raw = raw_frame(spark, [raw_row(line_no=2, Order_ID="9"), raw_row(line_no=3, Order_ID="9.0", Order_Date="TBD"),
                            raw_row(line_no=4, Order_ID="10")])
    validated = stages.validate(stages.clean(raw, materialize_base=False))
    status = {r["Sales_ID"]: r["Record_Status"] for r in validated.collect()}
    assert status == {1: "Warning", 2: "Rejected", 3: "Valid"}
    facts = stages.model(validated).fact
    assert [r["Sales_ID"] for r in facts.collect()] == [3]


def test_missing_size_still_finds_its_product(spark):
    raw = raw_frame(spark, [raw_row(line_no=2, Size=None, Order_ID="1"), raw_row(line_no=3, Size="NA", Order_ID="2")])
    tables = stages.model(stages.validate(stages.clean(raw, materialize_base=False)))
    facts = tables.fact.collect()
    assert len(facts) == 2 and all(r["Product_ID"] == 1 for r in facts)
    assert tables.product.count() == 1


def test_first_appearance_numbering_ignores_partitioning(spark):
    rows = [("f1", 3, "Pune"), ("f1", 1, "Delhi"), ("f0", 9, "Pune"), ("f2", 1, None)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, Region string")
    for parts in (1, 3):
        ids = first_appearance_ids(df.repartition(parts), ["Region"], ["src_file", "line_no"], "Region_ID")
        assert sorted(ids.collect(), key=lambda r: r[0]) == [(1, "Pune"), (2, "Delhi"), (3, None)]


def test_sequential_ids_are_gap_free_across_blocks(spark):
    rows = [(f"f{f}", ln) for f in (2, 0, 1) for ln in range(1, 40)] + [("f1", 5)]
    df = spark.createDataFrame(rows, "src_file string, line_no long").repartition(5)
    got = sequential_ids(df, block_lines=8).orderBy("Sales_ID").collect()
    assert [r["Sales_ID"] for r in got] == list(range(1, len(rows) + 1))
    order = [(r["src_file"], r["line_no"]) for r in got]
    assert order == sorted(order)


def test_two_times_on_one_day_give_one_date_row(spark):
    raw = raw_frame(spark, [raw_row(line_no=2, Order_ID="1", Order_Date="2024-01-03 10:00:00"),
                            raw_row(line_no=3, Order_ID="2", Order_Date="2024-01-03")])
    dates = stages.model(stages.validate(stages.clean(raw, materialize_base=False))).date.collect()
    assert [(r["Date_ID"], r["Full_Date"]) for r in dates] == [(20240103, dt.date(2024, 1, 3))]


def small_star(spark):
    fact = spark.createDataFrame(
        [(i, i, i % 11 + 1, 1, 1, 20240101, 1.0, 10.0, 0.0, 100.0, 5.0) for i in range(1, 23)],
        ", ".join(f"{c} {'bigint' if i < 6 else 'double'}" for i, c in enumerate(sales.FACT_COLUMNS)))
    product = spark.createDataFrame([(i, f"P{i:02d}", "L", "G", None) for i in range(1, 12)],
                                    "Product_ID bigint, Product_Name string, Product_Line string, "
                                    "Gender_Category string, Size string")
    region = spark.createDataFrame([(1, "Pune's")], "Region_ID bigint, Region string")
    channel = spark.createDataFrame([(1, "Online")], "Channel_ID bigint, Sales_Channel string")
    date = spark.createDataFrame([(20240101, dt.datetime(2024, 1, 1), 2024, 1, "January", 1, 1)],
                                 "Date_ID bigint, Full_Date timestamp, Year int, Month int, Month_Name string, "
                                 "Quarter int, Day int")
    return Star(fact, product, region, channel, date)


def test_empty_selection_matches_nothing_and_quotes_are_plain(spark):
    star = small_star(spark)
    assert tuple(filtered_kpis(star, years=[]).first()) == (None, None, 0)
    assert filtered_kpis(star, regions=["Pune's"]).first()["orders"] == 22


def test_top_products_break_ties_by_name(spark):
    names = [r["Product_Name"] for r in top_products(small_star(spark)).collect()]
    assert names == [f"P{i:02d}" for i in range(1, 11)]


def test_describe_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    got = {r["statistic"]: r["value"] for r in describe(df, "v").collect()}
    assert (got["count"], got["25%"], got["50%"], got["75%"]) == (4.0, 1.75, 2.5, 3.25)


def test_csv_round_trip_keeps_padding_quotes_and_empty_text(spark, scratch_dir):
    df = spark.createDataFrame([(" padded ", 'say "hi"', "")], "a string, b string, c string")
    path = f"{scratch_dir}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, "a string, b string, c string", never_null=("c",)).first()
    assert back == (" padded ", 'say "hi"', "")


@pytest.fixture(scope="module")
def small_stages(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_sale_rows.parquet")
    cleaned = stages.clean(raw).cache()
    validated = stages.validate(cleaned).cache()
    return raw, cleaned, validated


def test_cleaning_keeps_rows_and_numbers_them(small_stages):
    raw, cleaned, _ = small_stages
    assert cleaned.count() == raw.count()
    ids = cleaned.agg(F.min("Sales_ID"), F.max("Sales_ID"), F.count_distinct("Sales_ID")).first()
    assert tuple(ids) == (1, raw.count(), raw.count())


def test_statuses_partition_rows_and_facts_are_the_valid_rows(small_stages):
    raw, _, validated = small_stages
    counts = {r[0]: r[1] for r in validated.groupBy("Record_Status").count().collect()}
    assert sum(counts.values()) == raw.count()
    tables = stages.model(validated)
    fact = tables.fact
    assert fact.count() == counts["Valid"]
    nulls = fact.select(*[F.count_if(F.col(c).isNull()) for c in
                          ("Product_ID", "Region_ID", "Channel_ID", "Date_ID")]).first()
    assert tuple(nulls) == (0, 0, 0, 0)
    by_region = fact.groupBy("Region_ID").agg(F.sum(F.col("Calculated_Revenue").cast("decimal(18,2)")).alias("r"))
    assert by_region.agg(F.sum("r")).first()[0] == fact.agg(
        F.sum(F.col("Calculated_Revenue").cast("decimal(18,2)"))).first()[0]


def test_audit_counts_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_sale_rows.parquet")
    got = {r["Check"]: r["Count"] for r in audit_report(raw).collect()}
    assert got["Total Rows"] == raw.count() and got["Total Columns"] == 13
    assert len(got) == 16


def test_table_shape_leaves_lineage_out(spark):
    df = raw_frame(spark, [raw_row(line_no=2), raw_row(line_no=3)])
    assert tuple(table_shape(df).first()) == (2, 13)


def test_cleaned_preview_is_the_first_ten_rows(spark, small_dir):
    rows = cleaned_preview(spark, small_dir).collect()
    assert [r["Sales_ID"] for r in rows] == list(range(1, 11))
    assert len(rows[0]) == len(sales.CLEANED_COLUMNS)
