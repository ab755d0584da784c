"""Values that are long, large, odd or repeated keep their meaning; expected values are written by hand."""

from pyspark.sql import functions as F

from ledgerlark.functions import money, numbers
from ledgerlark.operators import quality, stages
from ledgerlark.operators.numbering import first_appearance_ids, sequential_ids
from ledgerlark.plans import warehouse
from ledgerlark.sources import landing
from ledgerlark.sources.files import read_csv, write_csv
from ledgerlark.streaming import changelog
from tests.helpers import raw_frame, raw_row


def split(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(landing.split_fields(F.col("line"))).first()[0]


def test_quoted_fields_of_any_length_and_shape(spark):
    long_text = 'say ""x"", ' * 10_000
    assert split(spark, f'a,"{long_text}",b') == ["a", long_text.replace('""', '"'), "b"]
    assert split(spark, '"Glide" Pro,2') == ['"Glide" Pro', "2"]
    assert split(spark, 'Air "A,B" Pro,,""') == ['Air "A,B" Pro', "", ""]


def test_long_order_numbers_stay_distinct(spark):
    texts = ["9007199254740993", "9007199254740992", " 12.0 ", "+012", "1e3", "A-7", "-0", "12.5", "9" * 40, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keys = [r[0] for r in df.select(numbers.order_key("t")).collect()]
    assert keys == ["9007199254740993", "9007199254740992", "12", "12", "1000", "A-7", "0", "12.5", "9" * 40, None]
    assert df.select(numbers.parse_whole_number("t")).first()[0] == 9007199254740993


def test_numbers_beyond_a_double_are_missing(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("1e30",)], "t string")
    assert [r[0] for r in df.select(numbers.parse_number("t")).collect()] == [None, None, 1e30]


def test_margin_is_rounded_once(spark):
    df = spark.createDataFrame([("18.28", "100.00"), ("1828499.97", "10000000.00"), ("-0.05", "1000.00"), ("1", "0")],
                               "p string, r string")
    total = lambda c: F.col(c).cast("decimal(28,2)")
    assert [r[0] for r in df.select(money.margin_pct(total("p"), total("r"))).collect()] == [18.28, 18.28, -0.01, None]


def test_text_order_numbers_are_valid_orders(spark):
    rows = [raw_row(line_no=i + 2, Order_ID=order) for i, order in enumerate(["A-7", "B-8", "C-9", "C-9"])]
    valid = stages.validate(stages.clean(raw_frame(spark, rows))).orderBy("line_no").select("Record_Status")
    assert [r[0] for r in valid.collect()] == ["Valid", "Valid", "Warning", "Warning"]


def test_repaired_row_is_no_copy_of_a_recorded_one(spark):
    rows = [raw_row(line_no=2), raw_row(line_no=3), raw_row(line_no=4, Units_Sold="")]
    report = quality.cleaning_report(stages.clean(raw_frame(spark, rows)))
    counts = {r["Metric"]: r["Count"] for r in report.collect()}
    assert counts["Duplicate full rows"] == 1
    assert counts["Rows with duplicate Order_ID"] == 3
    assert counts["Original missing units"] == 1


def test_numbers_follow_the_order_across_ranges(spark):
    rows = spark.range(5000).select(F.format_string("f%04d", F.col("id") % 700).alias("src_file"),
                                    F.floor(F.col("id") / 700).alias("line_no"))
    numbered = sequential_ids(rows.repartition(7)).orderBy("src_file", "line_no")
    assert [r[0] for r in numbered.select("Sales_ID").collect()] == list(range(1, 5001))
    firsts = first_appearance_ids(rows.withColumn("v", F.col("line_no") % 3), ["v"], ["src_file", "line_no"], "id")
    assert sorted(map(tuple, firsts.collect())) == [(1, 0), (2, 1), (3, 2)]


def test_reports_keep_nulls_empty_texts_and_line_breaks(spark, scratch_dir):
    df = spark.createDataFrame([(None, 1.0), ("", 2.0), ('two\nlines, "quoted"', 3.0)], "name string, v double")
    write_csv(df, f"{scratch_dir}/report")
    back = read_csv(spark, f"{scratch_dir}/report", "name string, v double")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [(None, 1.0), ("", 2.0), ('two\nlines, "quoted"', 3.0)]


def test_unfinished_attempt_of_a_batch_is_not_read(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    part = spark.createDataFrame([(1,)], "x int")
    part.write.parquet(f"{log}/batch_id=0/attempt=0000")
    changelog.write_batch(spark.createDataFrame([(1,), (2,)], "x int"), log, 0)
    assert sorted(r["x"] for r in changelog.read_changelog(spark, log).collect()) == [1, 2]


def test_selection_left_out_filters_nothing(spark, small_dir):
    everything = warehouse.filtered_kpis(spark, small_dir).first()
    facts = spark.read.parquet(f"{small_dir}/wh_fact_sales.parquet").filter("Region_ID is not null")
    assert everything["orders"] == facts.count()


def test_file_delivered_twice_keeps_one_header(spark):
    lines = [("f", 1, "a,b"), ("f", 1, "a,b"), ("f", 2, "1,2")]
    rows, _ = landing.parse_lines(spark.createDataFrame(lines, "src_file string, line_no long, line string"), fields=("a", "b"))
    assert [tuple(r) for r in rows.collect()] == [("f", 2, "1", "2")]
