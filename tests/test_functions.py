import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlark.functions import dates, money, numbers, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_missing_tokens_match_exactly(spark):
    got = one_col(spark, [None, "", "NA", "N/A", "null", "NaN", "None", "#N/A", "n/a", "nan", " NA", "x"],
                  text.is_missing)
    assert got == [True] * 10 + [False, False]


def test_trim_removes_unicode_white_space(spark):
    got = one_col(spark, ["\ta\n", " ", " b　", "a b"], text.trim_ws)
    assert got == ["a", "", "b", "a b"]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = one_col(spark, ["air-max 2x", "men's", "a_b", "ÉCLAIR élan", "STRIDE FLUX 3", "", None],
                  text.title_case)
    assert got == ["Air-Max 2X", "Men'S", "A_B", "Éclair Élan", "Stride Flux 3", "", None]


def test_canonical_region_aliases_and_fallback(spark):
    got = one_col(spark, [" HYD ", "navi mumbai", None, "bangalore", "Bengaluru", " kolkata", "NA", "hyderbad"],
                  text.canonical_region)
    assert got == ["Hyderabad", "Navi Mumbai", None, "Bengaluru", "Bengaluru", "Kolkata", None, "Hyderabad"]


def test_numbers_accept_only_plain_decimals(spark):
    got = one_col(spark, [" 2 ", "1e3", "abc", "1d", "NaN", "inf", "1,000", "-1", "3.50", "15%", "₹4,999.00"],
                  numbers.parse_number)
    assert got == [2.0, 1000.0, None, None, None, None, None, -1.0, 3.5, None, None]


def test_order_key_reads_whole_numbers_and_keeps_text(spark):
    got = one_col(spark, ["12.0", " 12 ", "12.5", "A-7", None, "NA", " NA"], numbers.order_key)
    assert got == ["12", "12", "12.5", "A-7", None, None, "NA"]


def test_whole_number_rejects_fractions(spark):
    got = one_col(spark, ["12.0", "12.5", "junk", "1e3"], numbers.parse_whole_number)
    assert got == [12, None, None, 1000]


def test_order_dates_follow_the_layout_order(spark):
    got = one_col(spark, ["2024/3/9", "04-10-2024", "12/25/2024", "31-02-2024", "2024-05-03 14:10:00",
                          "2023-02-29", "2024-02-29", "TBD", "2024-13-45", " 2024-1-5 ", "2024-05/03", None],
                  dates.parse_order_date)
    assert got == [dt.date(2024, 3, 9), dt.date(2024, 10, 4), dt.date(2024, 12, 25), None, dt.date(2024, 5, 3),
                   None, dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 5), None, None]


def test_drop_date_comes_from_the_path(spark):
    got = one_col(spark, ["landing/2023/01/11/pos-000.csv", "other/file.csv"], dates.drop_date)
    assert got == [dt.date(2023, 1, 11), None]


def test_drop_date_is_null_for_days_that_do_not_exist(spark):
    paths = ["2024/02/29/a", "x/2023/02/29/a", "x/2024/13/01/a", "x/2024/00/10/a", "x/0000/01/01/a", "x/0001/01/01/a", "x/2024/1/05/a",
             "x2024/01/05/a", "2024/01/05", "2024/01/05/", "2024/01/05/2024/01/06/a", "2024/01/05/b/a", "2024/01/05/a\n", "", None]
    first, old, last = dt.date(2024, 2, 29), dt.date(1, 1, 1), dt.date(2024, 1, 5)
    assert one_col(spark, paths, dates.drop_date) == [first, None, None, None, None, old, None, None, None, last, dt.date(2024, 1, 6), None, last, None, None]


def test_drop_date_searches_a_path_once(spark):
    plan = spark.range(1).select(F.col("id").cast("string").alias("p")).select(dates.drop_date("p").alias("day"))._jdf.queryExecution().analyzed().toString()
    assert plan.lower().count("regexp_extract(") + plan.lower().count("rlike") == 1


# Units, price and expected net revenue at a 50% discount; these half-cent
# cases separate rounding rules (plain round and bround each miss some).
ROUNDING_CASES = [
    (2, 5773.245, 5773.24), (3, 9671.05, 14506.58), (3, 5003.95, 7505.92), (3, 5280.57, 7920.86),
    (3, 3723.21, 5584.82), (2, 5644.675, 5644.68), (3, 7203.25, 10804.88), (3, 4414.63, 6621.94),
    (3, 4561.67, 6842.5), (3, 6383.55, 9575.33),
]


def test_cent_rounding_matches_published_values(spark):
    df = spark.createDataFrame([(float(u), p, 0.5) for u, p, _ in ROUNDING_CASES], "u double, p double, d double")
    got = [r[0] for r in df.select(money.round_cents_even((F.col("u") * F.col("p")) * (1 - F.col("d")))).collect()]
    assert got == [e for _, _, e in ROUNDING_CASES]


def test_negative_zero_becomes_zero(spark):
    got = spark.range(1).select(money.round_cents_even(F.lit(-0.001))).first()[0]
    assert str(got) == "0.0"


def test_margin_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(2451990.39, 13413236.47), (5.0, 0.0)], "p double, r double")
    got = [r[0] for r in df.select(money.margin_pct(money.cents("p"), money.cents("r"))).collect()]
    assert got == [18.28, None]


@pytest.mark.parametrize("value,expected", [(0.005, 0.01), (1.125, 1.13), (-2.675, -2.68)])
def test_cents_take_the_shown_decimal_half_up(spark, value, expected):
    assert float(spark.range(1).select(money.cents(F.lit(value))).first()[0]) == expected


def test_stored_iso_text_becomes_a_timestamp(spark):
    got = one_col(spark, ["2024-01-03 00:00:00", "2024-01-03", "junk"], dates.coerce_timestamp)
    assert got == [dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), None]
