from ledgerlark import sales
from ledgerlark.sources import landing

HEADER = ",".join(sales.RAW_FIELDS)
GOOD = '7,Men,Running,"Glide, Pro",M,2,100,0.1,180,2024-01-03,Online,Pune,10'


def lines(spark, rows):
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


def test_good_damaged_and_empty_lines(spark):
    # Made-up landing lines: a byte-order mark and carriage returns, a quoted
    # comma, an escaped quote, a short line, an unclosed quote, an empty line
    # and a line that starts with an empty field.
    df = lines(spark, [
        ("f.csv", 1, "﻿ Order ID ," + HEADER.split(",", 1)[1] + "\r"),
        ("f.csv", 2, GOOD + "\r"),
        ("f.csv", 3, '8,Men,Running,"say ""hi""",M,,,,,,,,'),
        ("f.csv", 4, "9,Men,Running"),
        ("f.csv", 5, '"10,Men,Running,x,M,1,1,0,1,2024-01-01,Online,Pune,1'),
        ("f.csv", 6, "\r"),
        ("f.csv", 7, ",Women,Lifestyle,x,M,1,1,0,1,2024-01-01,Online,Pune,1"),
    ])
    rows, bad = landing.parse_lines(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2]["Product_Name"] == "Glide, Pro" and got[2]["Profit"] == "10"
    assert got[3]["Product_Name"] == 'say "hi"' and got[3]["Units_Sold"] is None
    assert got[7]["Order_ID"] is None and got[7]["Gender_Category"] == "Women"
    assert {(r["line_no"], r["reason"]) for r in bad.collect()} == {(4, "wrong field count"),
                                                                    (5, "unclosed quote")}


def test_header_map_normalizes_names(spark):
    df = lines(spark, [("f.csv", 1, "﻿ Order ID ,Gender Category,X\r")])
    got = [(r["position"], r["column_name"], r["expected"]) for r in landing.header_map(df).collect()]
    assert sorted(got) == [(1, "Order_ID", True), (2, "Gender_Category", True), (3, "X", False)]


def test_fields_are_taken_by_header_name(spark):
    swapped = HEADER.replace("Order_ID,Gender_Category", "Gender_Category,Order_ID")
    df = lines(spark, [("g.csv", 1, swapped), ("g.csv", 2, "Men,7" + GOOD[len("7,Men"):])])
    row = landing.parse_lines(df)[0].first()
    assert (row["Order_ID"], row["Gender_Category"]) == ("7", "Men")


def test_field_names_are_looked_up_once_per_file(spark):
    df = lines(spark, [("g.csv", 1, HEADER), ("g.csv", 2, GOOD)])
    plan = landing.parsed_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    above, join, _ = plan.partition("Join Inner")
    assert join and "array_position" not in above


def test_odd_headers_and_files_without_one(spark):
    # Made-up landing lines: a repeated and a missing field name, a file delivered
    # twice, a file without a header, and null lines.
    df = lines(spark, [
        ("a.csv", 1, "x,y,x"), ("a.csv", 2, "1,,3"), ("a.csv", 2, "1,,3"), ("a.csv", 1, "x,y,x"), ("a.csv", 3, "1,2"), ("a.csv", 4, None),
        ("b.csv", 2, "4,5"), ("c.csv", 1, None), ("c.csv", 2, "6"), (None, 1, "x"), (None, 2, "7"),
    ])
    got = landing.parsed_lines(df, fields=("x", "y", "z")).where("src_file = 'a.csv'").select("line_no", "x", "y", "z", "reason")
    assert sorted(map(tuple, got.collect())) == [(2, "1", None, None, None)] * 2 + [(3, "1", "2", None, "wrong field count")]
    others = landing.parsed_lines(df, fields=("x",)).where("src_file <> 'a.csv' OR src_file IS NULL").select("src_file", "x")
    assert [tuple(r) for r in others.collect()] == [("c.csv", None)]
