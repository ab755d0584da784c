import os

import pytest

from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.operators.standardize import normalize_headers
from ledgerlark.sources.files import load_table, save_table, write_parquet
from ledgerlark.sources.landing import read_sales_csv
from ledgerlark.sources.publish import (StaleVersionError, append_tables, commit_version, current_version, new_version,
                                        publish_reports, publish_tables, read_published, version_path, versions,
                                        write_version_table)


def test_sales_csv_reads_text_in_file_order(spark, scratch_dir):
    # Made-up sale lines; the header names the 13 fields and the values keep
    # their padding and missing tokens.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.csv", "w") as fh:
        # The last two columns stand in another order than usual.
        fh.write(",".join([*sales.RAW_FIELDS[:-2], "Profit", " Region "]) + "\n")
        for i in range(5):
            fh.write(f"{i}, Men ,Running,\"Glide, Pro\",M,NA,100,0.1,0,2024-01-0{i + 1},Online,1,Pune\n")
    df = read_sales_csv(spark, f"{scratch_dir}/in")
    rows = df.orderBy("src_file", "line_no").collect()
    assert [r["Order_ID"] for r in rows] == ["0", "1", "2", "3", "4"]
    assert rows[0]["Gender_Category"] == " Men " and rows[0]["Product_Name"] == "Glide, Pro"
    assert (rows[0]["Units_Sold"], rows[0]["Region"], rows[0]["line_no"]) == ("NA", "Pune", 2)
    assert dict(df.dtypes)["Units_Sold"] == "string"


def test_headers_are_stripped_and_joined(spark):
    df = spark.createDataFrame([(1, 2)], "` Units Sold ` int, `Order ID` int")
    assert normalize_headers(df).columns == ["Units_Sold", "Order_ID"]


def test_headers_that_collide_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    try:
        normalize_headers(df)
    except ValueError:
        return
    raise AssertionError("collision not detected")


def test_catalog_stage_tables_round_trip(spark):
    df = spark.createDataFrame([(1, "Valid"), (2, "Rejected")], "id long, Record_Status string")
    save_table(df, "stage_validated_test", partition_by=["Record_Status"])
    back = load_table(spark, "stage_validated_test").where(F.col("Record_Status") == "Valid")
    assert [r["id"] for r in back.collect()] == [1]


def test_publishing_keeps_versions_whole(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    first = publish_tables(spark, {"a": spark.range(3), "b": spark.range(1)}, root)
    second = publish_tables(spark, {"a": spark.range(5), "b": spark.range(2)}, root)
    assert current_version(spark, root) == second
    assert read_published(spark, root, "a").count() == 5
    assert read_published(spark, root, "a", first).count() == 3
    assert versions(spark, root).count() == 2


def test_the_run_that_finishes_last_is_current(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    early, late = new_version(), new_version()
    for version, rows in ((late, 2), (early, 5)):
        write_version_table(spark, spark.range(rows), root, version, "a")
        commit_version(spark, root, version, {"a": [version_path(root, version, "a")]})
    assert current_version(spark, root) == early and read_published(spark, root, "a").count() == 5


def test_appending_to_an_outdated_version_is_refused(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    base = publish_tables(spark, {"a": spark.range(3)}, root)
    append_tables(spark, {"a": spark.range(3, 5)}, root, base=base)
    with pytest.raises(StaleVersionError):
        append_tables(spark, {"a": spark.range(3, 9)}, root, base=base)
    assert read_published(spark, root, "a").count() == 5 and versions(spark, root).count() == 2


def test_stage_writes_never_overwrite(spark, scratch_dir):
    path = f"{scratch_dir}/stage"
    write_parquet(spark.range(4), path)
    with pytest.raises(Exception):
        write_parquet(spark.range(2), path)
    assert spark.read.parquet(path).count() == 4


def test_republished_report_replaces_for_readers(spark, scratch_dir):
    root = f"{scratch_dir}/reports"
    publish_reports(spark, {"r": spark.range(2)}, root)
    publish_reports(spark, {"r": spark.range(5)}, root)
    back = spark.read.option("header", True).csv(version_path(root, current_version(spark, root), "r"))
    assert back.count() == 5 and versions(spark, root).count() == 2
