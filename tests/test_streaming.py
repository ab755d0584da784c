import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_order_date
from ledgerlark.functions.numbers import order_key
from ledgerlark.operators.quality import audit_report
from ledgerlark.sources import landing
from ledgerlark.streaming import ingest, monitors
from ledgerlark.streaming.changelog import changelog_writer, latest_per_key, read_changelog, snapshots_path, write_batch


def split_into_files(table_path, out_dir, key, parts, start=0):
    """Write the rows of a table as several files, grouped by ``key``."""
    table = pq.read_table(table_path)
    keys = sorted(set(table.column(key).to_pylist()))
    groups = [keys[i::parts] for i in range(parts)]
    os.makedirs(out_dir, exist_ok=True)
    for i, group in enumerate(groups):
        mask = pa.compute.is_in(table.column(key), value_set=pa.array(group))
        pq.write_table(table.filter(mask), os.path.join(out_dir, f"part-{start + i:03d}.parquet"))
    return len(groups)


def rows_of(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_audit_equals_batch_audit_across_restart(spark, small_dir, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    table = f"{small_dir}/raw_sale_rows.parquet"
    whole = pq.read_table(table)
    files = sorted(set(whole.column("src_file").to_pylist()))
    os.makedirs(src)
    # First half of the files, then a restart with the rest.
    half = pa.compute.is_in(whole.column("src_file"), value_set=pa.array(files[: len(files) // 2]))
    pq.write_table(whole.filter(half), f"{src}/a.parquet")
    monitors.audit_counts(spark, src, work, files_per_batch=1)
    pq.write_table(whole.filter(pa.compute.invert(half)), f"{src}/b.parquet")
    streamed = monitors.audit_counts(spark, src, work, files_per_batch=1)
    batch = audit_report(spark.read.parquet(table))
    assert rows_of(streamed) == rows_of(batch)


def test_stream_duplicate_orders_and_daily_revenue(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/src"
    split_into_files(f"{small_dir}/raw_sale_rows.parquet", src, "src_file", 3)
    dup = monitors.duplicate_orders(spark, src, f"{scratch_dir}/dup", files_per_batch=1)
    raw = spark.read.parquet(f"{small_dir}/raw_sale_rows.parquet")
    expected = (raw.groupBy(order_key("Order_ID").alias("order_key"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min("src_file").alias("first_file"),
                     F.max("src_file").alias("last_file")).where("rows > 1"))
    assert rows_of(dup) == rows_of(expected)
    daily = monitors.daily_raw_revenue(spark, src, f"{scratch_dir}/daily", files_per_batch=2)
    dated = raw.where(parse_order_date("Order_Date").isNotNull()).count()
    assert daily.agg(F.sum("rows")).first()[0] == dated


def test_stream_ingest_waits_for_headers_and_matches_batch(spark, small_dir, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    table = pq.read_table(f"{small_dir}/landing_lines.parquet")
    is_header = pa.compute.equal(table.column("line_no"), 1)
    os.makedirs(src)
    # Data lines arrive before their headers, in two batches.
    pq.write_table(table.filter(pa.compute.invert(is_header)), f"{src}/000-data.parquet")
    ingest.ingest_stream(spark, src, work, files_per_batch=1)
    pq.write_table(table.filter(is_header), f"{src}/001-headers.parquet")
    streamed = ingest.ingest_stream(spark, src, work, files_per_batch=1)
    batch_rows, _ = landing.parse_lines(spark.read.parquet(f"{small_dir}/landing_lines.parquet"))
    assert rows_of(streamed) == rows_of(batch_rows)
    # A rerun without new files adds nothing.
    again = ingest.ingest_stream(spark, src, work, files_per_batch=1)
    assert again.count() == streamed.count()


def test_a_file_delivered_again_adds_its_lines_once_per_delivery(spark, scratch_dir):
    # Made-up landing lines; the same file arrives in two batches.
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    lines = [("a.csv", 1, "Order_ID,Region"), ("a.csv", 2, "7,Pune"), ("a.csv", 3, "8,Mumbai")]
    for delivery in (1, 2):
        spark.createDataFrame(lines, ingest.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        got = ingest.ingest_stream(spark, src, work).select("line_no", "Order_ID", "Region")
        assert rows_of(got) == sorted([("2", "7", "Pune"), ("3", "8", "Mumbai")] * delivery)


def test_replayed_batch_counts_once(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_batch(rows, path, 0)
    write_batch(rows, path, 0)
    write_batch(rows.limit(1), path, 1)
    assert read_changelog(spark, path).count() == 3


def test_snapshots_stand_in_for_the_batches_before_them(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    write = changelog_writer(path, ["k"], snapshot_every=2)
    batches = [[("a", 1), (None, 1)], [("b", 1)], [("a", 2)], [(None, 3)], [("b", 5)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
        if i == 3:
            write(spark.createDataFrame(rows, "k string, v long"), i)  # replayed after a restart
    assert rows_of(latest_per_key(spark, path, ["k"])) == [("", "3"), ("a", "2"), ("b", "5")]
    # Only the newest snapshot and later batches are read.
    assert read_changelog(spark, snapshots_path(path)).where("batch_id = 3").count() == 3


def test_state_keys_are_not_counted_unless_the_session_asks(spark):
    session = spark.newSession()
    monitors.keep_state_on_disk(session)
    assert session.conf.get(monitors.COUNT_STATE_KEY) == "false"
    session.conf.set(monitors.COUNT_STATE_KEY, "true")
    monitors.keep_state_on_disk(session)
    assert session.conf.get(monitors.COUNT_STATE_KEY) == "true"
