"""Results that follow changes: the stored KPI cube, closed delivery days, released warnings."""

import datetime as dt
import os
from dataclasses import replace

from ledgerlark.operators.kpis import kpi_cube
from ledgerlark.streaming import closing
from ledgerlark.streaming.closing import close_delivery_days, late_rows
from tests.helpers import raw_frame, raw_row


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_days_close_once_whatever_the_batches(spark, scratch_dir):
    file = lambda d: f"landing/2024/02/{d:02d}/a.csv"
    deliveries = [
        [raw_row(file(1), 2, Revenue="1.1"), raw_row(file(1), 3, Revenue="x"), raw_row(file(1), 2, Revenue="1.1")],
        [raw_row(file(1), 2, Revenue="1.1"), raw_row(file(1), 4, Revenue="2.2"), raw_row(file(3), 2, Revenue="NA")],
        [raw_row(file(3), 3, Revenue=None), raw_row(file(1), 9, Revenue="5")],
        [raw_row(file(4), 2), raw_row("elsewhere.csv", 2)],
    ]
    source, work = f"{scratch_dir}/in", f"{scratch_dir}/work"
    results = []
    for number, rows in enumerate(deliveries):
        raw_frame(spark, rows).coalesce(1).write.parquet(f"{source}/day={number}")
        results.append(rows_of(close_delivery_days(spark, f"{source}/*", work)))
    day = lambda d: dt.date(2024, 2, d)
    closed = [(day(1), 3, 3.3), (day(3), 2, None)]
    assert results == [[], closed[:1], closed[:1], closed]
    assert {(r["src_file"], r["line_no"]) for r in late_rows(spark, work).collect()} == {(file(1), 9), ("elsewhere.csv", 2)}
    at_once = close_delivery_days(spark, f"{source}/*", f"{scratch_dir}/again", files_per_batch=100)
    # Taken together, the row that came late before is in time.
    assert rows_of(at_once) == [(day(1), 4, 8.3), closed[1]]


def test_only_late_rows_are_stored_whole(spark, scratch_dir, monkeypatch):
    stored = []
    materialize = closing.materialize
    monkeypatch.setattr(closing, "materialize", lambda df, name: stored.append(materialize(df, name)) or stored[-1])
    late = raw_row("landing/2024/02/01/a.csv", 3, Region=None)
    for number, rows in enumerate([[raw_row("landing/2024/02/03/a.csv", 2)], [late, raw_row("landing/2024/02/03/a.csv", 4)]]):
        raw_frame(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/in/part={number}")
        close_delivery_days(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/work")
    assert [tuple(r["_row"]) for held in stored for r in held.where("_row IS NOT NULL").collect()] == [late]
    assert rows_of(late_rows(spark, f"{scratch_dir}/work")) == [(dt.date(2024, 2, 1), *late)]
