"""Continuous ingest of landing lines into the raw stage table, exactly once.

Every micro-batch (files in any order and grouping) is handled by one
``foreachBatch`` call that writes only under its own batch id:

* header lines go to ``headers/batch_id=<n>``, with a snapshot every so many
  batches; a file delivered again replaces its header, so no line counts twice;
* data lines whose file header is known (from this or an earlier batch) are
  parsed into ``raw_sale_rows/batch_id=<n>`` or ``quarantine/batch_id=<n>``;
* data lines whose header has not arrived yet wait in
  ``pending/batch_id=<n>`` and are retried by the next batch.

Each write goes to a new attempt folder inside its batch folder and readers
keep one attempt per batch (see ``changelog``), so a replayed batch adds no
rows and nothing is overwritten.

The stream's checkpoint records which files each batch took, so no file is
lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.sources import landing
from ledgerlark.streaming.changelog import (BATCH, changelog_writer, latest_per_key, read_batch, read_changelog,
                                            run_until_caught_up, write_batch)

LINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _process(spark: SparkSession, work: str):
    write_headers = changelog_writer(f"{work}/headers", ["src_file"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        header_lines = batch.where(F.col("line_no") == 1)
        write_headers(landing.headers(header_lines), batch_id)
        known = latest_per_key(spark, f"{work}/headers", ["src_file"])

        waiting = _latest_pending(spark, work, batch_id)
        lines = batch.where(F.col("line_no") != 1).unionByName(waiting)
        with_header = lines.join(known.select("src_file").distinct(), "src_file", "left_semi")
        still_waiting = lines.join(known.select("src_file").distinct(), "src_file", "left_anti")

        rows, bad = landing.parse_lines(with_header, known)
        write_batch(rows, f"{work}/raw_sale_rows", batch_id)
        write_batch(bad, f"{work}/quarantine", batch_id)
        write_batch(still_waiting, f"{work}/pending", batch_id)
    return handle


def _latest_pending(spark: SparkSession, work: str, batch_id: int) -> DataFrame:
    """Lines still waiting for their header after the previous batch."""
    if batch_id == 0:
        return spark.createDataFrame([], LINE_SCHEMA)
    return read_batch(spark, f"{work}/pending", batch_id - 1, LINE_SCHEMA)


def ingest_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every landing file under ``source`` that has not been ingested yet.

    Returns the raw stage table written so far.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source).writeStream
             .option("checkpointLocation", f"{work}/checkpoint")
             .foreachBatch(_process(spark, work))
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)
    return read_changelog(spark, f"{work}/raw_sale_rows").drop(BATCH)
