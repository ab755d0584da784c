"""Exactly-once result tables for streaming jobs.

A micro-batch writes its output into a new folder
``batch_id=<n>/attempt=<id>``; nothing is overwritten or deleted.  A batch
replayed after a restart writes a second attempt with the same rows (the
checkpoint replays the same input files).  An attempt is committed after its
last row is written, and readers keep one committed attempt per batch, so no row
is lost or counts twice.  Aggregations run in update mode and write
only the keys a batch changed; the current result is the newest row of each
key.  Every so many batches that result is stored as a snapshot, so readers
take the newest snapshot and the batches after it, not the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMIT_SCHEMA = f"{BATCH} long, {ATTEMPT} string"
SNAPSHOT_EVERY = 100


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt of a micro-batch's rows into a new folder, then commit it."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    _commit(df.sparkSession, path, batch_id, attempt)


def _commit(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    entry = spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(commits_path(path))


def commits_path(path: str) -> str:
    """Where the finished attempts of the log at ``path`` are listed."""
    return f"{path}-commits"


def one_attempt_per_batch(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep the rows of one committed attempt of every batch (committed attempts are equal)."""
    chosen = commits.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return log.join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def changelog_writer(path: str, keys: Sequence[str],
                     snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updates to ``path``.

    After every ``snapshot_every`` batches the newest row of each of ``keys``
    is stored as a snapshot.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            # Lists no batch: readers can look for snapshots before there is one.
            _commit(df.sparkSession, snapshots_path(path), -1, "")
        write_batch(df, path, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_batch(latest_per_key(df.sparkSession, path, keys), snapshots_path(path), batch_id)
    return write


def snapshots_path(path: str) -> str:
    """Where the snapshots of the log at ``path`` are stored."""
    return f"{path}-snapshots"


def read_changelog(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written so far, one attempt per batch, with their batch_id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [
            T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]))
    return one_attempt_per_batch(reader.parquet(path), spark.read.schema(COMMIT_SCHEMA).parquet(commits_path(path)))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows one batch wrote (one attempt), without batch columns."""
    return read_changelog(spark, path, schema).where(F.col(BATCH) == batch_id).drop(BATCH)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key (null is a key), without the batch_id."""
    log = read_changelog(spark, path)
    last = (spark.read.schema(COMMIT_SCHEMA).parquet(commits_path(snapshots_path(path)))
            .agg(F.max(BATCH)).first()[0])
    if last >= 0:
        snapshot = read_changelog(spark, snapshots_path(path)).where(F.col(BATCH) == last)
        log = log.where(F.col(BATCH) > last).unionByName(snapshot)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_glob(path: str) -> str:
    """A path pattern matching exactly ``path``.

    The file stream source watches a folder or a pattern; a table stored as
    a single file is watched through a pattern that matches only that file.
    """
    return f"{path[:-1]}[{path[-1]}]"
