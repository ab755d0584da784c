"""Publishing a set of tables so readers never see a mix of old and new.

Each publication writes every table under a new, never-reused version folder
and only then adds one numbered entry to a version log.  Readers resolve the
entry with the highest number and read the folders it names, which no later run
touches: a reader sees all old tables or all new ones, whatever fails in between.
Numbers are given at the commit, so of several runs the one that finishes last
is current, whichever began first.  A version may name folders of earlier ones
too, so a batch is appended by writing its own rows only; it is refused if
another run has committed since it read those rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.sources.files import write_csv
from ledgerlark.sources.jdbc import write_jdbc

LOG = "_versions"
LOG_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def new_version() -> str:
    """A unique version name that tells when its run began."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, name: str) -> str:
    """Where table ``name`` of ``version`` lives."""
    return f"{root}/v={version}/{name}"


def write_version_table(spark: SparkSession, df: DataFrame, root: str, version: str, name: str) -> DataFrame:
    """Write one table of an uncommitted version and read it back."""
    path = version_path(root, version, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class StaleVersionError(RuntimeError):
    """Another run has committed since the current version was read."""


def _add_entry(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Write a log entry under its number; False if another run took that number.

    The entry is written aside and renamed, so it appears whole or not at all.
    """
    java = spark.sparkContext._jvm
    path = java.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside, target = path(f"{folder}/_{uuid.uuid4().hex}"), path(f"{folder}/{number:012d}.json")
    out = store.create(aside, False)
    out.write(bytearray(text.encode()))
    out.close()
    taken = store.exists(target) or not store.rename(aside, target)
    if taken:
        store.delete(aside, False)
    return not taken


def commit_version(spark: SparkSession, root: str, version: str, tables: dict[str, list[str]],
                   base: str | None = None) -> None:
    """Make ``version`` the current one: readers switch to all its tables at once.

    ``tables`` maps each table to the folders that hold its rows.  With ``base``, the
    version those tables build on, the commit fails if that is no longer current.
    The log needs a file system whose rename never replaces a file, as HDFS does.
    """
    while True:
        last = _newest(spark, root)
        if base is not None and (last is None or last["version"] != base):
            raise StaleVersionError(f"{base} is no longer the current version under {root}")
        number = last["number"] + 1 if last else 0
        entry = {"number": number, "version": version, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                 "tables": tables}
        if _add_entry(spark, f"{root}/{LOG}", number, json.dumps(entry)):
            return


def append_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  replace: tuple[str, ...] = (), base: str | None = None) -> str:
    """Add rows to the current version's tables as one new version.

    Only the new rows are written; columns take the types the table has.
    Tables named in ``replace``, and new ones, hold just the given rows.  ``base``
    is the version the rows were made for, by default the current one; see
    :func:`commit_version`.
    """
    version, base = new_version(), base or current_version(spark, root)
    paths = table_paths(spark, root, base)
    for name, df in tables.items():
        earlier = [] if name in replace else paths.get(name, [])
        if earlier:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in spark.read.parquet(*earlier).schema])
        write_version_table(spark, df, root, version, name)
        paths[name] = [*earlier, version_path(root, version, name)]
    commit_version(spark, root, version, paths, base)
    return version


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   version: str | None = None, base: str | None = None) -> str:
    """Write ``tables`` as version ``version`` under ``root`` and commit it last.

    ``base`` is the version they were made from, if any; see :func:`commit_version`.
    """
    version = version or new_version()
    for name, df in tables.items():
        write_version_table(spark, df, root, version, name)
    commit_version(spark, root, version, {name: [version_path(root, version, name)] for name in tables}, base)
    return version


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str,
                    version: str | None = None) -> str:
    """Publish CSV reports (one file each, with a header) as one new version.

    A later publication under the same root replaces them for readers of
    the newest version, while the files of earlier runs stay untouched.
    """
    version = version or new_version()
    for name, df in reports.items():
        write_csv(df, version_path(root, version, name))
    commit_version(spark, root, version, {name: [version_path(root, version, name)] for name in reports})
    return version


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The committed versions, newest first."""
    return spark.read.schema(LOG_SCHEMA).json(f"{root}/{LOG}").orderBy(F.col("number").desc())


def _newest(spark: SparkSession, root: str) -> Row | None:
    """The newest log entry, if there is one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{LOG}")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    return versions(spark, root).first()


def current_version(spark: SparkSession, root: str) -> str:
    """Name of the newest committed version."""
    row = _newest(spark, root)
    if row is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return row["version"]


def table_paths(spark: SparkSession, root: str, version: str | None = None) -> dict[str, list[str]]:
    """The folders of each table in the current (or the given) version (one log row read on the driver)."""
    version = version or current_version(spark, root)
    return dict(versions(spark, root).where(F.col("version") == version).first()["tables"])


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` of the current (or the given) version."""
    return spark.read.parquet(*table_paths(spark, root, version)[name])


def publish_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str, schema: str,
                 properties: dict[str, str], version: str | None = None) -> str:
    """Publish to a database: new versioned tables first, the version log last.

    Tables are written as new ``<schema>.<name>_<version>`` tables; one row
    is then appended to ``<schema>.star_versions`` naming the version.
    Readers look up the newest logged version and query its tables; no
    existing table is dropped or overwritten.
    """
    version = version or new_version()
    suffix = version.replace("-", "_").lower()
    for name, df in tables.items():
        write_jdbc(df, url, f"{schema}.{name}_{suffix}", properties)
    entry = spark.createDataFrame([(version, suffix)], "version string, table_suffix string")
    write_jdbc(entry, url, f"{schema}.star_versions", properties, mode="append")
    return version
