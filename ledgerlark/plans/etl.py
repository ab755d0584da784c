"""The sales ETL entry points: load a batch of raw rows or a folder of CSV files.

A run audits, cleans, validates and models its input.  All its stage tables,
reports and star tables are published as one version, so readers never mix
tables of two runs, a later run replaces them all, and a run that failed is
simply started again under the same folder.  Each stage reads the one before
it from storage, which also cuts the plan's lineage: a lost executor
recomputes one stage, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.money import exact_sum
from ledgerlark.operators import quality, rules, stages
from ledgerlark.plans import reference_sql
from ledgerlark.plans.cleaning import raw_rows
from ledgerlark.plans.landing import PARSED_CTE, landing_lines
from ledgerlark.session import fresh_path
from ledgerlark.sources import landing
from ledgerlark.sources.files import write_csv
from ledgerlark.sources.publish import (commit_version, new_version, read_published, version_path,
                                        write_version_table)

def run_etl(spark: SparkSession, raw: DataFrame, root: str, version: str | None = None,
            tables: dict[str, list[str]] | None = None) -> str:
    """Run every stage on ``raw`` and publish its outputs under ``root`` as one version.

    Tables: ``cleaned_sales``, ``validated_sales`` (valid, warning and
    rejected rows in a folder each), ``dim_product``, ``dim_region``,
    ``dim_channel``, ``dim_date`` and ``fact_sales``.  Reports (CSV): ``audit_report``, ``cleaning_report`` and
    ``validation_report``.  ``tables`` are folders that the caller wrote for
    the same version.  Returns the version.
    """
    version = version or new_version()
    published = dict(tables or {})

    def path(name: str) -> str:
        published[name] = [version_path(root, version, name)]
        return published[name][0]

    def store(df: DataFrame, name: str) -> DataFrame:
        path(name)
        return write_version_table(spark, df, root, version, name)

    write_csv(quality.audit_report(raw), path("audit_report"))
    cleaned = store(stages.clean(raw), "cleaned_sales")
    flagged = stages.flag_repeats(cleaned)
    write_csv(quality.cleaning_report(flagged), path("cleaning_report"))

    checked = stages.validate(flagged)
    rules.write_by_status(checked, path("validated_sales"))
    validated = spark.read.schema(checked.schema).parquet(published["validated_sales"][0])
    write_csv(quality.validation_report(validated), path("validation_report"))

    # Dimensions are stored first and the facts look them up from there; the
    # version is committed after the last table.
    star = stages.model(validated, store=store)
    store(star.fact, "fact_sales")
    commit_version(spark, root, version, published)
    return version


def run_sales_etl(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the whole job on the raw rows of ``folder``; return the published facts."""
    root = root or fresh_path(spark, "sales_etl")
    return read_published(spark, root, "fact_sales", run_etl(spark, raw_rows(spark, folder), root))


def load_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Run the whole job on the lines of CSV files and account for every line of every file.

    Publishes the tables of :func:`run_etl` and the damaged lines
    (``quarantined_lines``).  Returns, per file, its data lines, how many of
    them were quarantined, rejected, warned about and accepted, and the
    accepted revenue.
    """
    version = new_version()
    parsed = landing.parsed_lines(lines).withColumn("damaged", F.col("reason").isNotNull())
    stored = version_path(root, version, "parsed_lines")
    parsed.write.mode("errorifexists").partitionBy("damaged").parquet(stored)
    parsed = spark.read.schema(parsed.schema).parquet(stored)
    bad = write_version_table(spark, landing.damaged_lines(parsed.where("damaged")), root, version,
                              "quarantined_lines")
    files = lines.groupBy("src_file").agg(F.count_if(
        (F.col("line_no") != 1) & (landing.clean_line(F.col("line")) != "")).alias("data_lines"))

    tables = {"quarantined_lines": [version_path(root, version, "quarantined_lines")]}
    run_etl(spark, landing.good_rows(parsed.where("NOT damaged")), root, version, tables)
    status = F.col("Record_Status")
    rows = read_published(spark, root, "validated_sales", version).groupBy("src_file").agg(
        *[F.count_if(status == s).alias(name) for name, s in
          (("rejected_rows", sales.REJECTED), ("warning_rows", sales.WARNING), ("valid_rows", sales.VALID))],
        exact_sum(F.when(status == sales.VALID, F.col("Calculated_Revenue"))).alias("revenue"))
    quarantined = bad.groupBy("src_file").agg(F.count(F.lit(1)).alias("quarantined_lines"))
    counts = ("quarantined_lines", "rejected_rows", "warning_rows", "valid_rows")
    return (files.join(quarantined, "src_file", "left").join(rows, "src_file", "left")
            .select("src_file", "data_lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def load_csv_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """:func:`load_lines` for the CSV files under ``path``."""
    return load_lines(spark, landing.read_lines(spark, path), root)


def load_landing_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """:func:`load_lines` for the landing lines of ``folder``."""
    return load_lines(spark, landing_lines(spark, folder), root or fresh_path(spark, "landing_load"))


# Reference SQL (DuckDB, tables registered as views): what became of each file's lines.
LOAD_LANDING_FOLDER_SQL = f"""
WITH {PARSED_CTE}, raw AS (
  SELECT src_file, line_no, {", ".join(f"nullif(fields[list_position(header, '{c}')], '') AS {c}" for c in sales.RAW_FIELDS)}
  FROM d WHERE reason IS NULL
), {reference_sql.repaired_cte("raw")}, s AS (
  SELECT src_file, count_if(status = 'Rejected') AS rejected_rows, count_if(status = 'Warning') AS warning_rows,
         count_if(status = 'Valid') AS valid_rows,
         CAST(sum(CASE WHEN status = 'Valid' THEN CAST(net AS DECIMAL(18,2)) END) AS DOUBLE) AS revenue
  FROM repaired GROUP BY src_file
), q AS (
  SELECT src_file, count_if(line_no <> 1 AND clean <> '') AS data_lines FROM p GROUP BY src_file
), b AS (SELECT src_file, count(*) AS quarantined_lines FROM d WHERE reason IS NOT NULL GROUP BY src_file)
SELECT src_file, CAST(data_lines AS BIGINT), coalesce(quarantined_lines, 0), CAST(coalesce(rejected_rows, 0) AS BIGINT),
       CAST(coalesce(warning_rows, 0) AS BIGINT), CAST(coalesce(valid_rows, 0) AS BIGINT), coalesce(revenue, 0)
FROM q LEFT JOIN b USING (src_file) LEFT JOIN s USING (src_file)"""
