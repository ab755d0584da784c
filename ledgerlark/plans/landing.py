"""Jobs over landing CSV lines: header check, ingest and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.text import WHITESPACE_CHARS
from ledgerlark.session import fresh_path
from ledgerlark.sources import landing
from ledgerlark.sources.tables import read_table

LINES = "landing_lines"


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def landing_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header fields, normalized, and whether they are the expected ones."""
    return landing.header_map(landing_lines(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Lines that cannot be parsed into the sale fields, written to the bad-row store."""
    out_path = out_path or fresh_path(spark, "quarantine")
    _, bad = landing.parse_lines(landing_lines(spark, folder))
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_landing_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Parse landing files into the raw stage table, setting damaged lines aside.

    Lines are parsed and written once, to a new folder with the damaged ones apart
    (``damaged=true``), so a run either adds all its rows or none; returns the raw
    rows read back.
    """
    out_path = out_path or fresh_path(spark, "ingest")
    parsed = landing.parsed_lines(landing_lines(spark, folder)).withColumn("damaged", F.col("reason").isNotNull())
    parsed.write.mode("errorifexists").partitionBy("damaged").parquet(out_path)
    return landing.good_rows(spark.read.schema(parsed.schema).parquet(out_path).where(~F.col("damaged")))


# Reference SQL (DuckDB, tables registered as views) for the jobs above.
_WS = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS)
PARSED_CTE = f"""
l AS (
  SELECT src_file, line_no, line, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r+$', '') AS clean
  FROM landing_lines
), p AS (
  SELECT *, (length(clean) - length(replace(clean, '"', ''))) % 2 = 1 AS unclosed,
         list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                          THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM l
), h AS (
  SELECT src_file, list_transform(fields, lambda f: replace(trim(f, {_WS}), ' ', '_')) AS header
  FROM p WHERE line_no = 1
), d AS (
  SELECT p.*, h.header,
         CASE WHEN unclosed THEN 'unclosed quote' WHEN len(fields) <> len(header) THEN 'wrong field count' END
           AS reason
  FROM p JOIN h USING (src_file) WHERE line_no <> 1 AND clean <> ''
)"""

LANDING_QUARANTINE_SQL = f"WITH {PARSED_CTE} SELECT src_file, line_no, line, reason FROM d WHERE reason IS NOT NULL"

INGEST_LANDING_FILES_SQL = f"WITH {PARSED_CTE} SELECT src_file, line_no, " + ", ".join(
    f"nullif(fields[list_position(header, '{c}')], '') AS {c}" for c in sales.RAW_FIELDS
) + " FROM d WHERE reason IS NULL"

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in sales.RAW_FIELDS) + "]"

LANDING_HEADER_MAP_SQL = f"""
WITH {PARSED_CTE}, e AS (
  SELECT src_file, unnest(fields) AS raw_header, generate_subscripts(fields, 1) AS position FROM p WHERE line_no = 1)
SELECT src_file, CAST(position AS INTEGER) AS position, raw_header,
       replace(trim(raw_header, {_WS}), ' ', '_') AS column_name,
       coalesce(replace(trim(raw_header, {_WS}), ' ', '_') = {_EXPECTED}[position], false) AS expected
FROM e"""
