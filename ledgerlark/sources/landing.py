"""Parsing landing CSV lines with Spark expressions.

Landing files arrive as physical lines (src_file, line_no, line).  Line 1 of
each file is its header.  Parsing stays in built-in expressions, and each data
line finds its file's header through a join on src_file (not a window, so one
huge file does not end up in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.functions.text import WHITESPACE_CHARS

UNCLOSED_QUOTE = "unclosed quote"
WRONG_FIELD_COUNT = "wrong field count"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of the CSV files under ``path``: src_file, line_no and line.

    Large files are read in blocks; each block numbers its own lines and adds
    the lines of the file's earlier blocks.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy("src_file", "_block").agg(F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines"))
    within = Window.partitionBy("src_file", "_block").orderBy("_seq")
    return (lines.join(starts, ["src_file", "_block"])
            .select("src_file", (F.col("_before") + F.row_number().over(within)).alias("line_no"), "line"))


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r+$", "")


def has_unclosed_quote(line: Column) -> Column:
    """True when a quoted field never closes: an odd number of quote marks."""
    return ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2) == 1


def split_fields(line: Column) -> Column:
    """Split at commas outside double quotes; quoted fields lose their quotes.

    Every second part between quote marks lies inside quotes.  Commas in the
    others become line breaks, which a line cannot hold, and the line is split
    there, so fields of any length take the same few steps.  A field that is not
    quoted as a whole keeps its quote marks.
    """
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))

    def unquoted(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        whole = (field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
                 & ~F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"')))
        return F.when(whole, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.split(F.array_join(parts, '"'), "\n", -1), unquoted)


def column_name(field: Column) -> Column:
    """A header field trimmed of white space, each inner space turned to ``_``."""
    return F.replace(F.trim(field, F.lit(WHITESPACE_CHARS)), F.lit(" "), F.lit("_"))


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add the cleaned line, its fields and whether its quotes close."""
    return (lines.withColumn("_clean", clean_line(F.col("line")))
            .withColumn("_unclosed", has_unclosed_quote(F.col("_clean")))
            .withColumn("_fields", split_fields(F.col("_clean"))))


def headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file as (src_file, _header): the normalized column names.

    A file delivered twice still has one header, so its lines do not multiply.
    """
    first = with_parsed(lines.where(F.col("line_no") == 1))
    return (first.select("src_file", F.transform("_fields", column_name).alias("_header"))
            .groupBy("src_file").agg(F.min("_header").alias("_header")))


def header_map(lines: DataFrame, expected=sales.RAW_FIELDS) -> DataFrame:
    """One row per file and header position with its normalized name."""
    first = with_parsed(lines.where(F.col("line_no") == 1))
    pos = first.select("src_file", F.posexplode("_fields").alias("_pos", "raw_header"))
    names = F.array(*[F.lit(c) for c in expected])
    name = column_name(F.col("raw_header"))
    return pos.select(
        "src_file", (F.col("_pos") + 1).cast("int").alias("position"), "raw_header",
        name.alias("column_name"),
        F.coalesce(name == F.try_element_at(names, (F.col("_pos") + 1).cast("int")), F.lit(False))
        .alias("expected"))


def _data_lines(lines: DataFrame, header_table: DataFrame) -> DataFrame:
    data = with_parsed(lines.where(F.col("line_no") != 1)).where(F.col("_clean") != "")
    return data.join(header_table, "src_file")


def _field_places(header_table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """How many fields each file's header has, and where each of ``fields`` stands in it (from 0; -1 if absent)."""
    return header_table.select("src_file", F.size("_header").alias("_width"), *[
        (F.array_position("_header", F.lit(name)) - 1).cast("int").alias(f"_at{i}") for i, name in enumerate(fields)])


def parsed_lines(lines: DataFrame, header_table: DataFrame | None = None, fields=sales.RAW_FIELDS) -> DataFrame:
    """Every non-empty data line: src_file, line_no, line, the fields by header name, and ``reason``.

    ``reason`` is null for good lines and says what is wrong with the others.
    An empty field is null, anything else is kept exactly.  Field names are looked
    up once per file, before its lines are joined to its header.
    """
    header_table = header_table if header_table is not None else headers(lines)
    parsed = _data_lines(lines, _field_places(header_table, fields))
    reason = (F.when(F.col("_unclosed"), F.lit(UNCLOSED_QUOTE))
              .when(F.size("_fields") != F.col("_width"), F.lit(WRONG_FIELD_COUNT)))
    values = [F.get("_fields", F.col(f"_at{i}")) for i in range(len(fields))]
    return parsed.select("src_file", "line_no", "line",
                         *[F.when(value != "", value).alias(name) for name, value in zip(fields, values)],
                         reason.alias("reason"))


def good_rows(parsed: DataFrame, fields=sales.RAW_FIELDS) -> DataFrame:
    """The raw sale rows among :func:`parsed_lines`."""
    return parsed.where(F.col("reason").isNull()).select("src_file", "line_no", *fields)


def damaged_lines(parsed: DataFrame) -> DataFrame:
    """The lines of :func:`parsed_lines` that could not be parsed, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")


def parse_lines(lines: DataFrame, header_table: DataFrame | None = None,
                fields=sales.RAW_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Landing lines as (raw sale rows, quarantined lines); empty lines and headers give neither."""
    parsed = parsed_lines(lines, header_table, fields)
    return good_rows(parsed, fields), damaged_lines(parsed)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw sale rows of the CSV files under ``path``, their fields found by header name.

    All fields are text, without type inference.  Use :func:`read_lines` with
    :func:`parse_lines` to keep the damaged lines as well.
    """
    return good_rows(parsed_lines(read_lines(spark, path)))
