"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    The stored table cuts the lineage, so a lost executor repeats one stage,
    and lets several readers share costly work.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use`` as a variable."""
    return F.transform(F.array(value), use)[0]


def held_out(doc_id: str) -> Column:
    """True for the third of the documents on which nothing is learned.

    A document without an id is never held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def text_pieces(texts: list[str | None], limit: int) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row numbers, texts) of about ``limit`` characters.

    Texts longer than that are cut at a blank (or, without one, at the limit)
    into pieces that keep their row number, so memory stays bounded while
    every character is seen.
    """
    rows: list[int] = []
    group: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        start, end = 0, len(text or "")
        while start < end:
            stop = min(end, start + limit)
            if stop < end:
                blank = text.rfind(" ", start + 1, stop)
                stop = blank if blank > start else stop
            if size and size + stop - start > limit:
                yield rows, group
                rows, group, size = [], [], 0
            rows.append(row)
            group.append(text[start:stop])
            size += stop - start
            start = stop
    if rows:
        yield rows, group


def row_groups(texts: pa.Array, limit: int) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive whole texts of about ``limit`` bytes, with the number of the first; longer ones stand alone."""
    start, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > limit:
            yield start, texts.slice(start, row - start).to_pylist()
            start, size = row, 0
        size += length
    if start < len(texts):
        yield start, texts.slice(start).to_pylist()
