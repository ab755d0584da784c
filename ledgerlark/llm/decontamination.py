"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

The search runs over words: a table tells for each block of consecutive words
how far the next possible end of a passage is, so most positions are skipped;
where a passage may end, its last and first blocks pick the few candidates that
are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored

#: Every ASCII byte but digits and letters ends a word; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

#: Words of a benchmark searched for at a time; its tables take about a kilobyte a word.
WORDS_PER_BLOCK = 100_000
RESULT = "doc_id long, text string, n_words long, ranges array<long>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PassageSearch:
    """Wu-Manber tables for passages of one length in words."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]], length: int, block: int = 3):
        self.length, self.block = length, min(block, length)
        self.passages = passages
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[bytes, ...]]]] = {}
        for passage in passages:
            for end in range(self.block, length + 1):
                key = passage[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.skip), length - end)
            same_end = self.buckets.setdefault(passage[-self.block:], {})
            same_end.setdefault(passage[:self.block], []).append(passage)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(end, items) of every occurrence, by rising end."""
        end, total = self.length, len(words)
        length, block, shift, skip = self.length, self.block, self.shift, self.skip
        while end <= total:
            last = tuple(words[end - block:end])
            step = shift.get(last, skip)
            if step:
                end += step
                continue
            start = end - length
            for passage in self.buckets[last].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:end]) == passage:
                    yield end, self.passages[passage]
            end += 1


def build_searches(items: list[Row], window: int) -> list[PassageSearch]:
    """One search per passage length: windows of ``window`` words, and whole shorter items."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item in items:
        words = tuple(split_words(item["text"]))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            owners = by_length.setdefault(length, {}).setdefault(words[start:start + length], set())
            owners.update([item["item_id"]] if item["item_id"] is not None else [])
    return [PassageSearch(passages, length) for length, passages in by_length.items()]


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint ranges as a flat list start, end, start, end ..."""
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _search(docs: DataFrame, searches: list[PassageSearch]) -> DataFrame:
    """Add the occurrences of one block of passages to ``ranges`` and ``items``."""
    tables = docs.sparkSession.sparkContext.broadcast(searches)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, all_ranges, all_items = [], [], []
            for text, ranges, items in zip(batch["text"], batch["ranges"], batch["items"]):
                words = split_words(text)
                found = set(items)
                spans = list(zip(ranges[::2], ranges[1::2]))
                for search in tables.value:
                    for end, owners in search.find(words):
                        found |= owners
                        start = end - search.length
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                        else:
                            spans.append((start, end))
                counts.append(len(words))
                all_ranges.append(_merge_ranges(spans))
                all_items.append(sorted(found))
            yield batch.assign(n_words=counts, ranges=all_ranges, items=all_items)

    return docs.mapInPandas(each, RESULT)


def search_blocks(benchmark: DataFrame, window: int, words_per_block: int, item_id: str,
                  item_text: str) -> Iterator[list[PassageSearch]]:
    """The search tables of a benchmark, block by block.

    Blocks hold about ``words_per_block`` words, however long the items are; only an
    item that is longer by itself makes a larger one.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), "[^\\x{80}-\\x{10FFFF}0-9A-Za-z]+")))).first()[0]
    n_blocks = max(1, -(-(size or 0) // words_per_block))
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        yield build_searches(items.filter(in_block).collect(), window)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, words_per_block: int = WORDS_PER_BLOCK,
                      text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents in which no passage of a benchmark item occurs; see :func:`find_passages`.

    All columns stay, and rows pass through the search, so no text is moved.  Null
    and empty texts hold no passage and stay.
    """
    def clean(docs: DataFrame, searches: list[PassageSearch]) -> DataFrame:
        tables = docs.sparkSession.sparkContext.broadcast(searches)

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = map(split_words, batch.column(text).to_pylist())
                yield batch.filter(pa.array([all(next(search.find(words), None) is None for search in tables.value)
                                             for words in texts], pa.bool_()))

        return docs.mapInArrow(each, docs.schema)

    for number, searches in enumerate(search_blocks(benchmark, window, words_per_block, item_id, item_text)):
        docs = clean(stored(docs, "passages-searched") if number else docs, searches)
    return docs


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, words_per_block: int = WORDS_PER_BLOCK,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole of an item
    with fewer words; items without words have none.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``ranges`` (word numbers start, end, start, end
    ..., ends exclusive) and ``items`` (distinct ids as text, sorted).  Items
    without an id mark words but are not named.  Null and empty texts have no
    words; other columns are ignored.

    The benchmark is taken in blocks of about ``words_per_block`` words, so the
    search tables in memory stay bounded for a benchmark of any size; each
    further block is one more pass over the documents.
    """
    result = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("ranges"), F.array().cast("array<string>").alias("items"))
    for number, searches in enumerate(search_blocks(benchmark, window, words_per_block, item_id, item_text)):
        result = _search(stored(result, "passages-found") if number else result, searches)
    return result.drop("text")


def hit_words(ranges: str = "ranges"):
    """Number of words inside the ranges returned by :func:`find_passages`."""
    signed = F.transform(ranges, lambda bound, i: F.when(i % 2 == 1, bound).otherwise(-bound))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
