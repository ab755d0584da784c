"""Pack documents into training sequences by linear grouping.

Only how many pieces have each length matters for the plan, and lengths are
bounded by the sequence size, so the plan is made from a table of at most that
many counts, whatever the number of documents:

1. Large lengths are split into groups of equal size, and each group's lengths
   are rounded up to its largest, which leaves few sizes.
2. Configurations (which sizes share a sequence) are chosen one by one: the
   largest size left, with the sizes that fill the rest best.
3. Real pieces take the places of the rounded ones, which opens small gaps.
4. Small pieces go, longest first, into the tightest gap that holds them.

The plan maps ranges of ranks (the n-th piece of a length) to sequences; each
piece then finds its own place without meeting the others.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of this much white space are split off first: the pattern needs memory for each of their characters.
LONG_RUN = 10_000
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = re.compile(rf"{BLANK}(?<!{BLANK}{BLANK}){BLANK}{{{LONG_RUN - 1},}}+")
#: Texts on either side of this token are tokenized on their own.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
END_ID = 2


class ByteTokenizer:
    """The byte-level vocabulary stored in ``folder``.

    tiktoken gives the same ids as the vocabulary's ``tokenizers`` file several
    times faster.  ``<|endoftext|>`` written in a text is one token, as there.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("byte_bpe_50k_blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text of any length."""
        first, *others = text.split(SPECIAL)
        ids = self._encode_part(first)
        for part in others:
            ids.append(SPECIAL_ID)
            ids += self._encode_part(part)
        return ids

    def _encode_part(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.words.encode_ordinary(text)
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The last blank before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[start:run.start()])
            ids += self.blanks.encode_ordinary(text[run.start():end])
            start = end
        return ids + self.words.encode_ordinary(text[start:])


def cut_points(total: int, size: int) -> list[int]:
    """Starts of a document's pieces: all but the first have ``size`` tokens."""
    return [0, *range(total % size or size, total, size)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = 1024, with_ids: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut those longer than ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    token ``ids``.  Every document ends with token 2, so a null or empty text is
    one piece of one token.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.encode(value or ""), END_ID], "<u4")
                starts = cut_points(len(ids), size)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[start:end]
                    rows.append((key, piece, start, end - start, zlib.crc32(part.tobytes()), part)[:6 if with_ids else 5])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(each, schema)


class PackingPlan:
    """Places for all pieces, computed from the number of pieces per length.

    ``runs`` holds (length, first rank, count, first sequence): the pieces of
    that length with these ranks go to consecutive sequences, one to each.
    """

    def __init__(self, counts: dict[int, int], size: int, groups: int = 1024, small: float = 1 / 16):
        self.size, self.sequences = size, 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.used: dict[int, int] = defaultdict(int)
        #: Sequences by free tokens: gap -> [(first sequence, count)].
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open: list[int] = []
        limit = int(size * small)
        large = {n: c for n, c in counts.items() if n > limit and c}
        self._fill_configurations(self._linear_groups(large, groups))
        for length in sorted((n for n, c in counts.items() if n <= limit and c), reverse=True):
            self._best_fit(length, counts[length])

    @staticmethod
    def _linear_groups(counts: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
        """Groups of equal size by falling length: rounded size -> [[length, count], ...]."""
        share = max(1, -(-sum(counts.values()) // groups))
        result: dict[int, list[list[int]]] = {}
        room, top = 0, 0
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                if not room:
                    room, top = share, length
                taken = min(room, left)
                result.setdefault(top, []).append([length, taken])
                room, left = room - taken, left - taken
        return result

    def _best_configuration(self, left: dict[int, int]) -> dict[int, int]:
        """The largest size left and the sizes that fill the rest of a sequence best."""
        top = max(left)
        free = self.size - top
        reached = 1
        steps: list[tuple[int, int]] = []
        for size in sorted((s for s in left if s <= free), reverse=True):
            copies = min(left[size] - (size == top), free // size)
            for _ in range(copies):
                grown = reached | (reached << size) & ((1 << (free + 1)) - 1)
                if grown == reached:
                    break
                steps.append((size, reached))
                reached = grown
            if reached >> free & 1:
                break
        fill, chosen = reached.bit_length() - 1, {top: 1}
        for size, before in reversed(steps):
            if not before >> fill & 1:
                chosen[size] = chosen.get(size, 0) + 1
                fill -= size
        return chosen

    def _fill_configurations(self, grouped: dict[int, list[list[int]]]) -> None:
        left = {size: sum(count for _, count in members) for size, members in grouped.items()}
        while left:
            chosen = self._best_configuration(left)
            repeat = min(left[size] // uses for size, uses in chosen.items())
            places = []
            for size, uses in chosen.items():
                for _ in range(uses):
                    places.append(self._take(grouped[size], repeat))
                left[size] -= uses * repeat
                if not left[size]:
                    del left[size]
            self._open_sequences(places, repeat)

    @staticmethod
    def _take(members: list[list[int]], count: int) -> list[tuple[int, int]]:
        """Real lengths for ``count`` places of one size, as (length, count)."""
        taken = []
        while count:
            length, there = members[-1]
            n = min(there, count)
            taken.append((length, n))
            members[-1][1] -= n
            count -= n
            if not members[-1][1]:
                members.pop()
        return taken

    def _open_sequences(self, places: list[list[tuple[int, int]]], count: int) -> None:
        first, self.sequences = self.sequences, self.sequences + count
        filled = defaultdict(int)
        for place in places:
            at = 0
            for length, n in place:
                self._put(length, n, first + at)
                filled[at] += length
                filled[at + n] -= length
                at += n
        total, bounds = 0, sorted(filled)
        for start, end in zip(bounds, bounds[1:]):
            total += filled[start]
            self._add_gap(self.size - total, first + start, end - start)

    def _put(self, length: int, count: int, sequence: int) -> None:
        self.runs.append((length, self.used[length], count, sequence))
        self.used[length] += count

    def _add_gap(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not self.gaps[gap]:
                insort(self.open, gap)
            self.gaps[gap].append((sequence, count))

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self.open, length)
            if at == len(self.open):
                opened = -(-count // (self.size // length))
                self._add_gap(self.size, self.sequences, opened)
                self.sequences += opened
                continue
            gap = self.open[at]
            sequence, there = self.gaps[gap].pop()
            if not self.gaps[gap]:
                self.open.pop(at)
            taken = min(there, count)
            self._put(length, taken, sequence)
            self._add_gap(gap, sequence + taken, there - taken)
            self._add_gap(gap - length, sequence, taken)
            count -= taken

    def sequence_of(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The sequence of the ``rank``-th piece (from 0) of each ``length``."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        place = np.empty(len(length), np.int64)
        for value in np.unique(length):
            own, rows = runs[runs[:, 0] == value], length == value
            run = np.searchsorted(own[:, 1], rank[rows], "right") - 1
            place[rows] = own[run, 3] + rank[rows] - own[run, 1]
        return place


def pack(pieces: DataFrame, size: int = 1024, groups: int = 1024, salts: int = 256) -> DataFrame:
    """Give every piece of :func:`token_pieces` a ``sequence_id`` and an ``offset``.

    No sequence holds more than ``size`` tokens, and offsets leave no gap.
    ``pieces`` should be a stored table: it is read twice.  Ranks within a length
    are counted in ``salts`` buckets, so a length shared by most pieces is
    numbered in parallel; pieces that agree in every column are interchangeable.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)).cast("int")
    salted = pieces.withColumn("bucket", bucket)
    counts = stored(salted.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("pieces")), "piece-lengths")
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(PackingPlan(by_length, size, groups))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("number", F.row_number().over(order))
              .join(F.broadcast(offsets), ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("number") - 1)
              .drop("bucket", "number", "before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = plan.value.sequence_of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop(columns="rank").assign(sequence_id=places)[names]

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id"]
    placed = ranked.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long")
    within = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = 1024, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of ``size`` tokens as the plan finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Repeated rows are packed as often as they occur;
    other columns are ignored.
    """
    return pack(stored(token_pieces(docs, tokenizer_dir, size, doc_id=doc_id, text=text), "token-pieces"), size)


def fill_sequences(docs: DataFrame, packed: DataFrame, tokenizer_dir: str, size: int = 1024,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id, ids, doc_ids``.

    ``docs`` are the documents that were packed.  Pieces that agree in content
    fill each other's places.
    """
    keys = ["doc_id", "piece", "ids_crc32"]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    ids = token_pieces(docs, tokenizer_dir, size, True, doc_id, text).select(*keys, "ids").withColumn("copy", number)
    places = packed.withColumn("copy", number)
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"i.{k}")) for k in (*keys, "copy")]
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "p.doc_id")))
    return (places.alias("p").join(ids.alias("i"), same).groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))
