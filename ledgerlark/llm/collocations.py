"""Find phrases whose words occur together more often than apart, from counts of all phrases.

Counting follows suffix-tree construction by vertical partitioning.  A word
prefix that starts a large share of the text is extended by the next word until
its share is small, and prefixes are dealt into groups that each fit a memory
budget.  For every group one task builds the part of the suffix tree under its
prefixes, cut at the longest phrase, and reads each phrase's count from the totals
of its leaves.  Groups never meet: only prefixes that were extended lie in several
of them, and their partial counts are added up afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored

#: A-Z to a-z, tabs to blanks, and every character that ends a piece of text to a full stop.
SIMPLIFIED = bytes(range(256)).lower().translate(bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" ........."))
#: Bytes of text counted together before they are sent on.
RUN = 8_000_000
#: Bytes of text whose suffixes one group may hold.
BUDGET = 32_000_000
#: Slots in which the shares of prefixes are measured.
SLOTS = 1 << 20
#: Shares in which a language's phrases are ranked before its best are.
SHARES = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


class Suffixes:
    """All suffixes of some texts, cut after ``depth`` words or at the end of their piece.

    ``codes`` holds one row of word numbers per suffix (0 after its end),
    ``words`` the words by number and ``slots`` a hash of each of its prefixes.
    """

    def __init__(self, texts: list[bytes], lang: str, depth: int):
        tokens = b" . ".join(texts).translate(SIMPLIFIED).replace(b".", b" . ").split()
        table = pa.array([b".", *tokens], pa.large_binary()).dictionary_encode()
        self.words = table.dictionary.to_pylist()
        row = np.concatenate([table.indices.to_numpy()[1:], np.zeros(depth, np.int32)])
        codes = np.stack([row[i:len(row) - depth + i] for i in range(depth)], axis=1)
        for i in range(1, depth):
            codes[:, i][codes[:, i - 1] == 0] = 0
        self.codes = codes[codes[:, 0] > 0]
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in self.words], np.uint64)
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self.slots = np.empty(self.codes.shape, np.uint64)
        for i in range(depth):
            seed = ((seed ^ hashes[self.codes[:, i]]) * MIX)
            seed ^= seed >> np.uint64(29)
            self.slots[:, i] = seed


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a task by language, in runs of about ``RUN`` bytes."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            held[lang].append(text.as_py())
            size += len(held[lang][-1])
            if size > RUN:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def _texts(docs: DataFrame, lang: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(
        F.col("text").isNotNull())


def large_prefixes(texts: DataFrame, groups: int, depth: int) -> np.ndarray:
    """For each prefix length but the longest, whether the prefixes of a slot start too much text for a group.

    A share above an eighth of a group's must be above it in some task, so each
    task names its own large slots and nothing has to be added up.  The result has
    a fixed size.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((depth - 1, SLOTS), np.int64)
        for lang, run in text_runs(batches):
            suffixes = Suffixes(run, lang, depth)
            for i in range(depth - 1):
                counts[i] += np.bincount((suffixes.slots[:, i] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        # A few occurrences are no share of anything.
        length, slot = np.nonzero(counts > max(counts[0].sum() / (8 * groups), 100))
        yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(slot)], ["length", "slot"])

    large = np.zeros((depth, SLOTS), bool)
    found = texts.mapInArrow(each, "length long, slot long").distinct().toPandas()
    large[found["length"], found["slot"]] = True
    return large


def _distinct(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One row number per distinct row of word numbers below ``size``, and how often each occurs."""
    key = np.zeros(len(codes), np.int64)
    for column in codes.T:
        # Numbers stay small enough for one more word.
        if len(codes) and int(key.max()) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    return np.unique(key, return_index=True, return_counts=True)[1:]


def grouped_suffixes(texts: DataFrame, groups: int, depth: int) -> DataFrame:
    """The distinct suffixes of each run of text with their counts, packed into one row per group.

    Returns ``part, lang, words`` (joined by blanks), ``codes, counts`` and
    ``lengths`` (words in the prefix that decided the group) as arrays of numbers.
    """
    large = texts.sparkSession.sparkContext.broadcast(large_prefixes(texts, groups, depth))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, run in text_runs(batches):
            suffixes = Suffixes(run, lang, depth)
            first, counts = _distinct(suffixes.codes, len(suffixes.words))
            codes, slots = suffixes.codes[first], suffixes.slots[first]
            is_large = np.stack([large.value[i][(slots[:, i] % np.uint64(SLOTS)).astype(np.int64)] for i in range(depth)], axis=1)
            length = np.argmin(is_large, axis=1)
            part = (slots[np.arange(len(slots)), length] // np.uint64(SLOTS) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            number = np.zeros(len(suffixes.words), np.int32)
            rows = []
            for start, end in zip(bounds, bounds[1:]):
                own = order[start:end]
                used = np.unique(codes[own])
                used = used[used > 0]
                number[used] = np.arange(1, len(used) + 1)
                small = np.uint16 if len(used) < 1 << 16 else np.uint32
                rows.append((int(part[own[0]]), lang, b" ".join(suffixes.words[i] for i in used),
                             number[codes[own]].T.astype(small).tobytes(), counts[own].astype(np.uint32).tobytes(),
                             (length[own] + 1).astype(np.uint8).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                 ["part", "lang", "words", "codes", "counts", "lengths"])

    return texts.mapInArrow(each, "part long, lang string, words binary, codes binary, counts binary, lengths binary")


def subtree(rows: pd.DataFrame, depth: int, least: int) -> pd.DataFrame:
    """The phrases under one group's prefixes in one language, with their counts.

    Phrases shorter than the prefix they lie under are counted in part only, so
    they are returned whatever their count; of the others, those below ``least`` are
    left out.  The empty phrase counts all suffixes.
    """
    vocabulary: dict[bytes, int] = {b"": 0}
    codes, counts, lengths = [], [], []
    for words, own, times, length in zip(rows["words"], rows["codes"], rows["counts"], rows["lengths"]):
        known = words.split(b" ")
        number = np.array([0, *(vocabulary.setdefault(word, len(vocabulary)) for word in known)])
        codes.append(number[np.frombuffer(own, np.uint16 if len(known) < 1 << 16 else np.uint32).reshape(depth, -1)])
        counts.append(np.frombuffer(times, np.uint32))
        lengths.append(np.frombuffer(length, np.uint8))
    codes, counts, lengths = np.concatenate(codes, axis=1), np.concatenate(counts).astype(np.int64), np.concatenate(lengths)
    order = np.lexsort(codes[::-1])
    codes, counts, lengths = codes[:, order], counts[order], lengths[order]
    names = np.array([word.decode() for word in vocabulary], object)
    phrases, totals = [""], [counts.sum()]
    changed = np.zeros(len(counts), bool)
    changed[0] = True
    for level in range(depth):
        changed[1:] |= codes[level, 1:] != codes[level, :-1]
        first = np.flatnonzero(changed)
        total = np.add.reduceat(counts, first)
        kept = (codes[level, first] > 0) & ((total >= least) | (lengths[first] > level + 1))
        phrases += [" ".join(row) for row in names[codes[:level + 1, first[kept]].T]]
        totals += total[kept].tolist()
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "phrase": phrases, "n": totals})


def count_phrases(docs: DataFrame, depth: int = 4, least: int = 30, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each phrase of up to ``depth`` words occurs per language: ``lang, phrase, n``.

    Only counts of ``least`` or more are returned, and the empty phrase with the
    number of all words.  A-Z count as a-z; words are parted by blanks and tabs, and no
    phrase spans a line break or one of ``. , ; : ! ?``.  A null language is ``und``;
    a null text has no words.  Repeated rows count as often as they occur.
    """
    texts = _texts(docs, lang, text)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUDGET))
    # As many partitions as groups, so that no task gets more of them as the text grows.
    parts = grouped_suffixes(texts, groups, depth).repartition(groups, "part", "lang").groupBy("part", "lang").applyInPandas(
        lambda rows: subtree(rows, depth, least), "lang string, phrase string, n long")
    return (parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def _words(phrase: Column, start: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(start), F.lit(count)), " ")


def find_collocations(docs: DataFrame, top: int = 2000, depth: int = 4, least: int = 30, absorbed: int = 80,
                      lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to ``depth`` words per language that hold together best.

    A phrase is cut where it is weakest: ``a`` is its count, ``l`` and ``r`` those of
    the two parts, and ``score`` is a million times the Dice coefficient.  A phrase is
    left out if ``absorbed`` percent of its occurrences lie in one longer phrase.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words
    of the language.  Input rules are those of :func:`count_phrases`.
    """
    counts = stored(count_phrases(docs, depth, least, lang, text), "phrase-counts")
    length = F.size(F.split("phrase", " "))
    phrases = counts.where(length > 1).select("lang", "phrase", F.col("n").alias("a"), length.alias("length"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _words(F.col("phrase"), 1, F.col("cut")).alias("left"),
        _words(F.col("phrase"), F.col("cut") + 1, F.col("length")).alias("right"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", exact("a") * 2_000_000, exact("l") + exact("r"))
    weakest = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: _words(F.col("phrase"), start, size)))))
    longer = (phrases.where("length > 2").select("lang", "a", inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    inside = F.coalesce(exact("longer") * 100 >= exact("a") * absorbed, F.lit(False))
    ranked = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("at.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    # The best of each share of a language's phrases first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    candidates = weakest.join(longer, ["lang", "phrase"], "left").where(~inside).withColumn("share", share)
    best = ranked(ranked(candidates, "lang", "share"), "lang")
    words = counts.where("phrase = ''").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r",
                                           "n", "at.score")
