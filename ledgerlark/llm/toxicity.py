"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models predict the next letter from the four before it: one learned from
toxic, one from ordinary documents.  What a class has seldom seen is backed off
to continuation counts that both classes share, so rare expressions weigh the
same on either side.  A text's score compares the two log-likelihoods per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored, text_pieces

ORDER = 5
DISCOUNT = 0.75
#: Standard errors by which a toxic count must differ from the shared expectation.
EVIDENCE = 3.0
#: Slots of the table that holds the class comparison; n-grams that meet in a slot pool their evidence.
SLOTS = 1 << 22
PIECE = 1_000_000
#: Enough bits to number the texts of a piece.
OWNER_BITS = 22
#: Bins of the calibration curve and the range of mean log-likelihood ratios they cover.
BINS, REACH = 4096, 2.0
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of ``ORDER`` UTF-8 bytes, as numbers, and the text each is from.

    Letters are lower-cased, everything else counts as a blank, and runs of
    blanks as one.  Every text starts and ends with a blank.
    """
    parts = [b" " + text.lower().encode() + b" " for text in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(part) for part in parts])[keep]
    data = np.where(letter, raw, 32)[keep].astype(np.int64)
    total = max(0, len(data) - ORDER + 1)
    grams = np.zeros(total, np.int64)
    for i in range(ORDER):
        grams = grams << 8 | data[i:i + total]
    inside = owner[:total] == owner[len(data) - total:]
    return grams[inside], owner[:total][inside]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * SPREAD >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """``gram, ordinary, toxic``: in how many texts of each class of ``labelled`` (text, toxic) an n-gram occurs."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for rows, pieces in text_pieces(list(batch["text"]), PIECE):
                grams, owner = letter_grams(pieces)
                once = np.unique(grams << OWNER_BITS | owner)
                classes = toxic[rows][once & (1 << OWNER_BITS) - 1]
                found, count = np.unique(once >> OWNER_BITS << 1 | classes, return_counts=True)
                yield pd.DataFrame({"gram": found >> 1, "ordinary": np.where(found & 1, 0, count),
                                    "toxic": np.where(found & 1, count, 0)})

    pairs = labelled.mapInPandas(each, "gram long, ordinary long, toxic long")
    return pairs.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _low(column: str, letters: int) -> Column:
    return F.col(column).bitwiseAND((1 << 8 * letters) - 1)


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """``gram, shared``: probability of each gram's last letter after its last ``ORDER - 2`` others.

    Counts are numbers of distinct preceding letters, pooled over both classes.
    """
    levels, finer = [], grams.select("gram")
    for letters in range(ORDER - 1, 0, -1):
        finer = finer.select(_low("gram", letters).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
        finer = stored(finer, "letter-continuations")
        levels.append((letters, finer))
    known = None
    for letters, counts in reversed(levels):
        counts = counts.withColumn("context", F.shiftright("gram", 8))
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        joined = counts.join(contexts, "context").withColumn("lower", _low("gram", letters - 1))
        joined = joined.join(known, "lower") if known is not None else joined.withColumn("shared", F.lit(1 / 256))
        share = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")
        known = joined.select(F.col("gram").alias("lower"), share.alias("shared"))
    return known


def class_ratios(grams: DataFrame) -> DataFrame:
    """``key, ratio, n``: log(toxic / ordinary) probability of the last letter of every n-gram seen.

    Each class backs off to the estimate from both classes' counts, and that to
    the shared continuation counts.  Where the toxic count is no clear evidence
    against the shared estimate, both classes use that, and the ratio is 0.
    """
    seen = grams.withColumn("context", F.shiftright("gram", 8)).withColumn("lower", _low("gram", ORDER - 1))
    seen = seen.withColumn("both", F.col("ordinary") + F.col("toxic"))
    sides = ("ordinary", "toxic", "both")
    contexts = seen.groupBy("context").agg(
        *[F.sum(side).alias(f"{side}_total") for side in sides],
        *[F.sum(F.least(F.col(side), F.lit(DISCOUNT))).alias(f"{side}_freed") for side in sides])

    def chance(side: str, backoff: Column) -> Column:
        own = F.greatest(F.col(side) - DISCOUNT, F.lit(0.0))
        share = (own + F.col(f"{side}_freed") * backoff) / F.col(f"{side}_total")
        return F.when(F.col(f"{side}_total") > 0, share).otherwise(backoff)

    pooled = seen.join(contexts, "context").join(_shared_backoff(grams), "lower").withColumn(
        "pooled", chance("both", F.col("shared")))
    ratio = F.log(chance("toxic", F.col("pooled")) / chance("ordinary", F.col("pooled")))
    expected = F.col("toxic_total") * F.col("pooled")
    differs = F.abs(F.col("toxic") - expected) > EVIDENCE * F.sqrt(expected + 0.5)
    return pooled.select(F.col("gram").alias("key"), F.when(differs, ratio).otherwise(0.0).alias("ratio"),
                         F.col("both").alias("n"))


def _slot_table(ratios: DataFrame) -> np.ndarray:
    """The ratios in ``SLOTS`` slots, whatever their number; n-grams never seen count 0."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slot": _slots(batch["key"].to_numpy()), "sum": batch["ratio"] * batch["n"],
                                "n": batch["n"]})

    slots = (ratios.mapInPandas(each, "slot long, sum double, n long").groupBy("slot")
             .agg((F.sum("sum") / F.sum("n")).cast("float").alias("ratio")).toArrow())
    table = np.zeros(SLOTS, np.float32)
    table[slots["slot"].to_numpy()] = slots["ratio"].to_numpy()
    return table


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by slot, and the calibration curve from their mean to a probability."""

    ratios: np.ndarray
    curve: np.ndarray

    def mean_ratios(self, texts: list[str | None]) -> np.ndarray:
        """log(toxic / ordinary) likelihood per letter of each text; 0 for a text without letters."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, pieces in text_pieces(texts, PIECE // 2):
            grams, owner = letter_grams(pieces)
            text = np.array(rows)
            np.add.at(total, text, np.bincount(owner, np.take(self.ratios, _slots(grams)), len(pieces)))
            np.add.at(count, text, np.bincount(owner, minlength=len(pieces)))
        return total / np.maximum(count, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.curve[_bin(self.mean_ratios(texts))]


def _bin(ratio: np.ndarray) -> np.ndarray:
    return np.clip((ratio + REACH) / (2 * REACH) * BINS, 0, BINS - 1).astype(np.int64)


def rising_curve(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Share of toxic documents per bin, made non-decreasing by pooling neighbours.

    The overall share counts as one more document in each pool; bins between
    two pools are interpolated.
    """
    prior = (toxic.sum() + 0.5) / (toxic.sum() + ordinary.sum() + 1)
    pools: list[list[float]] = []
    for i in np.flatnonzero(ordinary + toxic):
        pools.append([toxic[i], ordinary[i] + toxic[i], i, i])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, total, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + total, pools[-1][2], last]
    if not pools:
        return np.full(len(ordinary), prior)
    bins = [edge for pool in pools for edge in pool[2:]]
    shares = [(pool[0] + prior) / (pool[1] + 1) for pool in pools for _ in (0, 1)]
    return np.maximum.accumulate(np.interp(np.arange(len(ordinary)), bins, shares))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         label: str = "toxic") -> ToxicityModel:
    """Learn from every document of ``docs`` that ``labels`` marks 0 or 1.

    Half of them, chosen by an id hash, give the counts of the two models; the
    other half calibrates the probability.  An id with both labels counts
    as toxic.  Rows with a null id or label teach nothing.
    """
    marks = (labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id"))
             .agg(F.max(label).cast("int").alias("toxic")))
    known = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna()
                   .join(marks.hint("merge"), "doc_id"), "toxicity-labelled")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    grams = stored(count_grams(known.filter(~calibrates).select("text", "toxic")), "letter-counts")
    model = ToxicityModel(_slot_table(class_ratios(grams)), np.zeros(BINS))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bin": _bin(shared.value.mean_ratios(list(batch["text"]))), "toxic": batch["toxic"]})

    bins = (known.filter(calibrates).select("text", "toxic").mapInPandas(each, "bin long, toxic int")
            .groupBy("bin", "toxic").count().toArrow().to_pandas())
    sides = [np.bincount(part["bin"], part["count"], BINS) for part in (bins[bins.toxic == 0], bins[bins.toxic == 1])]
    return ToxicityModel(model.ratios, rising_curve(*sides))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that it is toxic.

    Whole texts are read.  Null texts and texts without letters get the score of
    a text that favours neither class.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(list(batch["text"]))})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(each, "doc_id long, score double")
