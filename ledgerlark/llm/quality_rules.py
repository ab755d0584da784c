"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured by itself; hosts whose documents fail too often are
refused as a whole.  Small hosts are judged with care: their failure rate is
drawn towards the rate of all hosts by a beta prior fitted to the hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlark.llm.common import let, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MOST_WEIGHT = 1e6


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside a window of ``window`` words that occurs twice or more.

    Windows are sorted by hash, so equal ones are neighbours; then the places
    of repeated ones are sorted back and their lengths added without overlap.
    """
    def covered(places: Column) -> Column:
        gain = F.transform(places, lambda at, i: F.when(i == 0, F.lit(window)).otherwise(
            F.least(F.lit(window), at - F.get(places, i - 1))))
        return F.aggregate(gain, F.lit(0), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        marked = F.transform(ordered, lambda x, i: F.when(
            x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"]),
            x["at"]))
        return let(F.array_sort(F.array_compact(marked)), covered)

    def windows(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - window)
        return F.transform(starts, lambda at: F.struct(
            F.xxhash64(*[F.get(ws, at + i) for i in range(window)]).alias("hash"), at.alias("at")))

    return F.when(F.size(words) > window, let(F.sort_array(windows(words)), repeated)).otherwise(0)


def measure(docs: DataFrame, window: int = 3, doc_id: str = "doc_id", text: str = "text",
            host: str = "source") -> DataFrame:
    """One row per document: ``doc_id, host`` and what the rules look at.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in repeated windows).  Null text has no words.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACES), "")
    symbols = F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        _repeated_words(ws, window).cast("long").alias("n_repeat_words")))
    repeats = let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    return rows.select("doc_id", "host", counts.alias("counts"), symbols.cast("long").alias("n_symbols"),
                       repeats.cast("long").alias("n_dup_lines")).select(
        "doc_id", "host", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")


def prior_weight(moments: Row) -> float:
    """How many documents the prior counts for, from ``mean, share, square, chance`` over all hosts.

    A host of n documents strays from the mean m by m(1 - m)(1/n + (1 - 1/n)/(w + 1)) on
    average of its square, for a prior of weight w; ``chance`` is the mean of 1/n.
    """
    mean = moments["mean"] or 0.0
    if mean in (0.0, 1.0) or moments["chance"] == 1:
        return MOST_WEIGHT
    strayed = (moments["square"] - 2 * mean * moments["share"] + mean * mean) / (mean * (1 - mean))
    own = (strayed - moments["chance"]) / (1 - moments["chance"])
    return min(MOST_WEIGHT, max(1.0, 1 / own - 1)) if own > 0 else MOST_WEIGHT


def host_verdicts(failures: DataFrame, refuse_above: float = 0.5) -> DataFrame:
    """``host, documents, failed, rate, refused`` from rows of ``host`` and boolean ``failed``.

    ``rate`` is the mean of the host's beta posterior.  The prior's mean is the
    failure rate of all documents; its weight follows from how far hosts stray from that
    rate beyond what chance does to hosts of their size.  Where chance explains it
    all, every host is taken to fail at the common rate.  A null host stands for no
    host and gets no verdict.
    """
    hosts = stored(failures.filter(F.col("host").isNotNull()).groupBy("host")
                   .agg(F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failed")), "host-failures")
    share = F.col("failed") / F.col("documents")
    moments = hosts.agg(F.try_divide(F.sum("failed"), F.sum("documents")).alias("mean"), F.avg(share).alias("share"),
                        F.avg(share * share).alias("square"), F.avg(1 / F.col("documents")).alias("chance")).first()
    weight, mean = prior_weight(moments), moments["mean"] or 0.0
    rate = (F.col("failed") + mean * weight) / (F.col("documents") + weight)
    return hosts.withColumn("rate", rate).withColumn("refused", F.col("rate") > refuse_above)


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, refuse_above: float = 0.5,
                        doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measure documents, judge their hosts and decide which to keep.

    A document fails by itself with fewer than ``least_words`` words or more than
    the share ``most_repeated`` of them in repeated windows.  ``kept`` is false
    for those and for all documents of refused hosts.  Returns one row per input
    row: the columns of :func:`measure`, ``failed`` and ``kept``.
    """
    measured = measure(docs, doc_id=doc_id, text=text, host=host)
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words")))
    measured = stored(measured.withColumn("failed", failed), "quality-measures")
    refused = host_verdicts(measured, refuse_above).filter("refused").select("host", "refused")
    return (measured.join(refused, "host", "left")
            .withColumn("kept", ~F.col("failed") & F.col("refused").isNull()).drop("refused"))
