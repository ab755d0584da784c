"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import (collocations, decontamination, fill_in_middle, language, licenses, near_duplicates, packing,
                            personal_data, quality_rules, subwords, toxicity)
from ledgerlark.llm.common import held_out


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _digest(parts: Column) -> Column:
    """SHA-256 of an array of texts, joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    names = F.array(*[F.lit(kind.name) for kind in personal_data.KINDS])
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    count = lambda number: F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")
    counts = [count(number).alias(f"n_{kind.name}") for number, kind in enumerate(personal_data.KINDS)]
    return personal_data.find_personal_data(read(spark, sf_dir, "documents")).select(
        "doc_id", *counts, _digest(written("base")).alias("base_sha256"),
        F.array_join(written("spans"), ",").alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = read(spark, sf_dir, "documents")
    model = language.train_language_model(docs.filter(~held_out("doc_id")))
    return language.identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"),
                                                           "lang_pred", "score", "spans")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from labels that are not held out."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.find_licenses(read(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats ten words or more of a benchmark item."""
    found = decontamination.find_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    hit = decontamination.hit_words("ranges")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document and whether it and its host pass the rules."""
    return quality_rules.apply_quality_rules(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicates.near_duplicates(read(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = subwords.encode_texts(read(spark, sf_dir, "documents"), model)
    return subwords.decode_ids(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def middle_last_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document was rearranged for filling in its middle, with digests of the result and of the text restored."""
    made = fill_in_middle.fill_in_middle(read(spark, sf_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def collocations_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.find_collocations(read(spark, sf_dir, "documents"))
