"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage reads what its predecessor kept.  ``run`` stores every stage's result
in the session's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored
from ledgerlark.llm.decontamination import drop_contaminated
from ledgerlark.llm.language import keep_known_languages, train_language_model
from ledgerlark.llm.near_duplicates import near_duplicates
from ledgerlark.llm.packing import pack_documents
from ledgerlark.llm.personal_data import redact


#: Names each row from the first stage on: ``doc_id`` may be missing or shared by different texts.
ROW = "corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own in ``corpus_row``, stored so that it never changes."""
    if ROW in docs.columns:
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the language found."""
    keyed = docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())
    return keep_known_languages(keyed, train_language_model(keyed, doc_id=ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document without an id is kept only if none of its group has one.
    """
    docs = _numbered(docs)
    groups = near_duplicates(docs, shingle_words=3, max_bits=3, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item, or the whole of a shorter one.

    Null and empty texts repeat nothing and stay.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text.

    Null texts stay null, without a length.
    """
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 1,024 tokens; a null or empty text is just its end mark."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], size=1024)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
