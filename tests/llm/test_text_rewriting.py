"""Subword ids and fill-in-the-middle examples against plain Python and the library's own results."""

import hashlib
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlark.llm import fill_in_middle, queries, subwords
from tests.llm.helpers import ODD_TEXTS, docs_frame

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with markers, control characters and white space in unusual places.
STRANGE = [" ", "  a  b ", "a▁b", "▁", " ▁ a", "a ", " a", "\n\n x\t\ty\r", "<s>hi</s> <unk>", "é😀\x00z", "a　b ½ Å", "<P>x", "a <M> b",
           "<S", "ab <", "> a<", "x" * 63 + " " + "é" * 40 + " y", "<" * 70 + " z z"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_texts(count, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(["a", "b", "é", "😀", " ", " ", "\n", "<", "▁", "the", " of"], k=rng.randrange(1, 300))) for _ in range(count)]


def middle_last(doc_id, text):
    """The expected row, made step by step."""
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version(spark):
    texts = ODD_TEXTS + STRANGE * 6 + random_texts(300)
    rows = fill_in_middle.fill_in_middle(docs_frame(spark, texts)).withColumn(
        "restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == middle_last(r["doc_id"], text), text
        assert r["restored"] == (text or "")


def test_fenwick_descent_finds_the_block():
    counts = fill_in_middle.np.array([[2, 5], [0, 1], [3, 7], [1, 1], [0, 4]])
    block, before = fill_in_middle.FenwickTree(counts).descend(fill_in_middle.np.array([1, 2, 3, 5, 6]))
    assert block.tolist() == [0, 0, 2, 2, 3] and before.tolist() == [[0, 0], [0, 0], [2, 6], [2, 6], [5, 13]]


def test_ids_equal_the_librarys(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ODD_TEXTS + STRANGE + random_texts(300)
    rows = subwords.decode_ids(subwords.encode_texts(docs_frame(spark, texts), MODEL), MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = model.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == ids and r["text"] == model.decode(ids)


def test_indivisible_vocabularies_encode_whole_texts():
    encoder = subwords.ChunkEncoder(MODEL)
    assert encoder.divisible
    encoder.divisible = False
    for text in STRANGE:
        ids, bounds = encoder.encode([text, None, text])
        assert ids[bounds[2]:bounds[3]].tolist() == encoder.model.encode(text) and bounds[1] == bounds[2]


@pytest.mark.parametrize("operator", [fill_in_middle.fill_in_middle, lambda docs: subwords.encode_texts(docs, MODEL)])
def test_ids_and_repeats_survive(spark, operator):
    large = 9007199254740993
    docs = spark.createDataFrame([(large, "a b"), (None, "a b"), (large, "a b")], "doc_id long, text string")
    assert sorted(str(r[0]) for r in operator(docs).collect()) == [str(large), str(large), "None"]
    assert operator(docs.limit(0)).count() == 0


def test_registered_results(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = {r["doc_id"]: r for r in queries.subword_ids(spark, small_dir).collect()}
    made = {r["doc_id"]: r for r in queries.middle_last_examples(spark, small_dir).collect()}
    assert ids.keys() == made.keys() == texts.keys()
    for key, text in texts.items():
        own = model.encode(text)
        assert tuple(ids[key]) == (key, len(own), sha(",".join(map(str, own))), sha(model.decode(own)))
        *numbers, output = middle_last(key, text)
        assert tuple(made[key]) == (key, *numbers, sha(output), sha(text))
