"""The corpus pipeline on rows whose ids are missing or shared."""

import os
import random
from collections import Counter

import corpus_pipeline
from tests.llm.helpers import DDL

WORDS = "the of and is not a house nice over street this river stone green walks never sings under bright old lamp".split()


def test_every_row_is_judged_on_its_own(spark, scratch_dir):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(12)]
    leaked = " ".join(rng.choices(WORDS, k=30))
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, f"{texts[5]} {leaked}"),
            (7, "12 34"), (3, texts[6]), (8, texts[6]), (8, texts[7]), (None, texts[8]), (9, texts[8]), (None, texts[9]),
            (None, texts[9])]
    docs = spark.createDataFrame([(key, text, "en", "a.example", len(text), "x") for key, text in rows], DDL)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert Counter(r["doc_id"] for r in placed) == {None: 4, 7: 2, 3: 1, 8: 1, 9: 1}
    assert len({r["ids_crc32"] for r in placed}) == len(placed)
