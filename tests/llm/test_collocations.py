"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlark.llm import collocations, queries
from tests.llm.brute_force import lower_ascii
from tests.llm.helpers import ODD_TEXTS, docs_frame


def plain_counts(rows, depth=4):
    """{language: {phrase: count}}, the empty phrase counting all words."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower_ascii(text or "")):
            words = re.findall("[^ \t]+", piece)
            own = counts[lang or "und"]
            own[""] += len(words)
            for size in range(1, depth + 1):
                own.update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, top, least=30):
    found = []
    for lang, counts in plain_counts(rows).items():
        phrases = {p: n for p, n in counts.items() if n >= least and " " in p}
        longer = defaultdict(int)
        for phrase, n in phrases.items():
            words = phrase.split(" ")
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    part = " ".join(words[i:i + size])
                    longer[part] = max(longer[part], n)
        scored = []
        for phrase, a in phrases.items():
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            if 100 * longer[phrase] < 80 * a:
                scored.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, counts[""], -score))
    return sorted(found)


def wordy_texts(count, words, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(words, weights=range(len(words), 0, -1))[0] + rng.choices([" ", "\t ", ", ", ".\n", ""], [90, 3, 3, 3, 1])[0]
                    for _ in range(rng.randrange(400))) for _ in range(count)]


WORDS = ["the", "The", "of", "é", "É", "São Paulo", "in the end", "b\x00", "x\x1fy", "n" * 40, "😀", "to be or", "word", "rare"]


@pytest.mark.parametrize("least", [2, 30])
def test_phrase_counts(spark, least):
    texts = wordy_texts(60, WORDS, 1) + ODD_TEXTS + ["again and again and again. " * 500] * 3
    langs = [["en", None, "de"][i % 3] for i in range(len(texts))]
    docs = docs_frame(spark, texts, lang=langs).repartition(5)
    got = {(r["lang"], r["phrase"]): r["n"] for r in collocations.count_phrases(docs, least=least).collect()}
    expected = {(lang, phrase): n for lang, counts in plain_counts(zip(texts, langs)).items() for phrase, n in counts.items()
                if n >= least or phrase == "" and n}
    assert got == expected


def test_frequent_prefixes_are_extended(spark):
    # Prefixes may end with their piece: "again" does so as often as it goes on.
    texts = ["again and again and again. " * 500] * 3
    large = collocations.large_prefixes(collocations._texts(docs_frame(spark, texts), "lang", "text"), 8, 4)
    assert large.sum(axis=1).tolist() == [2, 3, 4, 0]


def test_collocations_equal_plain_counting(spark):
    texts = wordy_texts(150, WORDS, 2)
    langs = [["en", None, "und"][i % 3] for i in range(len(texts))]
    got = sorted(map(tuple, collocations.find_collocations(docs_frame(spark, texts, lang=langs), top=40).collect()))
    assert got == plain_collocations(zip(texts, langs), 40)
    assert {row[0] for row in got} == {"en", "und"}


def test_nothing_to_count(spark):
    assert collocations.find_collocations(docs_frame(spark, [None, "", " . "])).count() == 0
    assert collocations.find_collocations(docs_frame(spark, ["a"]).limit(0)).count() == 0


def test_registered_result(spark, small_dir):
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = sorted(map(tuple, queries.collocations_by_language(spark, small_dir).collect()))
    assert got and got == plain_collocations(rows, 2000)
