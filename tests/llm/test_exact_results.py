"""Operators whose results can be stated exactly, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlark.llm import decontamination, near_duplicates, personal_data, quality_rules
from ledgerlark.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.helpers import DDL, ODD_TEXTS, docs_frame


def random_texts(seed, count, words="the of and cat dog sat on a mat in"):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(words.split(), k=rng.randint(1, 60))) for _ in range(count)]
    return texts + [t.replace("cat", "Cat", 1) for t in texts[:5]] + [f"{t}\n{t}\n\n{t}|#" for t in texts[:5]]


# All personal data below is made up for the tests.
PERSONAL = [
    "write to jo.doe+x@mail.example.com. or a@b.c..d@e.f, a@b.c.%x@d.e", "@x.y a@b a@b. a@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 1  2 3", "call +49 (30) 1234-5678. or +1 2", "é€ +44 20 7946 0958é 4539578763621486",
    "1.2.3.999.1.2.3.4", "+1 ...... 2 +123456789012345678", "5500 0000 0000 0004 5500 0000 0000 0004"]


def test_personal_data_spans(spark):
    texts = PERSONAL + ODD_TEXTS
    found = personal_data.find_personal_data(docs_frame(spark, texts)).collect()
    spans = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found}
    assert spans == {i: brute_force.personal_data(t) for i, t in enumerate(texts)}
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in found)


def test_context_reveals_identifiers_of_unknown_form(spark):
    # Made-up contacts: nine known numbers teach the pattern, the tenth has another form.
    texts = [f"please call +49 30 555{i:04d} today" for i in range(9)] + ["please call 5550199 today", "room 5550199 is free"]
    docs = docs_frame(spark, texts)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[9] == [(3, 12, 19)] and found[10] == []
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert redacted[0] == "please call [PHONE] today"
    assert redacted[9] == "please call [ID] today"
    assert redacted[10] == texts[10]


def test_context_reveals_grouped_numbers(spark):
    # Made-up contacts and cards; no grouped number below has a known form.
    texts = ([f"please call +49 30 555{i:04d} today" for i in range(9)] + [f"my card 4111 1111 1111 1111 {'x' * i}" for i in range(2)]
             + ["my card 5500 0000 0000 0004", "my card 4012888888881881"])
    hidden = ["555 0199", "(030) 555-0199", "030 (555) 01.99", "555.0199", "55 5 01 99", "DE89 3704 0044 0532 0130 00", "5550199"]
    texts += [f"please call {number} today" for number in hidden] + ["my card 4111 1111 1111 1112 expired", "room 555 0199 is free"]
    docs = docs_frame(spark, texts)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    for i, number in enumerate(hidden, 13):
        assert found[i] == [(3, 12, 12 + len(number))]
        assert redacted[i] == "please call [ID] today"
    assert found[20] == [(2, 8, 27)] and redacted[20] == "my card [ID] expired"
    assert found[21] == [] and redacted[21] == texts[21]


def test_redaction_replaces_every_span_once(spark):
    texts = PERSONAL + ODD_TEXTS + ["ring +33.1.42.68.53.00 now", "1.2.3.4 5555 4444 3333 1111", "é" * 4090 + " a@b.c 1.2.3.4 " + "é" * 9000 + " +49 30 1234567"]
    docs = docs_frame(spark, texts).withColumnRenamed("value", "content").withColumn("found", F.lit(1))
    got = {r["doc_id"]: r for r in personal_data.redact(docs).collect()}
    for i, text in enumerate(texts):
        expected, end = "", 0
        for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in brute_force.personal_data(text)):
            expected += text[end:start] + (f"[{brute_force.FORMS[kind][0].upper()}]" if start >= end else "")
            end = max(end, stop)
        assert got[i]["text"] == (None if text is None else expected + text[end:])
        assert (got[i]["content"], got[i]["found"]) == ("x", 1)


def test_a_pattern_does_not_confirm_itself(spark):
    # Made-up phone and stock numbers after the same word.
    texts = [f"ref +49 30 555{i:04d}" for i in range(4)] + [f"ref 77{i:05d}" for i in range(7)]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs_frame(spark, texts)).collect()}
    assert [redacted[i] for i in range(11)] == ["ref [PHONE]"] * 4 + texts[4:]


@pytest.mark.parametrize("at_once", [1, 1000])
def test_many_patterns_are_looked_up_in_blocks(spark, at_once):
    docs = docs_frame(spark, ["one 12345 two 23456 three 34567", "two 9999", "three 1234"]).select("doc_id", "text")
    patterns = spark.createDataFrame([("one", 3), ("12345 two", 2), ("two", 1)], "before string, kind int")
    got = {r["doc_id"]: sorted(map(tuple, r["found"])) for r in personal_data.add_discoveries(personal_data.scan(docs), patterns, at_once).collect()}
    assert got == {0: [(1, 14, 19), (3, 4, 9)], 1: [(1, 4, 8)], 2: []}


def test_near_duplicate_groups(spark):
    texts = random_texts(1, 60) + ODD_TEXTS[:6] + ODD_TEXTS[9:12]
    prints = [brute_force.fingerprint(t) for t in texts]
    got = sorted(near_duplicates.near_duplicates(docs_frame(spark, texts)).collect())
    assert [r["fingerprint"] & (1 << 64) - 1 for r in got] == prints
    assert [r["component_id"] for r in got] == brute_force.groups(list(range(len(texts))), prints)


@pytest.mark.parametrize("tile_size", [3, 2048])
def test_all_close_fingerprints_are_linked(spark, tile_size):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1
                     for b in base for _ in range(15)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, tile_size)
    classes = {r["node"]: r["component"] for r in connected_components(links).collect()}
    got = [min(i for i, q in enumerate(signed) if classes.get(q, q) == classes.get(p, p)) for p in signed]
    assert got == brute_force.groups(list(range(len(prints))), prints)


def test_components_of_chains_and_stars(spark):
    links = ([(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7), (5000, 5000), (None, 3)])
    classes = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    groups = {}
    for row in classes:
        groups.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(len, groups.values())) == [201, 400]
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(3)
    vocabulary = "Der die das 42 é a".split()
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([12, 11, 30, 10, 4, 2])] + [(6, None), (7, "!?"), (0, "x y z")]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(30)] + [f"so, {items[2][1].upper()} x y z"] + ODD_TEXTS
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 20):
        found = decontamination.find_passages(docs_frame(spark, texts), benchmark, words_per_block=block)
        got = {r["doc_id"]: (r["n_words"], r["hit"] or 0, r["items"]) for r in
               found.withColumn("hit", decontamination.hit_words("ranges")).collect()}
        assert got == {i: brute_force.passages(t, items) for i, t in enumerate(texts)}


def test_quality_measures(spark):
    texts = random_texts(4, 40) + ODD_TEXTS
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in quality_rules.measure(docs_frame(spark, texts)).collect()}
    assert got == {i: brute_force.quality(t) for i, t in enumerate(texts)}


def test_failing_host_takes_its_documents_down(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    texts = [good] * 40 + [bad] * 30 + [good, bad, good]
    hosts = ["fine.example"] * 40 + ["spam.example"] * 31 + ["new.example", None]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(docs_frame(spark, texts, source=hosts)).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, 72)) and kept[72]


def test_small_hosts_are_drawn_towards_the_common_rate(spark):
    failures = [(f"h{i}", i % 10 == 0) for i in range(1000)] + [("small", True), ("small", True), ("small", False)]
    verdicts = {r["host"]: r for r in quality_rules.host_verdicts(spark.createDataFrame(failures, "host string, failed boolean")).collect()}
    assert not any(r["refused"] for r in verdicts.values()) and verdicts["small"]["rate"] < 0.2
    mixed = [(f"h{i}", i % 2 == 0) for i in range(20) for _ in range(50)] + [("small", True)]
    verdicts = {r["host"]: r["rate"] for r in quality_rules.host_verdicts(spark.createDataFrame(mixed, "host string, failed boolean")).collect()}
    assert verdicts["h0"] > 0.98 and verdicts["h1"] < 0.02 and 0.5 < verdicts["small"] < 0.9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DDL)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert quality_rules.apply_quality_rules(empty).count() == 0
    assert personal_data.redact(empty).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs_frame(spark, ["a b", None]), benchmark).count() == 2
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert decontamination.find_passages(docs_frame(spark, ["a b"]), benchmark).select(F.size("items")).first()[0] == 0
