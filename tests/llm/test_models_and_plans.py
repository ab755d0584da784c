"""Learned models on held-out texts, packing round trips, page rules, tool calls and licenses."""

import json
import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from ledgerlark.llm import language, licenses, packing, tool_calls, toxicity, url_rules
from tests.llm.helpers import DDL, ODD_TEXTS, docs_frame

# Made-up sentences from small word lists of three languages.
WORDS = {"de": "der die das und ist nicht ein haus schön über straße", "en": "the of and is not a house nice over street this",
         "fr": "le la les et est pas une maison belle sur été où"}


def sentence(rng, lang, count=30):
    return " ".join(rng.choices(WORDS[lang].split(), k=count))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = [lang for lang in WORDS for _ in range(40)]
    model = language.train_language_model(docs_frame(spark, [sentence(rng, lang) for lang in langs], lang=langs))
    tests = [sentence(rng, lang) for lang in langs] + ODD_TEXTS
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs_frame(spark, tests), model).collect()}
    assert [got[i][0] for i in range(len(langs))] == langs
    assert [got[len(langs) + i] for i in (0, 1, 2, 8)] == [("und", 0.0)] * 4
    assert all(0 <= score <= 1 for _, score in got.values())
    mixed = [f"{sentence(rng, 'de', 40)} {sentence(rng, 'fr', 20)}"]
    languages, scores, spans = model.predict(mixed)
    assert languages == ["de"] and 0.5 < scores[0] < 0.8
    (first, second), = spans.to_pylist()
    assert (first["lang"], second["lang"], first["start"], second["end"]) == ("de", "fr", 0, 60)
    assert first["end"] == second["start"] and abs(first["end"] - 40) <= 2
    kept = language.keep_known_languages(docs_frame(spark, ["½ ² 12", None, mixed[0]]), model).collect()
    assert [(r["doc_id"], r["lang"], r["value"]) for r in kept] == [(2, "de", "x")]


def test_language_without_labels(spark):
    model = language.train_language_model(spark.createDataFrame([], DDL))
    got = language.identify_languages(docs_frame(spark, ["some text"]), model).first()
    assert (got["lang_pred"], got["score"]) == ("und", 0.0)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    def text(bad):
        words = sentence(rng, "en", 60).split()
        for _ in range(3 * bad):
            words[rng.randrange(60)] = rng.choice(["stupid", "moron"])  # insults made up for the test
        return " ".join(words)
    marks = [int(i % 4 == 0) for i in range(400)]
    docs = docs_frame(spark, [text(m) for m in marks])
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    tests = [text(i % 2) for i in range(60)]
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs_frame(spark, tests + ODD_TEXTS), model).collect()}
    assert sum((got[i] >= 0.7) == bool(i % 2) for i in range(60)) >= 57
    assert all(0 <= score <= 1 for score in got.values())


def test_packing_round_trip(spark):
    rng, folder = random.Random(3), os.environ["TOKENIZER_DIR"]
    texts = [sentence(rng, rng.choice(list(WORDS)), rng.randint(1, 200)) for _ in range(80)] + ODD_TEXTS + ["don't  stop\n\n 1234 日本語 <|endoftext|>"]
    docs, size = docs_frame(spark, texts), 64
    packed = packing.pack_documents(docs, folder, size)
    rows = packed.collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.05 * total / size + 1
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    sequences = {r["sequence_id"]: r["ids"] for r in packing.fill_sequences(docs, packed, folder, size).collect()}
    for i, text in enumerate(texts):
        pieces = sorted((r["piece"], r["start"], r["length"], r["sequence_id"], r["offset"]) for r in rows if r["doc_id"] == i)
        ids = [t for _, _, length, s, offset in pieces for t in sequences[s][offset:offset + length]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(length == size for _, _, length, _, _ in pieces[1:])


def test_tokens_around_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, expected = packing.ByteTokenizer(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    n = packing.LONG_RUN
    for run in (" " * n, " " * (n - 1), "\n" * (n + 1), " \u3000\t" * n, " " * n + "\x1c" + " " * n):
        for text in (run, f"a{run}", f"{run}b", f"a {run}b!{run}1{run}\n'll", f"a{run}\n"):
            assert tokenizer.encode(text) == expected.encode(text, add_special_tokens=False).ids
    for text in (f"a{' ' * 3_000_000}b", "\n" * 3_000_000):
        assert tokenizer.encode(text) == expected.encode(text, add_special_tokens=False).ids


def test_special_tokens_in_a_text():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, expected = packing.ByteTokenizer(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert tokenizer.encode("a <|endoftext|> b") == [64, 220, 50256, 275]
    mark, blanks = "<|endoftext|>", " " * packing.LONG_RUN
    for text in (mark, mark * 3, f"a  {mark}  b\n{mark}", f"a{blanks}{mark}{blanks}b", "<|endoftext|", f"<{mark}>"):
        assert tokenizer.encode(text) == expected.encode(text, add_special_tokens=False).ids


def test_page_rules_and_aliases(spark):
    urls = ["https://www.Example.com/en/1", "http://m.example.com/en/1?q", "http://x.net/fr/a#t", "http://x.net/de/a", "http://y.org/1",
            "http://y.org/2", "http://z.org", None, "no address", "http://example.com.evil.org/en/", "http://y.org/3"]
    links = [("http://y.org/1", "http://x.net/fr/a#t"), ("http://y.org/2", "http://y.org/1"), ("http://z.org", "http://q.com/"),
             ("http://z.org", "http://q.net/es/"), (None, "http://x.net/fr/a#t"), ("http://y.org/3", "http://unseen.net/es/9")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_rules.judge_pages(pages, spark.createDataFrame(links, "source string, target string")).collect()}
    assert [got[i]["verdict"] for i in range(11)] == ["allow", "block", "block", "allow", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert [got[i]["rule"] for i in range(5)] == ["www.example.com/en/", "example.com/en/", "net/fr/", None, None]
    assert (got[1]["host"], got[1]["path"], got[7]["host"], got[8]["path"]) == ("m.example.com", "/en/1", "", "")


def test_links_declared_in_html(spark):
    html = '<head><link href="https://a.org/x" rel="canonical"><META http-equiv=refresh content="0; url=https://b.org/y">'
    pages = spark.createDataFrame([("u", html), ("v", "<p>"), ("w", None)], "url string, html string")
    assert sorted(map(tuple, url_rules.declared_links(pages).collect())) == [("u", "https://a.org/x"), ("u", "https://b.org/y")]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A made-up conversation with out-of-order calls, a circle, a repeated id and broken arguments.
    call = lambda id_, arguments, name="search": (id_, name, arguments)
    messages = [
        (1, 1, "x", [call("c", '{"q": "${b}"}'), call("a", '{ "n": 2, "q": "hi" }')], None), (1, 2, "found", None, "a"),
        (1, 3, "later", None, "a"), (1, 4, "x", [call("b", '{"q":"${a}","z":{"k":1,"b":[1,2]}}')], None),
        (1, 5, "x", [call("d", '{"q":"${e}"}'), call("e", '{"q":"${d}"}')], None), (2, 1, "x", [call("a", "not json")], None),
        (2, 2, "x", [call("a", '{"n":"two"}'), call(None, '{"q":"x"}', "other")], None), (2, 3, "lost", None, "zz"), (3, 1, None, [], None)]
    df = spark.createDataFrame(messages, "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    schemas = {"search": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    got = {(r["conv_id"], r["turn"], r["call_id"]): r for r in tool_calls.link_tool_calls(df, schemas).collect()}
    assert len(got) == 8
    assert [got[1, 1, "a"]["level"], got[1, 4, "b"]["level"], got[1, 1, "c"]["level"], got[1, 5, "d"]["level"]] == [0, 1, 2, -1]
    assert got[1, 1, "a"]["record"] == '{"arguments":{"n":2,"q":"hi"},"id":"a","name":"search","result":"found"}'
    assert got[1, 4, "b"]["arguments"] == '{"q":"${a}","z":{"b":[1,2],"k":1}}'
    assert got[1, 4, "b"]["errors"] == ["unexpected z"] and got[1, 1, "a"]["results"] == 2
    assert got[2, 1, "a"]["errors"] == ["not a JSON object"] and got[2, 1, "a"]["repeats"] == 2
    records = {key: json.loads(r["record"]) for key, r in got.items()}
    assert records[1, 1, "c"]["result"] is None and records[2, 2, None]["id"] is None and records[2, 1, "a"]["arguments"] is None
    assert sorted(got[2, 2, "a"]["errors"]) == ["missing q", "wrong n"] and got[2, 2, None]["errors"] == ["unknown tool"]


def test_equal_numbers_are_written_alike(spark):
    texts = ['{"a":1e2,"b":[1.0,-2.50,3],"c":"x\\\\\\"1.0, \\\\"}', '{"a":100,"b":[1,-2.5,3.0],"c":"x\\\\\\"1.0, \\\\"}']
    messages = spark.createDataFrame([(1, turn, None, [(str(turn), "t", text)], None) for turn, text in enumerate(texts)],
                                     "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    written = {r["arguments"] for r in tool_calls.link_tool_calls(messages, {}).collect()}
    assert written == {'{"a":100,"b":[1,-2.5,3],"c":"x\\\\\\"1.0, \\\\"}'}


def test_license_notices(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    texts = [f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}", "released under an MIT License", filler,
             "This work is kindly licensed under the GNU General Public License, version 3."] + ODD_TEXTS
    got = {(r["doc_id"], r["license"]): r for r in licenses.find_licenses(docs_frame(spark, texts)).collect()}
    assert sorted(got) == [(0, "Apache-2.0"), (1, "MIT"), (3, "GPL-3.0")]
    assert (got[0, "Apache-2.0"]["first_word"], got[0, "Apache-2.0"]["coverage"]) == (300, 1.0)
    assert 0.8 <= got[1, "MIT"]["coverage"] < 1


def test_related_licenses_are_told_apart():
    gnu, cc = "This work is licensed under the GNU", "This work is licensed under a Creative Commons Attribution"
    ending = "materials provided with the distribution."
    names = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products " \
            "derived from this software without specific prior written permission."
    notices = {
        "Released under the BSD License": ["LicenseRef-BSD"], "Released under the MIT License": ["MIT"],
        "Released under the ISC License": ["ISC"], "Released under the Example License": [],
        "Released under the BSD 2-Clause License": ["BSD-2-Clause"],
        f"{gnu} General Public License, version 2": ["GPL-2.0"], f"{gnu} General Public License, version 3": ["GPL-3.0"],
        f"{gnu} General Public License": [], f"{gnu} Lesser General Public License, version 3": ["LGPL-3.0"],
        f"{gnu} Lesser General Public License, version 2.1": ["LGPL-2.1"], f"{gnu} Affero General Public License, version 3": ["AGPL-3.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"], f"{cc} 4.0 International License": ["CC-BY-4.0"],
        f"{cc}-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"], "Licensed under the Apache License 2.0": ["Apache-2.0"],
        f"{ending} 3. {names}": ["BSD-3-Clause"], f"{ending} * {names}": ["BSD-3-Clause"], f"{ending} 4. {names}": [],
    }
    assert {text: [name for name, *_ in licenses.license_notices(f"Some words. {text}. More words.")] for text in notices} == notices


def test_patience_alignment_keeps_order():
    text, template = b"a x b c y d a".split(), b"a b c d e".split()
    assert licenses.patience_align(text, template) == [(0, 0), (2, 1), (3, 2), (5, 3)]
