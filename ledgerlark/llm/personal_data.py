"""Find personal data by its form and, where the form is unknown, by its context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They then serve as seeds: the words in front of them are patterns, and a pattern
that nearly always introduces known identifiers reveals unknown ones.  Patterns
and identifiers lend each other confidence over a few rounds.

All text work uses Spark's own functions.  The expressions avoid repeated groups,
so long runs of digits or dots need no deep recursion, and matches only start
where a run starts, so their time grows with the length of the text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import let, stored

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


@dataclass(frozen=True)
class Kind:
    """A form of identifier: ``hint`` is text every match contains, ``valid`` drops false matches."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
                  r"[A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])", "@", lambda value: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda value: value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
    Kind("card", r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?![ -]?[0-9])", "[0-9][ -]?[0-9]",
         lambda value: let(_digits(value), lambda digits: F.when(
             F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         lambda value: F.length(_digits(value)).between(9, 15)),
)
#: Tokens with a digit may be identifiers of a form not listed above.  Groups of digits that follow, joined by up to
#: three blanks, dots, hyphens or brackets, belong to the token, and so does a bracket around its first group.
TOKEN = (r"(?<![A-Za-z0-9_@.+-])(?:[(](?=[0-9 ]{1,8}[)][ .-]{0,2}[0-9]))?[A-Za-z_@.+-]*+[0-9][A-Za-z0-9_@+ ().-]*?"
         r"(?![A-Za-z0-9_@+-]|[.][A-Za-z_@+-]|[ ().-]{1,3}[0-9]++(?![A-Za-z_@]))")
CHUNK = 256
#: Characters of a text that are rewritten together.
PIECE = 4096
#: Learned patterns that are looked up in one pass.
PATTERNS_AT_ONCE = 50_000

PLACES = "array<struct<kind:int,start:long,end:long>>"
SPANS = "array<struct<start:long,end:long,value:string,before:string>>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)


def _largest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0).cast("long"))


def _running(sizes: Column, total: Callable[[Column], Column]) -> Column:
    """``total`` of all earlier elements, for each element; in chunks, so long arrays stay fast."""
    def within(all_sizes: Column, before: Column) -> Column:
        return F.transform(all_sizes, lambda _, i: total(F.array(F.get(before, (i / CHUNK).cast("int")), total(
            F.slice(all_sizes, (i / CHUNK).cast("int") * CHUNK + 1, i % CHUNK)))))

    def chunked(all_sizes: Column) -> Column:
        numbers = F.sequence(F.lit(0), (F.size(all_sizes) / CHUNK).cast("int"))
        sums = F.transform(numbers, lambda c: total(F.slice(all_sizes, c * CHUNK + 1, F.lit(CHUNK))))
        before = let(sums, lambda s: F.transform(s, lambda _, c: total(F.slice(s, F.lit(1), c))))
        return let(before, lambda b: within(all_sizes, b))

    return let(sizes, chunked)


def _last_words(gap: Column) -> Column:
    """The last two words of the text before a match, in lower case."""
    def both(text: Column, last: Column) -> Column:
        rest = F.rtrim(F.substring(text, F.lit(1), F.char_length(text) - F.char_length(last)))
        return F.lower(F.ltrim(F.concat(F.substring_index(rest, " ", -1), F.lit(" "), last)))

    blank = F.rtrim(F.translate(gap, "\t\n\x0b\x0c\r", " " * 5))
    return let(blank, lambda text: let(F.substring_index(text, " ", -1), lambda last: both(text, last)))


def find_spans(text: Column, pattern: str, hint: str, valid: Callable[[Column], Column]) -> Column:
    """Leftmost matches that are valid: start and end in characters, value, and the words before."""
    def located(gaps: Column, values: Column) -> Column:
        sizes = F.transform(values, lambda value, i: (F.char_length(value) + F.char_length(F.get(gaps, i))).cast("long"))
        spans = let(_running(sizes, _sum), lambda totals: F.transform(values, lambda value, i: let(
            F.get(totals, i) + F.char_length(F.get(gaps, i)), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                _last_words(F.get(gaps, i)).alias("before")))))
        return F.filter(spans, lambda span: valid(span["value"]))

    found = let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: located(gaps, values)))
    return F.when(text.rlike(hint), found.cast(SPANS)).otherwise(F.array().cast(SPANS))


def replace_spans(text: Column, pattern: str, hint: str, valid: Callable[[Column], Column],
                  by: Callable[[Column], Column]) -> Column:
    """The text with each valid match replaced by ``by(match)``."""
    def joined(values: Column) -> Column:
        parts = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.concat(
            gap, F.when(value.isNull(), "").when(valid(value), by(value)).otherwise(value)))
        return F.array_join(parts, "")

    return F.when(text.rlike(hint), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), joined)).otherwise(text)


def scan(rows: DataFrame) -> DataFrame:
    """Add the spans of each kind to rows with a ``text``, and ``tokens``: others with a digit."""
    rows = rows.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("rest", F.col("text"))
    for kind in KINDS:
        rows = rows.withColumn(kind.name, find_spans(F.col("text"), kind.pattern, kind.hint, kind.valid))
        rows = rows.withColumn("rest", replace_spans(F.col("rest"), kind.pattern, kind.hint, kind.valid,
                                                     lambda value: F.repeat(F.lit("\n"), F.char_length(value))))
    tokens = find_spans(F.col("rest"), TOKEN, "[0-9]", lambda value: F.length(value) >= 4)
    return rows.withColumn("tokens", tokens).drop("rest")


def learn_patterns(scanned: DataFrame, least_seeds: int = 3, least_confidence: float = 0.75,
                   rounds: int = 3) -> DataFrame:
    """``before, kind, confidence`` of the word patterns that reliably introduce identifiers.

    A pattern counts only if it introduces ``least_seeds`` different known
    identifiers of a kind.  Its confidence is the mean belief in all different
    values it introduces; the belief in an unknown value is the chance that at
    least one *other* pattern before it is right, so no pattern confirms itself.  A
    value counts once in whatever notation, and repeated texts add nothing.
    """
    def mentions(column: str, kind: Column) -> DataFrame:
        return scanned.select(F.explode(column).alias("m")).select(
            "m.before", F.lower(F.regexp_replace("m.value", "[^0-9A-Za-z@]+", "")).alias("value"),
            kind.cast("int").alias("seed")).filter("before != ''")

    seeds = [mentions(kind.name, F.lit(number)) for number, kind in enumerate(KINDS)]
    known = seeds[0].union(seeds[1]).union(seeds[2]).union(seeds[3]).distinct()
    patterns = stored(known.groupBy("before", "seed").agg(F.count(F.lit(1)).alias("seeds"))
                      .filter(F.col("seeds") >= least_seeds).select("before", F.col("seed").alias("kind"), "seeds"),
                      "identifier-patterns")
    unknown = mentions("tokens", F.lit(None)).select("before", "value").distinct()
    graph = stored(unknown.join(patterns, "before").select("before", "value", "kind"), "identifier-graph")
    scores = patterns.join(graph.groupBy("before", "kind").agg(F.count(F.lit(1)).alias("others")), ["before", "kind"], "left")
    scores = stored(scores.select("before", "kind", "seeds", F.coalesce("others", F.lit(0)).alias("others"),
                                  (F.col("seeds") / (F.col("seeds") + F.coalesce("others", F.lit(0)))).alias("confidence")),
                    "pattern-scores")
    for _ in range(rounds):
        doubt = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))
        votes = graph.join(scores, ["before", "kind"]).select("before", "value", "kind", doubt.alias("doubt"))
        beliefs = votes.groupBy("value", "kind").agg(F.sum("doubt").alias("all"))
        gained = (votes.join(beliefs, ["value", "kind"]).groupBy("before", "kind")
                  .agg(F.sum(1 - F.exp(F.least(F.col("all") - F.col("doubt"), F.lit(0.0)))).alias("gained")))
        confidence = (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("seeds") + F.col("others"))
        scores = stored(scores.drop("confidence").join(gained, ["before", "kind"], "left")
                        .select("before", "kind", "seeds", "others", confidence.alias("confidence")), "pattern-scores")
    best = F.max_by("kind", F.struct("confidence", "seeds", "kind"))
    return (scores.filter(F.col("confidence") >= least_confidence).groupBy("before")
            .agg(best.alias("kind"), F.max("confidence").alias("confidence")))


def add_discoveries(scanned: DataFrame, patterns: DataFrame, at_once: int = PATTERNS_AT_ONCE) -> DataFrame:
    """Add ``found``: the tokens that only their context gives away, as (kind, start, end).

    Each row is tested where it lies, against a table of the learned patterns in the
    plan.  ``at_once`` bounds that table; more patterns take further passes over the rows.
    """
    patterns = stored(patterns.select("before", "kind"), "learned-patterns")
    blocks = max(1, -(-patterns.count() // at_once))
    rows = scanned.withColumn("found", F.array().cast(PLACES))
    for block in range(blocks):
        part = patterns.filter(F.pmod(F.xxhash64("before", F.lit(0)), F.lit(blocks)) == block)
        rows = stored(rows, "personal-data-found") if block else rows
        kind = _lookup(part)
        found = F.transform("tokens", lambda token: F.struct(kind(token["before"]).alias("kind"), token["start"].alias("start"),
                                                             token["end"].alias("end")))
        rows = rows.withColumn("found", F.concat("found", F.filter(found, lambda span: span["kind"].isNotNull())))
    return rows


def _lookup(patterns: DataFrame) -> Callable[[Column], Column]:
    """A function from the words before a token to the kind they introduce, or null.

    The patterns lie in slots by hash, so a lookup compares one or two of them.
    """
    slots = 2 * patterns.count() + 1
    slot = lambda before: F.pmod(F.xxhash64(before), F.lit(slots)).cast("int")
    table: list[list[dict]] = [[] for _ in range(slots)]
    for row in patterns.select(slot(F.col("before")), "before", "kind").collect():
        table[row[0]].append({"before": row["before"], "kind": row["kind"]})
    held = F.from_json(F.lit(json.dumps(table)), "array<array<struct<before:string,kind:int>>>")
    return lambda before: F.get(F.filter(F.get(held, slot(before)), lambda entry: entry["before"] == before), F.lit(0))["kind"]


def _places(spans: str, kind: int) -> Column:
    return F.transform(spans, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))


def _by_form() -> Column:
    """The spans of all kinds as (kind, start, end)."""
    return F.concat(*[_places(kind.name, number) for number, kind in enumerate(KINDS)])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of every document.

    Returns one row per input row: ``doc_id``, ``base`` (spans found by form) and
    ``spans`` (these and the ones found by context), both arrays of (kind, start,
    end) in the order of ``KINDS`` and then of start.  Positions count characters;
    ends are exclusive.  Null and empty texts have none; repeated rows each get
    their spans; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = stored(scan(rows).drop("text"), "personal-data-scan")
    return add_discoveries(scanned, learn_patterns(scanned)).withColumn("base", _by_form()).select(
        "doc_id", "base", F.when(F.size("found") == 0, F.col("base")).otherwise(
            F.array_sort(F.array_union("base", "found"))).alias("spans"))


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span (start, end, label) replaced by its label; overlapping ones count as one.

    The text is handled in pieces, so a cut never walks through more than one of them.
    """
    def rewrite(piece: Column, number: Column, all_spans: Column) -> Column:
        first = number * PIECE
        place = lambda at: F.greatest(at - first, F.lit(0))
        part = lambda start, end: F.substring(piece, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

        def joined(own: Column) -> Column:
            parts = F.transform(own, lambda span: F.concat(
                part(place(span["covered"]), place(span["start"])),
                F.when((span["start"] >= first) & (span["start"] >= span["covered"]), span["label"]).otherwise("")))
            return F.when(F.size(own) == 0, piece).otherwise(F.concat(
                F.array_join(parts, ""), part(place(F.element_at(own, -1)["end"]), F.lit(PIECE))))

        return let(F.filter(all_spans, lambda span: (span["end"] > first) & (span["start"] < first + PIECE)), joined)

    def marked(ordered: Column) -> Column:
        covered = _running(F.transform(ordered, lambda span: span["end"]), _largest)
        return let(covered, lambda ends: F.filter(F.transform(ordered, lambda span, i: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["label"].alias("label"), F.get(ends, i).alias("covered"))),
            lambda span: span["end"] > span["covered"]))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return let(let(F.array_sort(spans), marked), lambda all_spans: F.array_join(
        F.transform(pieces, lambda piece, number: rewrite(piece, number, all_spans)), ""))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    What only its context gives away becomes ``[ID]``.  All spans are found in the
    original text and replaced at once.  All columns stay, with ``text`` redacted.
    Null texts stay null.
    """
    # The row travels as one column, so its names cannot clash.
    scanned = stored(scan(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))).drop("text"), "personal-data-scan")
    labels = F.array(*[F.lit(f"[{kind.name.upper()}]") for kind in KINDS])
    named = lambda spans, label: F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), label(span).alias("label")))
    spans = F.concat(named(_by_form(), lambda span: F.get(labels, span["kind"])), named("found", lambda span: F.lit("[ID]")))
    rows = add_discoveries(scanned, learn_patterns(scanned)).withColumn("spans", spans)
    old = F.col("row")[text]
    new = F.when(F.size("spans") == 0, old).otherwise(_replaced(old, F.col("spans")))
    return rows.select(*[(new if name == text else F.col("row")[name]).alias(name) for name in docs.columns])
