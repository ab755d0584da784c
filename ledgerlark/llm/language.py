"""Language identification of words with a linear-chain conditional random field.

Each word gets a score per language from its first and last letters, its letter
trigrams and a learned lexicon; learned transitions say how readily a text
switches language.  Forward-backward gives every word's language probabilities,
so a text that mixes languages is labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.common import text_pieces

UNDETERMINED = "und"
#: Words are labelled in chains of this many words.
CHAIN = 64
#: Slots of the weight tables that features are hashed into.
SLOTS = 1 << 16
LEXICON_SLOTS = 1 << 20
#: Characters handled at a time.
PIECE = 400_000
LETTER = regex.compile(r"\p{L}")
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some texts: text number, hashed features and chain layout."""

    text: np.ndarray
    affixes: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    last: np.ndarray
    identity: np.ndarray


def _slot(code: np.ndarray, kind: int, slots: int = SLOTS) -> np.ndarray:
    mixed = (code.astype(np.uint64) * np.uint64(8) + np.uint64(kind)) * SPREAD
    return (mixed >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)


def read_words(texts: list[str]) -> Words:
    """Find the words (runs of letters, A-Z as a-z) and their features, over all texts at once."""
    parts = [text.lower().encode() for text in texts]
    raw = np.frombuffer(b"  " + b" ".join(parts) + b"   ", np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    data = np.where(letter, raw, 32).astype(np.uint64)
    edge = np.flatnonzero(np.diff(letter.astype(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    length = end - start
    ends_of_texts = np.cumsum([len(p) + 1 for p in parts]) + 2
    codes = []
    for letters in (1, 2, 3):
        prefix = suffix = np.zeros(len(start), np.uint64)
        for i in range(letters):
            inside = length > i
            prefix = prefix * np.uint64(256) + np.where(inside, data[np.minimum(start + i, len(data) - 1)], 0)
            suffix = suffix * np.uint64(256) + np.where(inside, data[np.maximum(end - 1 - i, 0)], 0)
        codes += [_slot(prefix, 2 * letters - 1), _slot(suffix, 2 * letters)]
    triple = data[:-2] * np.uint64(65536) + data[1:-1] * np.uint64(256) + data[2:]
    power = np.ones(256, np.uint64)
    power[1:] = SPREAD | np.uint64(1)
    power = np.multiply.accumulate(power)
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    terms = np.where(letter, data * power[place % 256], 0)
    identity = np.add.reduceat(terms, start) if len(start) else np.zeros(0, np.uint64)
    return Words(np.searchsorted(ends_of_texts, start, "right"), np.stack(codes, 1), _slot(triple, 0), start - 1,
                 end - 1, _slot(identity, 7, LEXICON_SLOTS))


class LanguageModel:
    """Weights of the random field; ``languages`` are its labels."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.affix = np.zeros((SLOTS, n), np.float32)
        self.trigram = np.zeros((SLOTS, n), np.float32)
        self.lexicon = np.zeros(LEXICON_SLOTS, np.uint8)
        self.listed = np.zeros((n + 1, n), np.float32)
        self.transition = np.eye(n, dtype=np.float32) * 2

    def learn_lexicon(self, texts: list[str], labels: np.ndarray, least: int = 3, share: float = 0.9) -> None:
        """List words seen ``least`` times or more, and nearly always in one language."""
        counts = np.zeros((len(self.languages), LEXICON_SLOTS), np.float32)
        for rows, pieces in text_pieces(texts, PIECE):
            words = read_words(pieces)
            np.add.at(counts, (labels[np.array(rows)[words.text]], words.identity), 1)
        seen, sizes = counts.sum(0), counts.sum(1, keepdims=True)
        counts /= np.maximum(1, sizes) / sizes.sum()
        known = (seen >= least) & (counts.max(0) >= share * counts.sum(0))
        self.lexicon = np.where(known, counts.argmax(0) + 1, 0).astype(np.uint8)

    def scores(self, words: Words) -> np.ndarray:
        """Score of each word for each language, before its neighbours count."""
        if not len(words.text):
            return np.zeros((0, len(self.languages)), np.float32)
        spans = np.stack([words.first, words.last], 1).ravel()
        result = np.add.reduceat(np.take(self.trigram, words.trigrams, axis=0), spans, axis=0)[::2]
        result += np.take(self.listed, self.lexicon[words.identity], axis=0)
        for column in words.affixes.T:
            result += np.take(self.affix, column, axis=0)
        return result

    def marginals(self, scores: np.ndarray, row: np.ndarray, column: np.ndarray, expected: np.ndarray | None = None):
        """Forward-backward over chains; word i stands in chain ``row[i]`` at ``column[i]``.

        ``expected`` collects the expected number of each transition.
        """
        n = len(self.languages)
        chains, steps = (int(row.max()) + 1, int(column.max()) + 1)
        weight = np.ones((steps, chains, n), np.float32)
        weight[column, row] = np.exp(scores - scores.max(1, keepdims=True))
        inside = np.zeros((steps, chains, 1), np.float32)
        inside[column, row] = 1
        move = np.exp(self.transition)
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        forward[0] = weight[0] / weight[0].sum(1, keepdims=True)
        for t in range(1, steps):
            forward[t] = forward[t - 1] @ move * weight[t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            ahead = (backward[t + 1] * weight[t + 1]) @ move.T
            backward[t] = np.where(inside[t + 1] > 0, ahead / ahead.sum(1, keepdims=True), 1)
            if expected is not None:
                pair = forward[t][:, :, None] * move * (weight[t + 1] * backward[t + 1])[:, None, :]
                pair *= (inside[t + 1] > 0)[:, :, None] / pair.sum((1, 2), keepdims=True)
                expected += pair.sum(0)
        both = forward * backward
        both /= both.sum(2, keepdims=True)
        return both[column, row]

    def fit(self, fragments: list[list[tuple[str, int]]], steps: int = 150, batch: int = 128, rate: float = 0.2) -> None:
        """Learn from chains of (text, language number) spans with AdaGrad.

        All chains are seen twice to six times, so that there are about ``steps`` steps.
        """
        epochs = min(6, max(2, steps * batch // len(fragments)))
        texts = [text for chain in fragments for text, _ in chain]
        labels_of = np.array([label for chain in fragments for _, label in chain])
        chain_of = np.repeat(np.arange(len(fragments)), [len(chain) for chain in fragments])
        self.learn_lexicon(texts, labels_of)
        tables = (self.affix, self.trigram, self.listed, self.transition)
        squares = [np.full_like(table, 1e-2) for table in tables]
        random = np.random.default_rng(0)
        members = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chain_of)) + 1)
        for _ in range(epochs):
            order = random.permutation(len(fragments))
            for begin in range(0, len(order), batch):
                chosen = np.concatenate([members[i] for i in order[begin:begin + batch]])
                words = read_words([texts[i] for i in chosen])
                gold = labels_of[chosen][words.text]
                row, column = _layout(chain_of[chosen][words.text], None)
                expected = np.zeros_like(self.transition, np.float64)
                error = -self.marginals(self.scores(words), row, column, expected)
                error[np.arange(len(gold)), gold] += 1
                same = np.flatnonzero(row[1:] == row[:-1])
                np.add.at(expected := -expected, (gold[same], gold[same + 1]), 1)
                grams = np.concatenate([np.arange(a, b) for a, b in zip(words.first, words.last)])
                per_gram = np.repeat(error, words.last - words.first, axis=0)
                steps = (_summed(words.affixes.ravel(), np.repeat(error, words.affixes.shape[1], axis=0), SLOTS),
                         _summed(words.trigrams[grams], per_gram, SLOTS),
                         _summed(self.lexicon[words.identity], error, len(self.listed)), expected)
                for table, square, step in zip(tables, squares, steps):
                    step = step / len(gold) * 100
                    square += step ** 2
                    table += rate * step / np.sqrt(square)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, pa.ListArray]:
        """Each text's language, the mean probability its words give it, and the language of each run of words."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), self.spans(*np.zeros((2, 0), np.int64), len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        owners, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows, pieces in text_pieces(texts, PIECE):
            words = read_words(pieces)
            if len(words.text):
                text = np.array(rows)[words.text]
                each = self.marginals(self.scores(words), *_layout(words.text, CHAIN))
                total += _summed(text, each, len(texts))
                owners.append(text)
                labels.append(each.argmax(1))
        counted = total.sum(1)
        best = total.argmax(1)
        known = np.array([counted[i] > 0 and bool(LETTER.search(text)) for i, text in enumerate(texts)], bool)
        score = np.where(known, total[np.arange(len(texts)), best] / np.maximum(counted, 1e-9), 0)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        owner, label = np.concatenate(owners), np.concatenate(labels)
        return names, np.clip(score, 0, 1), self.spans(owner[known[owner]], label[known[owner]], len(texts))

    def spans(self, owner: np.ndarray, label: np.ndarray, texts: int) -> pa.ListArray:
        """Runs of words with one language, for each of ``texts`` texts; ``owner`` is each word's text."""
        begin = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (label[1:] != label[:-1]))[:len(owner)])
        text = owner[begin]
        first = np.searchsorted(owner, text)
        runs = pa.StructArray.from_arrays(
            [pa.array(begin - first), pa.array(np.append(begin[1:], len(owner))[:len(begin)] - first),
             pa.array(np.array(self.languages, object)[label[begin]], pa.string())], ["start", "end", "lang"])
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32), runs)


def _summed(slot: np.ndarray, values: np.ndarray, slots: int) -> np.ndarray:
    return np.stack([np.bincount(slot, column, slots) for column in values.T], 1).astype(np.float32)


def _layout(owner: np.ndarray, longest: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place in it of each word; a chain ends with its owner or after ``longest`` words."""
    new = np.append(True, owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    place = np.arange(len(owner)) - np.repeat(begin, np.diff(np.append(begin, len(owner))))
    if longest:
        place %= longest
    return np.cumsum(place == 0) - 1, place


def training_fragments(docs: DataFrame, per_language: int, doc_id: str, text: str, lang: str) -> pd.DataFrame:
    """A sample of labelled documents, whole, in fragments of ``CHAIN // 2`` words.

    The sample holds the ``per_language`` documents of each language with the
    smallest id hashes, so its size does not grow with the table.
    """
    labelled = (docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
                .dropna(subset=["doc_id", "lang"]))
    # A hash range that holds about twice the sample leaves few rows to rank, however many there are.
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double") * F.col("size")
    labelled = labelled.join(F.broadcast(sizes), "lang").filter(spot < 2.0 * per_language * (1 << 40))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)), "doc_id"))
    chosen = labelled.withColumn("rank", rank).filter(F.col("rank") <= per_language)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, language, value in zip(batch["doc_id"], batch["lang"], batch["text"]):
                words = (value or "").split()
                for start in range(0, len(words), CHAIN // 2):
                    rows.append((key, start, language, " ".join(words[start:start + CHAIN // 2])))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "lang", "text"])

    found = chosen.mapInPandas(cut, "doc_id long, start long, lang string, text string")
    return found.toArrow().to_pandas().sort_values(["doc_id", "start", "lang", "text"], ignore_index=True)


def train_language_model(docs: DataFrame, per_language: int = 400, doc_id: str = "doc_id",
                         text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the random field on a bounded sample of the documents that have a ``lang``.

    Labels hold for whole documents, so switches are learned from chains that
    join fragments of two documents, often in different languages.
    """
    sample = training_fragments(docs, per_language, doc_id, text, lang)
    model = LanguageModel(sorted(sample["lang"].unique()))
    number = {language: i for i, language in enumerate(model.languages)}
    spans = [(t, number[language]) for t, language in zip(sample["text"], sample["lang"]) if LETTER.search(t)]
    order = np.random.default_rng(1).permutation(len(spans))
    chains = [[spans[i] for i in order[at:at + 2]] for at in range(0, len(order), 2)]
    if chains:
        model.fit(chains)
    return model


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose language is recognised; ``lang`` becomes that language.

    All columns stay, and rows pass through the labelling, so no text is moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(lang)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            found = shared.value.predict(texts)[0]
            named = batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))
            yield named.filter(pa.array([language != UNDETERMINED for language in found], pa.bool_()))

    return docs.mapInArrow(each, docs.schema)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` from 0 to 1 and ``spans``.

    ``spans`` holds each run of words in one language (start, end, lang; words are runs
    of letters, counted from 0, ends exclusive), so a text that mixes languages shows
    where it switches.  Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model has no language.  Ties go to the first language by
    name.  Other columns are ignored and whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, spans = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores), spans],
                                             ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(each, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
