"""Encode texts into the ids of a SentencePiece model, and back, through a table of distinct chunks.

Where no piece of the vocabulary continues past a white-space marker, a word
with its leading markers is segmented the same way wherever it stands.  Each
group of texts is therefore cut into such chunks, every distinct chunk is
segmented once, and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import row_groups

MARKER = "▁"
#: One or more blanks and the word after them.
CHUNK = re.compile(" +[^ ]*")
#: Texts of about this many bytes are encoded together.
GROUP = 4_000_000
#: Chunks that the table holds before it starts anew.
TABLE = 250_000


class ChunkEncoder:
    """Encodes groups of texts exactly as the model in ``model_file`` encodes each of them."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        # A normalizer may look past a blank, and some models put no marker before the first word.
        plain = self.model.encode("a  b ", out_type=str) == self.model.encode(f"a{MARKER}{MARKER}b{MARKER}", out_type=str)
        marked = self.model.encode("a", out_type=str)[0].startswith(MARKER)
        self.table: dict[str, list[int]] = {}
        self.divisible = not crossing and plain and marked and self.model.normalize(" Ａ½ ") == f"{MARKER * 2}Ａ½{MARKER}"

    def chunks(self, text: str) -> list[str]:
        """The text's chunks, each with the marker that the model puts before a text."""
        if not text:
            return []
        marked = " " + text
        return CHUNK.findall(marked.replace(MARKER, " ")) if self.divisible else [marked]

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk, from the table where it has them."""
        new = [chunk for chunk in chunks if chunk not in self.table]
        if len(self.table) + len(new) > TABLE:
            self.table, new = {}, chunks
        # The model puts a marker of its own before any text but an empty one.
        for chunk, ids in zip(new, self.model.encode([chunk[1:] for chunk in new], num_threads=1)):
            self.table[chunk] = ids or [self.model.piece_to_id(MARKER)]
        return [self.table[chunk] for chunk in chunks]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        parts = [self.chunks(text or "") for text in texts]
        ends = np.cumsum([0, *map(len, parts)])
        places = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        table = self.segment(places.dictionary.to_pylist())
        place = places.indices.to_numpy()
        size = np.fromiter(map(len, table), np.int64, len(table))
        ids = np.fromiter(chain.from_iterable(table), np.int32, size.sum())
        first, length = (np.cumsum(size) - size)[place], size[place]
        stop = np.cumsum(length)
        source = np.arange(length.sum()) + np.repeat(first - stop + length, length)
        return ids[source], np.concatenate([[0], stop])[ends]


def encode_texts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The SentencePiece ids of each whole text: ``doc_id, ids``, without begin and end ids.

    A null or empty text has no ids.  Repeated rows stay repeated and other
    columns are ignored.  ``model_file`` must exist on every executor.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model_file)
        for batch in batches:
            for start, texts in row_groups(batch.column("text"), GROUP):
                ids, bounds = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
                    ["doc_id", "ids"])

    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(each, f"doc_id {kind}, ids array<int>"))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded by the model, to the ``doc_id, ids`` of :func:`encode_texts`; null ids give an empty text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = [model.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(each, f"doc_id {kind}, ids array<int>, text string")
