"""Turn texts into fill-in-the-middle examples: a model sees both ends and writes what lies between.

Texts are cut between units (a word with the white space before it).  The texts
of a batch lie in one row of bytes, divided into blocks of fixed size.  A Fenwick
tree over the blocks stores how many units end and how many code points start in
each; descending it by halving steps finds the block of every cut, and only that
block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import row_groups

#: Written before the prefix, the suffix and the middle.
MARKS = (b"<P>", b"<S>", b"<M>")
ANY_MARK = "<[PSM]>"
#: Bytes in a block.
BLOCK = 64
#: Texts of about this many bytes share a tree.
GROUP = 8_000_000
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class FenwickTree:
    """Running totals of several counts per block: row ``i`` holds the sums of the blocks that end at ``i``."""

    def __init__(self, counts: np.ndarray):
        self.levels = len(counts).bit_length()
        self.sums = np.zeros((1 << self.levels, counts.shape[1]), np.int64)
        self.sums[1:len(counts) + 1] = counts
        for level in range(self.levels - 1):
            step = 1 << level
            self.sums[2 * step::2 * step] += self.sums[step:-step:2 * step]

    def descend(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block in which the first count reaches each of ``wanted``, and all counts before that block."""
        block, before = np.zeros(len(wanted), np.int64), np.zeros((len(wanted), self.sums.shape[1]), np.int64)
        for level in reversed(range(self.levels)):
            ahead = block + (1 << level)
            total = before + self.sums[ahead]
            go = total[:, 0] < wanted
            block, before = np.where(go, ahead, block), np.where(go[:, None], total, before)
        return block, before


class UnitIndex:
    """Finds where units end in a group of texts."""

    def __init__(self, texts: list[bytes]):
        # A line break after each text ends its last word.
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.cumsum(self.size + 1) - self.size - 1
        blank = BLANK[data]
        marks = np.zeros((-(-len(data) // BLOCK) * BLOCK, 2), bool)
        marks[:len(data) - 1, 0] = ~blank[:-1] & blank[1:]
        marks[:len(data), 1] = (data & 0xC0) != 0x80
        self.marks = marks.reshape(-1, BLOCK, 2)
        self.tree = FenwickTree(self.marks.sum(axis=1))
        #: Words and code points of each text, the latter with its line break.
        self.words, self.points = np.add.reduceat(marks, self.first, dtype=np.int64).T
        #: White space at the end of a text is a unit of its own.
        self.units = self.words + ((self.size > 0) & blank[np.maximum(self.first + self.size - 1, 0)])

    def cut(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes and the code points in the first ``units`` units of each text."""
        inside = (units > 0) & (units <= self.words)
        wanted = (np.cumsum(self.words) - self.words + units)[inside]
        block, before = self.tree.descend(wanted)
        seen = self.marks[block].cumsum(axis=1, dtype=np.int16)
        within = (seen[:, :, 0] < (wanted - before[:, 0])[:, None]).sum(axis=1)
        whole = units > self.words
        size, points = np.where(whole, self.size, 0), np.where(whole, self.points - 1, 0)
        size[inside] = block * BLOCK + within + 1 - self.first[inside]
        points[inside] = (before[:, 1] + seen[np.arange(len(seen)), within, 1]
                          - (np.cumsum(self.points) - self.points)[inside])
        return size, points


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Random whole numbers below 2^32 that depend on the seed and the document's id alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Rearrange ``rate`` percent of the texts so that their middle comes last.

    Of these, ``suffix_first`` percent start with the suffix (form ``spm``), the
    others with the prefix (``psm``).  Returns ``doc_id, n`` (the text's units),
    ``form, prefix_chars, middle_chars, output``.  Empty texts and those that hold
    one of the marks stay as they are (``plain``, without lengths); a null text is
    empty.  Repeated rows stay repeated and other columns are ignored.
    """
    def arrange(value: bytes, form: str, start: int, end: int) -> bytes:
        prefix, middle, suffix = value[:start], value[start:end], value[end:]
        return {"plain": value, "psm": b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle),
                "spm": b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle)}[form]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in row_groups(batch.column("text").cast(pa.binary()), GROUP):
                texts = [value or b"" for value in rows]
                index = UnitIndex(texts)
                cuts = [batch.column(f"cut{i}").slice(start, len(texts)).to_numpy() % (index.units + 1) for i in (0, 1)]
                (first, prefix), (second, both) = index.cut(np.minimum(*cuts)), index.cut(np.maximum(*cuts))
                forms = ["plain" if not value or any(mark in value for mark in MARKS) else form
                         for value, form in zip(texts, batch.column("form").slice(start, len(texts)).to_pylist())]
                plain = np.array([form == "plain" for form in forms], bool)
                output = pa.array(map(arrange, texts, forms, first.tolist(), second.tolist()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(index.units), pa.array(forms),
                     pa.array(prefix, mask=plain), pa.array(both - prefix, mask=plain), output.cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    first, second, chosen, order = draws(F.col(doc_id), seed)
    form = F.when(chosen % 100 >= rate, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), first.alias("cut0"),
                        second.alias("cut1"), form.alias("form"))
            .mapInArrow(each, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    part = lambda number: F.get(F.split(output, ANY_MARK, -1), number)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))))
