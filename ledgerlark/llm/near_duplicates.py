"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of its shingles' hashes, so
documents that share most shingles differ in few bits.  All fingerprints are
compared exactly, tile by tile; tiles whose population counts already differ by
more than the allowed distance are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored
from ledgerlark.llm.components import connected_components

HASH_SEED = 42
BLOCK = 1 << 16
#: Fingerprints are split into this many words of 16 bits for population counts.
WORDS = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    set_bits = np.zeros(64, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    for start in range(0, total, BLOCK):
        count = min(BLOCK, total - start)
        columns = [words[start + i:start + i + count] for i in range(size)]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*columns))), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its ``fingerprint`` as a signed long."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(each, "doc_id long, fingerprint long")


def _cell(counts: list) -> object:
    """One number for the population counts of a fingerprint's words."""
    return sum(count * 32 ** i for i, count in enumerate(counts))


def _neighbour_steps(max_bits: int) -> list[int]:
    """Steps from a cell to every cell within reach, one of each opposite pair.

    Flipping one bit moves one word's count by one, so fingerprints within
    ``max_bits`` lie in cells whose counts differ by no more than that in total.
    """
    reach = range(-max_bits, max_bits + 1)
    steps = [s for s in product(reach, repeat=WORDS) if sum(map(abs, s)) <= max_bits]
    return [_cell(list(s)) for s in steps if s >= (0,) * WORDS]


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of a[i] and b[i] for every i; parents point to class roots."""
    while True:
        root_a, root_b = parent[a], parent[b]
        open_ = root_a != root_b
        if not open_.any():
            return
        a, b, root_a, root_b = a[open_], b[open_], root_a[open_], root_b[open_]
        np.minimum.at(parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
        while not np.array_equal(parent, parent[parent]):
            parent[:] = parent[parent]


def _tile_links(tile: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Compare a tile's own fingerprints with themselves and with its guests.

    Returns a forest of links that joins exactly the fingerprints the tile's
    pairs join, so a dense group gives one link per member, not one per pair.
    """
    tile = tile.sort_values("guest", kind="stable")
    values = tile["fingerprint"].to_numpy().view(np.uint64)
    own = values[:int((~tile["guest"]).sum())]
    parent = np.arange(len(values))
    step = max(1, (1 << 21) // max(1, len(own)))
    for start in range(0, len(values), step):
        near = np.bitwise_count(values[start:start + step, None] ^ own[None, :]) <= max_bits
        left, right = np.nonzero(near)
        _merge(parent, left + start, right)
    child = np.nonzero(parent != np.arange(len(values)))[0]
    return pd.DataFrame({"src": values[child].view(np.int64), "dst": values[parent[child]].view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int = 3, tile_size: int = 2048) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  Each lies in the cell
    of its four 16-bit population counts (at most 17^4 cells, so the cell table
    is small enough to broadcast) and visits the cells within reach.  Cells with
    many members or visitors are cut into tiles of bounded size.
    """
    word_counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(WORDS)]
    cells = prints.select("fingerprint", _cell(word_counts).cast("int").alias("cell"))
    steps = F.array(*[F.lit(s) for s in _neighbour_steps(max_bits)])
    reached = F.explode(F.transform(steps, lambda step: F.col("cell") + step))
    sizes = stored(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")), "simhash-cells")
    visits = sizes.select(reached.alias("cell"), F.col("members").alias("visitors"))
    parts = (sizes.join(visits.groupBy("cell").agg(F.sum("visitors").alias("visitors")), "cell")
             .select("cell", F.ceil(F.col("members") / tile_size).alias("rows"),
                     F.ceil(F.col("visitors") / (16 * tile_size)).alias("columns")))
    parts = F.broadcast(parts)
    salt = F.xxhash64("fingerprint")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = (cells.join(parts, "cell").withColumn("row", F.pmod(salt, F.col("rows")))
           .select("cell", "row", spread("columns").alias("column"), F.lit(False).alias("guest"), "fingerprint"))
    guests = (cells.select("fingerprint", F.col("cell").alias("home"), reached.alias("cell"))
              .join(parts, "cell").filter((F.col("home") != F.col("cell")) | (F.col("rows") > 1))
              .withColumn("column", F.pmod(salt, F.col("columns")))
              .select("cell", spread("rows").alias("row"), "column", F.lit(True).alias("guest"), "fingerprint"))
    return (own.unionByName(guests).groupBy("cell", "row", "column")
            .applyInPandas(lambda tile: _tile_links(tile, max_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id in the group.  Null and empty texts share
    fingerprint 0; repeated rows are kept; other columns are ignored.  Exact
    copies share a fingerprint and are compared once.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text), "simhash-prints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    classes = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    labelled = (firsts.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
