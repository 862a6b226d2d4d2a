"""Near-duplicate groups of documents by SimHash fingerprints and BK-tree search.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Equal fingerprints are collapsed first, so copies cost one row each.  Distinct
fingerprints are then dealt into shards: the 64 bits are cut into ``radius + 2``
blocks, and two fingerprints within the radius agree in at least two of them,
so each pair of blocks with its value names a shard.  Each shard builds a
BK-tree (children keyed by their Hamming distance to the parent) and searches
it along the edges that the radius allows.  A shard reports a link from each
fingerprint to one root, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.components import components
from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table

HASH_SEED = 42
#: Shingles hashed at a time, which bounds memory on very long texts.
SHINGLES = 1 << 17


def _shingles(text: bytes, width: int) -> list[bytes]:
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if len(words) <= width:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(width)))))


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; a text without words has 0."""
    parts = _shingles(text, width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(parts), SHINGLES):
        digests = b"".join(map(xxhash.xxh64_digest, parts[at:at + SHINGLES], repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(parts)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_key, fp) of every row of ``documents`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = [fingerprint(text, width) for text in utf8(part.column("text"))]
            columns = [part.column("doc_id"), part.column("text_key"), pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fp"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fp long")


class BKTree:
    """Fingerprints by Hamming distance: each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """Insert a value and return its number, counted from 0."""
        self.values.append(value)
        self.children.append({})
        number = len(self.values) - 1
        at = 0
        while number:
            distance = (self.values[at] ^ value).bit_count()
            below = self.children[at].setdefault(distance, number)
            if below == number:
                break
            at = below
        return number

    def within(self, value: int, radius: int) -> list[int]:
        """Numbers of the values that differ from ``value`` in at most ``radius`` bits."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found


def _links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what one shard's tree finds within the radius: each value to the root of its group."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for value in values:
        near = tree.within(value, radius)
        number = tree.add(value)
        for other in near:
            parent[root(other)] = root(number)
    for i, value in enumerate(values):
        if root(i) != i:
            yield value, values[root(i)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    shards = [
        F.struct(F.lit(n).alias("pair"), block[i].alias("left"), block[j].alias("right"))
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = None, []
        for batch in batches:
            found = []
            for key, value in zip(zip(*(batch.column(i).to_pylist() for i in range(3))), batch.column(3).to_pylist()):
                if key != shard:
                    if len(values) > 1:
                        found += _links(values, radius)
                    shard, values = key, []
                values.append(value & (1 << 64) - 1)
            yield _link_batch(found)
        if len(values) > 1:
            yield _link_batch(list(_links(values, radius)))

    return (
        prints.select(F.explode(F.array(*shards)).alias("shard"), "fp").select("shard.*", "fp")
        .repartition("pair", "left", "right").sortWithinPartitions("pair", "left", "right", "fp")
        .mapInArrow(run, "a long, b long")
    )


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id, text_key, stays).

    ``documents`` needs doc_id and text; other columns are ignored.  A null,
    empty or blank text has fingerprint 0 and is linked like any other.  Texts
    with fewer than ``width`` words are hashed whole.  ``component_id`` is the
    smallest doc_id that links lead to, the document itself included.  One row
    of each group, or several if the row is repeated, ``stays``: that of the
    smallest doc_id; ``text_key`` (the text's xxhash64) tells rows of one
    doc_id apart.  Rows repeated in the input are repeated in the result; a
    null doc_id keeps its row and names no group that has another document.
    An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, width), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key"))
    distinct = prints.groupBy("fp").agg(first.alias("first"))
    joined = components(near_links(distinct, radius))
    classes = distinct.join(joined, distinct.fp == joined.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    least = classes.groupBy("root").agg(F.min("first").alias("kept"))
    groups = stored(classes.join(least, "root").select("fp", "kept"), "groups")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("kept.doc_id").alias("component_id"), "text_key",
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))).alias("stays"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, two bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]), width=3, radius=2)
