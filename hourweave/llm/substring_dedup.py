"""Removal of long word sequences that occur more than once in a corpus.

Sequences of ``window`` words are the edges of a De Bruijn graph whose nodes
are the word sequences that two neighbouring edges share.  The graph is never
written edge by edge.  Every window has an anchor, its k-mer with the smallest
hash, and neighbouring windows with the same anchor form a nonbranching path,
which is written as one row: its anchor, the hash of all its words, and where
it lies in its source.  Equal paths are equal sequences, so joins on the path
find most repeats at once.  Only where different paths meet at one anchor, as
at the ends of a shared passage, are single windows compared, from the source
texts at the paths' coordinates.

Sequences are compared by a 64-bit hash of their words, and only with others of
the same anchor, which is a 64-bit hash of some of their words.  So two different
sequences are taken for one only if both hashes agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.stored import Stored, stored
from hourweave.sources.tables import read_table

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 12)
            steps = [np.full(size, base, np.uint64) for base in (_BASE, _INVERSE)]
            for step in steps:
                step[0] = 1
            self.up, self.down = map(np.cumprod, steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Sequences:
    """Hashes of any run of words of one text."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
        up, self.down = _POWERS.upto(len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.down[start]
        return (mixed ^ mixed >> np.uint64(32)) * _MIX


def _paths(words: list[bytes], window: int, k: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first window and number of windows of each path of a text."""
    text = Sequences(words)
    starts = np.arange(len(words) - k + 1)
    kmers = text.hash(starts, starts + k)
    anchors = sliding_window_view(kmers, window - k + 1).argmin(axis=1) + starts[:len(words) - window + 1]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(np.append(first, len(anchors)))
    return kmers[anchors[first]].view(np.int64), text.hash(first, first + count + window - 1).view(np.int64), first, count


def paths(texts: DataFrame, window: int, k: int) -> DataFrame:
    """(text_key, anchor, path, first, count) of all paths in ``texts`` (text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, keys = [], []
            for key, text in zip(part.column("text_key").to_pylist(), utf8(part.column("text"))):
                words = text.split()
                if len(words) >= window:
                    found.append(_paths(words, window, k))
                    keys.append(np.full(len(found[-1][0]), key, np.int64))
            if found:
                columns = [np.concatenate(keys), *map(np.concatenate, zip(*found))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int32) if i > 2 else c) for i, c in enumerate(columns)],
                    ["text_key", "anchor", "path", "first", "count"],
                )

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, anchor long, path long, first int, count int")


def _windows(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(text_key, first, anchor, sequence, open) of the single windows of ``wanted`` paths, read from their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            done, columns = set(), ([], [], [], [], [])
            spans = part.column("spans").to_pylist()
            for key, text, some in zip(part.column("text_key").to_pylist(), utf8(part.column("text")), spans):
                if key in done:
                    continue
                done.add(key)
                text = Sequences(text.split())
                starts = np.concatenate([np.arange(s["first"], s["first"] + s["count"]) for s in some])
                anchors, unsettled = (np.repeat([s[name] for s in some], [s["count"] for s in some]) for name in ("anchor", "open"))
                values = (np.full(len(starts), key, np.int64), starts.astype(np.int32), anchors, text.hash(starts, starts + window).view(np.int64), unsettled)
                for column, value in zip(columns, values):
                    column.append(value)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], ["text_key", "first", "anchor", "sequence", "open"]
                )

    spans = wanted.groupBy("text_key").agg(F.collect_set(F.struct("first", "count", "anchor", "open")).alias("spans"))
    return (
        texts.join(spans.hint("shuffle_hash"), "text_key").select("text_key", "text", "spans")
        .mapInArrow(run, "text_key long, first int, anchor long, sequence long, open boolean").distinct()
    )


def _without(texts: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """Texts without the words that the windows in ``repeats`` (text_key, first, count) cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            total, removed, kept = [], [], []
            for text, spans in zip(utf8(part.column("text")), part.column("spans").to_pylist()):
                words = text.split()
                total.append(len(words))
                at, left = 0, []
                for first, stop in sorted((s["first"], s["first"] + s["count"] + window - 1) for s in spans or []):
                    left += words[at:first]
                    at = max(at, stop)
                left += words[at:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    spans = repeats.groupBy("text_key").agg(F.collect_set(F.struct("first", "count")).alias("spans"))
    return (
        texts.join(spans.hint("shuffle_hash"), "text_key", "left").select("doc_id", "text", "spans")
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
    )


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start anywhere else.

    ``documents`` needs doc_id and text; other columns are ignored.  Words are
    what ASCII white space separates, compared as they are.  Repeats count
    within one document too, and copies of a row repeat each other.  Returns
    doc_id, n_words, n_removed and the kept words joined by single spaces.  A
    null or empty text has no words; an empty table gives an empty result.
    """
    texts = documents.select(F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    everywhere = Stored(paths(texts, window, max(1, window // 3)), "paths")
    meeting = stored(  # written, so that the join below can split an anchor that very many paths have
        everywhere.table.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("branches"))
        .where("n > 1").select("anchor", "branches"), "meeting-anchors",
    )
    shared = stored(everywhere.table.join(meeting, "anchor"), "shared-paths")
    everywhere.remove()
    compact = stored(
        shared.groupBy("anchor", "path").agg(
            (F.count("*") > 1).alias("repeated"), F.first("branches").alias("branches"),
            F.min(F.struct("text_key", "first", "count")).alias("source"),
        ), "compact-paths",
    )
    whole = shared.join(compact.where("repeated").select("anchor", "path"), ["anchor", "path"]).select("text_key", "first", "count")
    windows = _windows(texts, compact.where("branches").select("anchor", "source.*", (~F.col("repeated")).alias("open")), window)
    windows = stored(windows, "windows")
    again = windows.groupBy("anchor", "sequence").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "sequence")
    single = windows.where("open").join(again, ["anchor", "sequence"]).select("text_key", "first", F.lit(1).alias("count"))
    return _without(texts, whole.union(single), window)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeated sequences of 35 words cover, and a digest of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
