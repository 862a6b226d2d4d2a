"""Fill-in-middle forms of texts, which teach a model to write what stands between two given parts.

A text is cut at two places drawn from its id, never inside a unit (a word with
the white space before it, or white space at the end), and the middle part is
moved to the end.  Which units a byte range holds is counted once per block of
fixed size in a Fenwick tree, so a cut is found by a descent in the tree and a
look at one block, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.sources.tables import read_table

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block.
BLOCK = 4096
#: Percent of the texts that are cut, and of those the percent that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class UnitIndex:
    """A Fenwick tree over the blocks of a UTF-8 text, with the units that end in them and the code points that start there."""

    def __init__(self, text: bytes, block: int = BLOCK) -> None:
        self.bytes, self.block = np.frombuffer(text, np.uint8), block
        blocks = -(-len(text) // block)
        self.units, self.chars = [0] * (blocks + 1), [0] * (blocks + 1)
        self.total = 0
        for node in range(1, blocks + 1):
            start = (node - 1) * block
            ends = len(self._unit_ends(start))
            self.total += ends
            self.units[node] += ends
            self.chars[node] += self._code_points(start, start + block)
            if (parent := node + (node & -node)) <= blocks:
                self.units[parent] += self.units[node]
                self.chars[parent] += self.chars[node]

    def _unit_ends(self, start: int) -> np.ndarray:
        """Places right after the units that end in the block: before white space, or at the end of the text."""
        white = _WHITE[self.bytes[start:start + self.block + 1]]
        ends = ~white[:-1] & white[1:]
        if start + self.block >= len(self.bytes):
            ends = np.append(ends, True)
        return start + 1 + np.flatnonzero(ends)

    def _code_points(self, start: int, stop: int) -> int:
        return int(np.count_nonzero(self.bytes[start:stop] & 0xC0 != 0x80))

    def cut_after(self, units: int) -> tuple[int, int]:
        """Byte and code point at which the first ``units`` units end."""
        if not units:
            return 0, 0
        node, left, chars = 0, units, 0
        step = 1 << (len(self.units) - 1).bit_length()
        while step := step >> 1:
            if node + step < len(self.units) and self.units[node + step] < left:
                node += step
                left -= self.units[node]
                chars += self.chars[node]
        start = node * self.block
        stop = int(self._unit_ends(start)[left - 1])
        return stop, chars + self._code_points(start, stop)


def _marked(prefix: bytes, middle: bytes, suffix: bytes, form: str) -> bytes:
    if form == "psm":
        return b"".join((PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle))
    return b"".join((SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle))


def fill_in_middle(
    documents: DataFrame, seed: int = 42, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Fill-in-middle form of every row of ``documents`` (doc_id, text).

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output.  ``form`` is plain (the text as it is), psm (prefix, suffix, middle)
    or spm (suffix, prefix, middle).  The draws depend on the seed and the id
    alone, so repeated rows get the same form and a run can be repeated; a null
    id draws as an empty one.  A null text reads as empty.  Empty texts and
    texts that hold one of the marks stay plain.  Other columns are ignored and
    an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = (text == "") | (draws[2] % 100 >= cut_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"), draws[0].alias("one"), draws[1].alias("other")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            units, prefixes, middles, outputs = [], [], [], []
            draws = zip(*(part.column(c).to_pylist() for c in ("form", "one", "other")))
            for text, (form, one, other) in zip(utf8(part.column("text")), draws):
                index = UnitIndex(text)
                units.append(index.total)
                if form == "plain":
                    prefix = middle = None
                else:
                    first, second = sorted((one % (index.total + 1), other % (index.total + 1)))
                    (a, prefix), (b, stop) = index.cut_after(first), index.cut_after(second)
                    middle, text = stop - prefix, _marked(text[:a], text[a:b], text[b:], form)
                prefixes.append(prefix)
                middles.append(middle)
                outputs.append(text)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(units, pa.int64()), part.column("form"), pa.array(prefixes, pa.int64()),
                    pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )


def documents_with_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and places of the cuts of all documents, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
