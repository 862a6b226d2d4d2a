"""Packing of tokenized documents into training sequences of fixed length.

Documents are tokenized and, where longer than a sequence, cut.  The pieces
then go, in the order in which they come, to the open sequence that they fill
best.  The number of open sequences is fixed; a bit set keyed by free space
finds the best fit, and the fullest sequence is closed when one too many is
open.  A piece never waits, so memory stays bounded on inputs of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.stored import stored
from hourweave.llm.tokens import encoder, tokenizer_path
from hourweave.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 1024
#: Pieces that a packing task gets at least, if there are as many.
PIECES_PER_TASK = 250_000
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, path: str, capacity: int, end: int) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids) of at most ``capacity`` tokens.

    Each document is its token ids and then ``end``.  A longer one is cut so
    that every piece but the first is full.  ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(path).encode, end.to_bytes(4, "little")
        for part in slices(batches, "text"):
            columns: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(utf8(part.column("text")))):
                ids += last
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(columns, (doc_id, piece, a, b - a, ids[4 * a:4 * b])):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


class OpenSequences:
    """A fixed number of open sequences of one capacity, found by free space."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.free = 0  # bit f is set if an open sequence has f free places
        self.by_free: dict[int, list[int]] = {}
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes the next piece, and the place where it starts there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        if left := free - length:
            if self.open == self.most:
                fullest = (self.free & -self.free).bit_length() - 1
                if fullest >= left:
                    return number, self.capacity - free
                self._take(fullest)
            self.by_free.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        number = same.pop()
        if not same:
            self.free ^= 1 << free
        self.open -= 1
        return number


def pack(pieces: DataFrame, capacity: int, most: int = OPEN_SEQUENCES) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose length is at most ``capacity``.

    Each input partition packs its own rows, so few large partitions waste
    least.  Sequences are filled without gaps from offset 0.
    """
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenSequences(capacity, most), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())],
                [*batch.schema.names, *schema.names],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.mapInArrow(run, f"{kept}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, path: str, capacity: int = 1024, end: int = END_OF_DOCUMENT, most: int = OPEN_SEQUENCES
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (the document's ids before
    it), length, ids, sequence_id and offset.  A null or empty text is one
    piece that holds only ``end``.  Repeated rows are packed each; other
    columns are ignored; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, path, capacity, end), "pieces")
    tasks = pieces.count() // PIECES_PER_TASK + 1
    return pack(pieces.coalesce(tasks), capacity, most)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of all documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pack_documents(documents, tokenizer_path(VOCABULARY)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
