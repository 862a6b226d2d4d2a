"""Encoding into and decoding from sentencepiece ids, with distinct words segmented once.

Where no piece of a vocabulary reaches over the mark that stands for a space,
a text's ids are those of its marked words in a row.  Some megabytes of texts at
a time are turned into places in a table of their distinct words; each word of
the table is segmented once, and its ids are put back at all its places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.tokens import tokenizer_path
from hourweave.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in pieces and in normalized texts.
MARK = "▁"
#: A marked word: marks and what follows them, or what stands before the first mark.
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Fields appended to a serialized model, where the last value counts: no character map, no
#: mark before the text, no removal of spaces.  Words are normalized already.
_AS_IT_IS = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


@lru_cache(maxsize=2)
def models(path: str):
    """The model as it is, and one that takes normalized words."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        content = file.read()
    model = SentencePieceProcessor(model_proto=content)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that reach over a space, so words can't be segmented one by one")
    return model, SentencePieceProcessor(model_proto=content + _AS_IT_IS)


def encode_pieces(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) of every row of ``documents`` (doc_id, text).

    ``path`` names a sentencepiece ``.model`` file that every worker can read;
    one whose pieces reach over spaces is refused.  ``ids`` holds little-endian
    unsigned 32-bit numbers, with the model's begin and end ids around those of
    the text.  A null text reads as empty.  Repeated rows are encoded each,
    other columns are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, of_words = models(path)
        begin, end = (np.array([i], "<u4").tobytes() if i >= 0 else b"" for i in (model.bos_id(), model.eos_id()))
        for part in slices(batches, "text"):
            places: dict[str, int] = {}
            texts = [
                np.array([places.setdefault(word, len(places)) for word in _WORD.findall(model.normalize(text.decode()))], "<u4")
                for text in utf8(part.column("text"))
            ]
            table = [np.array(ids, "<u4").tobytes() for ids in of_words.encode(list(places), num_threads=1)]
            ids = [b"".join([begin, *map(table.__getitem__, text.tolist()), end]) for text in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null or no ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = models(path)[0].decode
        for part in slices(batches, "ids"):
            texts = [decode(np.frombuffer(ids, "<u4").tolist()) if ids else "" for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, with begin and end, and digests of them and of the text decoded from them."""
    path = tokenizer_path(VOCABULARY)
    encoded = encode_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path)
    return decode_pieces(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
