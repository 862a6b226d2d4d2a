"""Token counts of whole texts, for budgets and length filters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.tokens import encoder, tokenizer_path
from hourweave.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``documents`` (doc_id, text).

    ``path`` names a tokenizers ``.json`` or sentencepiece ``.model`` file that
    every worker can read.  No begin, end or other special token is added, and
    nothing is cut or padded.  Batches are balanced by bytes, and only lengths
    leave the Arrow function.  A null or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for part in slices(batches, "text"):
            texts = utf8(part.column("text"))
            tokens = [len(ids) // 4 for ids in encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(documents, tokenizer_path(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > 1024)
