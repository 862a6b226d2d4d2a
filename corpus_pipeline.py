"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and returns what is
left of them; ``run`` writes every stage's result to the shared folder and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.decontamination import leaked_items
from hourweave.llm.language_id import UNDETERMINED, identify
from hourweave.llm.secret_scan import find_secrets, mask_live_secrets
from hourweave.llm.sequence_packing import VOCABULARY, pack_documents
from hourweave.llm.simhash_dedup import near_duplicate_groups
from hourweave.llm.stored import stored
from hourweave.llm.tokens import tokenizer_path
from hourweave.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are written in some language; the labelled ones train the model.

    Without any labels no language can be told, and all texts with a letter stay.
    """
    written = (F.col("lang_pred") != UNDETERMINED) | F.regexp_like("document.text", F.lit(r"\p{L}"))
    return identify(docs, docs.select("text", "lang")).where(written).select("document.*")


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents with findings (doc_id, text_key): rows of one id are told apart by their text."""
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    return keyed.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), how)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, and one of its repeated rows."""
    groups = near_duplicate_groups(docs, width=3, radius=2).where("stays")
    return _matched(docs, groups, "left_semi").dropDuplicates(["id", "key"]).select("document.*")


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; repeated rows stay."""
    leaks = leaked_items(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return _matched(docs, leaks, "left_anti").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked and the length in characters brought up to date."""
    masked = mask_live_secrets(docs, find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("identify language", identified),
    ("remove near copies", without_near_copies),
    ("remove test items", without_test_items),
    ("mask secrets", without_secrets),
    ("pack sequences", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
