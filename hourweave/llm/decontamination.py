"""Search for test items that leaked into a corpus, by MinHash containment.

An item counts as leaked into a document when the document holds at least 80 %
of its word shingles, however long the document is.  Items are partitioned by
size.  Each item is sketched by its smallest shingle hashes, so many that a
document which holds enough of the item must hold one of them; the partition's
largest size sets the number.  Documents that share a sketch hash are then
checked against the items' exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _each_shingle(width: int | Column, made) -> Column:
    """``made`` of the words of every shingle of the column ``words``; none if there are too few."""
    width = F.lit(width) if isinstance(width, int) else width
    starts = F.sequence(F.lit(1), F.size("words") - (width - 1))
    return F.when(F.size("words") >= width, F.transform(starts, lambda i: made(F.slice("words", i, width))))


def _joined(shingle: Column) -> Column:
    return F.array_join(shingle, " ")


def item_shingles(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Distinct shingles of each item (item_id, width, n, shingle, sketched); an item shorter than ``width`` is one shingle."""
    split = items.select("item_id", words(F.col("text").cast("string")).alias("words")).where(F.size("words") > 0)
    long = split.where(F.size("words") >= width).select("item_id", F.lit(width).alias("width"), _each_shingle(width, _joined).alias("shingles"))
    short = split.where(F.size("words") < width).select("item_id", F.size("words").alias("width"), F.array(_joined(F.col("words"))).alias("shingles"))
    sized = (
        long.union(short).withColumn("shingles", F.array_distinct("shingles")).withColumn("n", F.size("shingles"))
        .withColumn("largest", F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1)
        .withColumn("sketch", F.col("largest") - F.ceil(F.col("largest") * threshold - 1e-9) + 1)
    )
    ranked = F.array_sort(F.transform("shingles", lambda s: F.struct(_shingle_hash(F.split(s, " ")).alias("hash"), s.alias("shingle"))))
    return sized.select("item_id", "width", "n", "sketch", F.posexplode(ranked)).select(
        "item_id", "width", "n", "col.hash", "col.shingle", (F.col("pos") < F.col("sketch")).alias("sketched")
    )


def _shingle_hash(shingle: Column) -> Column:
    return F.xxhash64(shingle)


def leaked_items(documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, containment) for every item of which a document holds at least ``threshold``.

    ``documents`` needs doc_id and text, ``items`` item_id and text; other
    columns are ignored.  Words are lower-cased runs of letters and digits.
    Null and empty texts match nothing, on either side.  An item shorter than
    ``width`` words is found where its whole word sequence occurs.  ``text_key``,
    the hash of the text, tells apart documents that share a doc_id or have none;
    repeated rows give one result row for each doc_id, text_key and item_id.
    """
    shingles = stored(item_shingles(items, width, threshold), "items")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    split = texts.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    widths = [r.width for r in shingles.select("width").distinct().sort("width").collect()]  # one, and any shorter ones of short items
    hashes = F.flatten(F.array_compact(F.array(F.array().cast("array<struct<width:int,hash:bigint>>"), *(
        _each_shingle(size, lambda s, size=size: F.struct(F.lit(size).alias("width"), _shingle_hash(s).alias("hash"))) for size in widths))))
    # Written first, so that their size is known: few enough are broadcast, and then no text is moved.
    candidates = stored(
        split.select("doc_id", "text_key", F.inline(hashes)).join(shingles.where("sketched").select("width", "hash").distinct(), ["width", "hash"])
        .select(F.col("doc_id").alias("candidate"), F.col("text_key").alias("key"), "width").distinct(), "leak-candidates",
    )
    same = F.col("doc_id").eqNullSafe(F.col("candidate")) & (F.col("text_key") == F.col("key"))
    held = split.join(candidates, same).select(
        "doc_id", "text_key", "width", F.explode(F.array_distinct(_each_shingle(F.col("width"), _joined))).alias("shingle")
    )
    return (
        held.join(shingles.select("item_id", "width", "n", "shingle"), ["width", "shingle"]).groupBy("doc_id", "text_key", "item_id", "n")
        .agg(F.count_distinct("shingle").alias("held"))
        .select("doc_id", "text_key", "item_id", (F.col("held") / F.col("n")).alias("containment")).where(F.col("containment") >= threshold)
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table: five-word shingles, containment 0.8 or more."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return leaked_items(documents, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
