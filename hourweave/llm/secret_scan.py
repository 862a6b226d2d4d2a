"""Secrets in text, told apart from copied examples by who owns them.

Patterns find credential assignments, access keys, long hexadecimal strings
and other dense random-looking tokens.  How many repositories and owners hold
the same value is counted over the whole corpus: a value that many owners hold
is an example that was copied around, one that few hold looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table

#: Kinds of findings, in the order in which they are reported at the same place.
KINDS = ("assign", "access", "hex", "dense")
#: A value that at least so many owners hold is a copied example.
COPIED_FROM = 3
#: Least bits per character of a dense token.
DENSITY = 3.5

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_DENSE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")

_FINDING = "struct<start:long,rank:int,stop:long,value:string>"


def _dense(token: bytes) -> bool:
    """Upper and lower case and digits, mixed as in random keys."""
    if token.isalpha() or not re.search(rb"[0-9]", token) or token.lower() == token or token.upper() == token:
        return False
    return -sum(n / len(token) * log2(n / len(token)) for n in Counter(token).values()) >= DENSITY


def candidates(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, kind number, stop, value) in bytes, for UTF-8 text."""
    found = []
    lowered = text.lower()  # on bytes: A-Z only, so places stay the same
    if any(word in lowered for word in _ASSIGN_WORDS):
        for m in _ASSIGN.finditer(lowered):
            if m.end(2) - m.start(2) >= 12:
                found.append((m.start(), 0, m.end(), text[m.start(2):m.end(2)]))
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    base = sorted(found)
    passed = reach = 0  # findings that start before the token's end, and where the last of them ends
    for m in _DENSE.finditer(text):
        while passed < len(base) and base[passed][0] < m.end():
            reach = max(reach, base[passed][2])
            passed += 1
        if reach <= m.start() and _dense(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _in_characters(text: bytes, found: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, str]]:
    """The findings with places in code points and a digest in place of the value."""
    places, at, characters = {}, 0, 0
    for place in sorted({p for start, _, stop, _ in found for p in (start, stop)}):
        characters += len(text[at:place].decode())
        at = places[place] = place
        places[place] = characters
    return [(places[a], kind, places[b], hashlib.sha256(value).hexdigest()) for a, kind, b, value in found]


def scan(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """Candidates of each row: (row, doc_id, text_key, repository, owner, found)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("stop", pa.int64()), ("value", pa.string())]))
        for part in slices(batches, "text"):
            found = [_in_characters(t, c) if (c := candidates(t)) else [] for t in utf8(part.column("text"))]
            rows = [[dict(zip(("start", "rank", "stop", "value"), f)) for f in some] for some in found]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "text_key", "repository", "owner")), pa.array(rows, kind)],
                ["doc_id", "text_key", "repository", "owner", "found"],
            )

    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
    )
    schema = f"doc_id long, text_key long, repository string, owner string, found array<{_FINDING}>"
    return rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source", copied_from: int = COPIED_FROM) -> DataFrame:
    """Secrets of every row: (doc_id, text_key, secrets).

    ``secrets`` lists kind, start, stop (code points, end exclusive), the
    number of repositories and owners that hold the value, and whether it
    looks live, which is so while fewer than ``copied_from`` owners hold it.
    Assignments, access keys and hexadecimal strings are always listed; dense
    tokens only if they look live.  ``documents`` needs doc_id, text and the
    columns that name the repository and the owner; a null name counts as
    nobody.  A null or empty text has no secrets, repeated rows are reported
    each, and ``text_key`` (the text's xxhash64) tells rows of one doc_id apart.
    """
    scanned = stored(scan(documents, repository, owner), "secrets")
    values = scanned.select("row", "repository", "owner", F.explode("found").alias("f")).select("row", "repository", "owner", "f.*")
    held = (
        values.select("value", "repository", "owner").distinct().groupBy("value")
        .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    )
    kinds = F.array(*map(F.lit, KINDS))
    judged = (
        values.join(held, "value").withColumn("live", F.col("owners") < copied_from).where("live or rank < 3")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "stop", "repositories", "owners", "live"))).alias("f"))
        .select("row", F.transform("f", lambda f: F.struct(
            kinds[f["rank"]].alias("kind"), f["start"].alias("start"), f["stop"].alias("stop"),
            f["repositories"].alias("repositories"), f["owners"].alias("owners"), f["live"].alias("live"))).alias("secrets"))
    )
    return scanned.select("row", "doc_id", "text_key").join(judged, "row", "left").select(
        "doc_id", "text_key", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets")
    )


def _masked(text: str | None, spans: list[tuple[int, int]], mask: str) -> str | None:
    """The text with each run of overlapping spans replaced by one mask."""
    kept, at = [], 0
    for start, stop in sorted(spans):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, stop)
    return "".join(kept) + text[at:] if kept else text


def mask_live_secrets(documents: DataFrame, secrets: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every live-looking secret replaced by ``mask``; all columns and rows are kept."""
    # Numbered names keep the document's own columns apart from those joined here.
    names = documents.columns
    numbered = documents.toDF(*(f"c{i}" for i in range(len(names))))
    doc_id, text = (f"c{names.index(name)}" for name in ("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = part.column(text).to_pylist()
            for row, spans in enumerate(part.column("spans").to_pylist()):
                texts[row] = _masked(texts[row], [(s["start"], s["stop"]) for s in spans or []], mask)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == text else part.column(c) for c in numbered_names], numbered_names
            )

    numbered_names = numbered.columns
    live = secrets.select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.filter("secrets", lambda s: s["live"]).alias("spans")
    ).where(F.size("spans") > 0).dropDuplicates(["id", "key"])
    same = F.col(doc_id).eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("key"))
    return numbered.join(live, same, "left").select(*numbered_names, "spans").mapInArrow(run, numbered.schema).toDF(*names)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts per kind, places, and a digest of the places of the basic kinds."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind, test=lambda s: F.lit(True)):
        return F.size(F.filter("secrets", lambda s: (s["kind"] == kind) & test(s))).cast("long")

    return find_secrets(documents).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "dense")), 256).alias("base_sha256"),
        joined("secrets").alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
