"""Personal data in text: addresses, numbers, and their repetitions in other forms.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Looser patterns propose further places, such as a phone number
without its country code.  A skip-chain conditional random field labels all
places of a document together: neighbouring places share a potential, and so do
distant places that repeat the same digits or name.  Loopy message passing lets
a repeated number take the label that one of its forms got from a strict
pattern.  The factors are estimated piecewise from counts over the corpus, with
the strict patterns as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.arrow_text import slices, utf8
from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table

#: Kinds in the order in which they are reported; label 0 of the field means none of them.
KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
PASSES = 10
#: Probability that a place needs to be reported without a strict pattern.
SURE = 0.8

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(rb"[0-9]")
# A run of digits is only tried from its start: a match never begins inside one.
_IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(rb"(?<![0-9A-Za-z.+])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_LOOSE_EMAIL = re.compile(rb"[A-Za-z0-9_%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,64}){1,8}")

_PLACE = "struct<start:long,stop:long,label:int,shape:string,key:string>"


def _passes_luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", text)


def strict_places(text: bytes) -> list[tuple[int, int, int]]:
    """(label, start, stop) in bytes of what the strict patterns find, by kind and place."""
    found, floor = [], 0
    for m in _DOMAIN.finditer(text):
        start = floor + len(text[floor:m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append((1, start, m.end()))
        floor = m.end() if start < m.start() else m.start() + 1
    if _DIGIT.search(text):
        found += [(2, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip(b"0") or b"0" for q in m[0].split(b".")))]
        found += [(3, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
        found += [(4, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _described(value: bytes) -> tuple[str, str]:
    """Shape of a place, and the key that its repetitions share whatever their form."""
    if b"@" in value or re.search(rb"[(\[]at[)\]]", value):
        return "name", re.split(rb"@|\x20?[(\[]at", value)[0].decode().lower()
    groups = re.findall(rb"[0-9]+", value)
    tail = "-".join(str(min(len(g), 9)) for g in groups[-2:])
    return f"{min(len(groups), 5)}:{tail}", _digits(value)[-9:].decode()


def places(text: bytes) -> list[tuple[int, int, int, str, str]]:
    """(start, stop, label, shape, key) in code points; label 0 where only a loose pattern matches."""
    found = strict_places(text)
    if _DIGIT.search(text) or b"at)" in text or b"at]" in text:
        taken = sorted((a, b) for _, a, b in found)
        at = 0
        for m in sorted([*_LOOSE_NUMBER.finditer(text), *_LOOSE_EMAIL.finditer(text)], key=lambda m: m.start()):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                found.append((0, *m.span()))
    characters, last, count = {}, 0, 0
    for place in sorted({p for _, a, b in found for p in (a, b)}):
        count += len(text[last:place].decode())
        characters[place], last = count, place
    return [(characters[a], characters[b], label, *_described(text[a:b])) for label, a, b in found]


def _graph(documents: list[list[dict]]) -> tuple[list[dict], np.ndarray]:
    """All places of some documents, and their links (from, to, 0 for neighbours or 1 for repetitions)."""
    nodes, links = [], []
    for found in documents:
        last: dict[str, int] = {}
        for place in sorted(found or [], key=lambda p: (p["start"], p["stop"], p["label"])):
            number = len(nodes)
            if last:
                links.append((number - 1, number, 0))
            if place["key"] in last:
                links.append((last[place["key"]], number, 1))
            last[place["key"]] = number
            nodes.append(place)
    return nodes, np.array(links, np.int64).reshape(-1, 3)


def factor_counts(scanned: DataFrame) -> DataFrame:
    """(factor, a, b, n): how often shapes have labels, and linked places pairs of labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            nodes, links = _graph(batch.column("places").to_pylist())
            counts.update((p["shape"], p["label"], 0) for p in nodes)
            counts.update((("neighbours", "repetitions")[kind], nodes[i]["label"], nodes[j]["label"]) for i, j, kind in links)
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows) if rows else ([],) * 4
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["factor", "a", "b", "n"])

    counted = scanned.where(F.size("places") > 0).select("places").mapInArrow(run, "factor string, a int, b int, n long")
    return counted.groupBy("factor", "a", "b").agg(F.sum("n").alias("n"))


def estimate(scanned: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Log-potentials per shape, and of the two kinds of links.

    Shapes are few by construction, so the driver gets a small table.  Links
    count only where strict patterns label both ends: a loose place has no
    known label, and stays neutral towards its neighbours.
    """
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((2, LABELS, LABELS), 0.02)
    for factor, a, b, n in factor_counts(scanned).collect():
        if factor in ("neighbours", "repetitions"):
            pairs[int(factor == "repetitions"), a, b] += n
        else:
            shapes.setdefault(factor, np.full(LABELS, 0.5))[a] += n
    links = np.zeros_like(pairs)
    known = pairs[0, 1:, 1:]
    links[0, 1:, 1:] = np.clip(np.log(known * known.sum() / np.outer(known.sum(1), known.sum(0))), -1, 1)
    same = np.trace(pairs[1, 1:, 1:])
    links[1] = np.eye(LABELS) * np.log(1 + same / (pairs[1, 1:, 1:].sum() - same))
    return {shape: np.log(n / n.sum()) for shape, n in shapes.items()}, links


def marginals(nodes: list[dict], links: np.ndarray, shapes: dict[str, np.ndarray], potentials: np.ndarray) -> np.ndarray:
    """Label probabilities of all places by loopy message passing; strict labels are fixed."""
    own = np.array([shapes.get(p["shape"], np.zeros(LABELS)) for p in nodes]).reshape(-1, LABELS)
    fixed = np.array([p["label"] for p in nodes], np.int64)
    own[fixed > 0] = -50
    own[fixed > 0, fixed[fixed > 0]] = 0
    n = len(links)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    between = np.concatenate([potentials[links[:, 2]], potentials[links[:, 2]].transpose(0, 2, 1)])
    back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
    messages = np.zeros((2 * n, LABELS))
    for _ in range(PASSES if n else 0):
        belief = own.copy()
        np.add.at(belief, target, messages)
        new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + between, axis=1)
        messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
    np.add.at(own, target, messages)
    odds = np.exp(own - own.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every row: (doc_id, found).

    ``found`` lists kind, start, stop (code points, end exclusive) and whether
    a strict pattern matches, by kind and then place.  ``documents`` needs
    doc_id and text; other columns are ignored.  A null or empty text has none;
    repeated rows are reported each; an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "stop", "label", "shape", "key")
        kind = pa.list_(pa.struct(zip(names, (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()))))
        for part in slices(batches, "text"):
            rows = [[dict(zip(names, p)) for p in places(text)] for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "places"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = stored(rows.mapInArrow(scan, f"doc_id long, places array<{_PLACE}>"), "places")
    shapes, links = estimate(scanned)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("strict", pa.bool_())]))
        for batch in batches:
            documents = batch.column("places").to_pylist()
            nodes, joined = _graph(documents)
            odds = iter(marginals(nodes, joined, shapes, links) if nodes else [])
            out = []
            for some in documents:
                found = []
                for place in sorted(some or [], key=lambda p: (p["start"], p["stop"], p["label"])):
                    chance = next(odds)
                    best = place["label"] or int(chance.argmax())
                    if place["label"] or best and chance[best] >= SURE:
                        found.append((best, place["start"], place["stop"], place["label"] > 0))
                out.append([dict(kind=KINDS[k - 1], start=a, stop=b, strict=s) for k, a, b, s in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "found"])

    return scanned.mapInArrow(label, "doc_id long, found array<struct<kind:string,start:long,stop:long,strict:boolean>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts, places, and a digest of the strict patterns' places."""

    def joined(found):
        return F.array_join(F.transform(found, lambda p: F.concat_ws(":", p["kind"], p["start"], p["stop"])), ",")

    def count(kind):
        return F.size(F.filter("strict", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    strict = found.withColumn("strict", F.filter("found", lambda p: p["strict"]))
    return strict.select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined("strict"), 256).alias("base_sha256"), joined("found").alias("spans"),
    )
