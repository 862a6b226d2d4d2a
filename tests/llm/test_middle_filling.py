import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hourweave.llm.middle_filling import UnitIndex, documents_with_middles, fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def texts():
    rng = random.Random(5)
    bits = ["a", "word", " ", "\n", "  ", "\t", "é", "말", "🙂", " ", "　", "<", ">", "P>"]
    odd = ["", " ", "x", " x", "x ", "\n\n", "<P>", "a <S> b", "one <M>", "말" * 5000, " " * 9000, "long words " * 3000]
    return odd + ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(400)]


def plainly(doc_id, text, seed=42):
    """The form of a text, worked out unit by unit."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1, 3, 16, 4096])
def test_every_cut_is_found(block):
    for text in texts()[:80]:
        units = UNIT.findall(text)
        index = UnitIndex(text.encode(), block)
        assert index.total == len(units)
        for k in {0, 1, 2, len(units) // 2, len(units)} & set(range(len(units) + 1)):
            before = "".join(units[:k])
            assert index.cut_after(k) == (len(before.encode()), len(before))


def test_forms_equal_those_worked_out_plainly(spark):
    rows = [(None, "words without an id"), (7, None), *enumerate(texts()), *enumerate(texts()[:20])]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, form string, output string")
    cut = fill_in_middle(docs.repartition(3)).withColumn("again", original_text(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in cut), key=key) == sorted(
        ((i, *plainly(i, t or "")) for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.again) for r in cut), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert {r.form for r in cut} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_all_documents_are_rebuilt(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = documents_with_middles(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(plainly(r.doc_id, texts[r.doc_id])[4].encode()).hexdigest()
