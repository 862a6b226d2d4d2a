import importlib.util
from pathlib import Path

import pytest

from hourweave.sources.tables import read_table

_SPEC = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
pipeline = importlib.util.module_from_spec(_SPEC)
_SPEC.loader.exec_module(pipeline)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_run(spark, data_root, folder):
    docs = read_table(spark, f"{data_root}/{folder}", "documents")
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, f"{data_root}/{folder}").checkpoint()
        assert left.columns == docs.columns
        assert 0.7 * docs.count() < left.count() <= docs.count(), name
        docs = left
    out = pipeline.packed(spark, docs, f"{data_root}/{folder}")
    assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_on_odd_rows(spark, sf001):
    text = "Some words that are long enough to stand for a document of its own in this test"
    schema = "doc_id long, text string, lang string, source string, n_chars int, score string, document string, secrets string, item_id string, _id string, _key string, _spans string, id string, key string, spans string, found_id string"
    rows = [(i, t, "en", "s", 1, "x", "y", "z", "w", *"abcdefg") for i, t in [(1, text), (1, text), (2, text), (None, "other words here entirely"), (3, None), (4, ""), (1, "same id but another text")]]
    docs = spark.createDataFrame(rows, schema)
    counts = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == schema.replace(",", "").split()[::2]
        counts.append(docs.count())
        assert stage(spark, docs.limit(0), sf001).count() == 0
    assert counts == [5, 3, 3, 3]
    assert pipeline.packed(spark, docs, sf001).count() == 3


def test_unlabelled_documents_stay(spark, sf001):
    rows = [(1, "Some words"), (2, "мир"), (3, "12 - 3"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in pipeline.identified(spark, docs, sf001).collect()) == [1, 2]


def test_clean_documents_stay_beside_leaked_ones_of_the_same_id(spark, sf001):
    item = read_table(spark, sf001, "benchmark", ["text"]).where("length(text) > 100").first().text
    words = item.split()
    halves = [" ".join(words[:len(words) // 2 + 2]), " ".join(words[len(words) // 2 - 2:])]
    rows = [(None, item), (None, "clean text without an id"), (1, f"before {item} after"), (1, "clean text"), *((2, half) for half in halves), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.without_test_items(spark, docs, sf001).collect()
    assert {(r.doc_id, r.text) for r in left} == {rows[1], rows[3], *rows[4:]}
