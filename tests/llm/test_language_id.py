from hourweave.llm.language_id import document_languages, identify
from hourweave.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents", ["doc_id", "lang"]).where("lang is not null")
    rows = document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixture_of_two_languages_and_odd_rows(spark):
    english = "the quick brown fox jumps over the lazy dog and then it sleeps near the old house on the hill "
    german = "der schnelle braune Fuchs springt über den faulen Hund und schläft dann bei dem alten Haus am Berg "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    rows = [
        (1, english * 3), (2, german * 3), (3, english * 20 + german * 10), (4, None), (5, ""), (6, "123 --- 456"),
        (7, english * 5000), (1, english * 3), (8, "THE OLD HOUSE"),
    ]
    documents = spark.createDataFrame([(*r, "junk") for r in rows], "doc_id long, text string, lang_pred string")
    found = {r.document.doc_id: r for r in identify(documents, labelled).collect()}
    assert found[1].document.lang_pred == "junk"
    assert {i: found[i].lang_pred for i in (1, 2, 3, 7, 8)} == {1: "en", 2: "de", 3: "en", 7: "en", 8: "en"}
    assert set(found[1].shares) == {"en"}
    assert abs(found[3].shares["en"] - 0.66) < 0.05 and abs(found[3].shares["de"] - 0.34) < 0.05
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (4, 5, 6))


def test_nothing_to_learn_or_to_identify(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert identify(empty, empty).count() == 0
    assert [r.lang_pred for r in identify(one, empty).collect()] == ["und"]
