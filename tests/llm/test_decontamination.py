import random
import re

from hourweave.llm.decontamination import leaked_items


def plain(documents, items, width=5, threshold=0.8):
    def split(text):
        return [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]

    def shingles(words, n):
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    found = {}
    for item, text in items:
        words = split(text)
        if words:
            n = min(width, len(words))
            own = shingles(words, n)
            for doc, body in documents:
                share = len(own & shingles(split(body), n)) / len(own)
                if share >= threshold:
                    found[doc, item] = round(share, 9)
    return found


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, prose(n)) for i, n in enumerate([1, 3, 5, 6, 9, 14, 15, 16, 31, 32, 33, 60, 200] * 2)]
    documents = []
    for item, words in items:
        for changes in (0, 1, 2, len(words) // 20, len(words) // 10):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "other"
            documents.append(" ".join(prose(rng.randrange(300)) + ["X,"] + copy + prose(rng.randrange(300))).upper())
    documents += [None, "", "...", " ".join(prose(50000) + items[8][1])]
    rows = list(enumerate(documents)) + [(0, documents[0])]
    texts = [(i, " ".join(w)) for i, w in items] + [(100, None), (101, " - ")]
    found = leaked_items(
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*t, 1) for t in texts], "item_id long, text string, doc_id int"),
    ).collect()
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in found} == plain(rows, texts)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = documents.withColumnRenamed("doc_id", "item_id")
    assert leaked_items(documents.limit(0), items).count() == 0
    assert leaked_items(documents, items.limit(0)).count() == 0
    assert leaked_items(documents, items).count() == 1
