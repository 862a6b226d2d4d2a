import random
from collections import Counter

import pytest

from hourweave.llm.substring_dedup import documents_without_repeats, remove_repeats
from hourweave.sources.tables import read_table


def plain(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        covered = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                covered.update(range(i, i + window))
        out.append((len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()))
    return out


@pytest.mark.parametrize("window", [1, 2, 5, 35])
def test_matches_plain_counting(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(20 if window < 35 else 200)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passages = [prose(n) for n in (window - 1, window, window + 1, 3 * window, 200)]
    texts = [None, "", " \n", "same " * 100, "a b " * 60, " ".join(prose(40000)), "É x y\t" * window]
    for _ in range(80):
        parts = [w for _ in range(rng.randrange(4)) for w in prose(rng.randrange(60)) + rng.choice(passages)[rng.randrange(3):]]
        texts.append(" ".join(parts))
    texts += texts[10:14] + [texts[20] + " tail", "head " + texts[20]]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, count int").repartition(5), window).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain(texts, window)


def test_repeated_ids_and_empty_table(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, words), (1, words), (None, "other"), (1, "x")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeats(rows).collect()) == [(1, 0), (1, 0), (40, 40), (40, 40)]
    assert remove_repeats(rows.limit(0)).count() == 0


def test_whole_table(spark, odd):
    texts = dict(read_table(spark, odd, "documents", ["doc_id", "text"]).collect())
    expected = {i: p[:2] for i, p in zip(texts, plain(texts.values(), 35))}
    assert {r.doc_id: (r.n_words, r.n_removed) for r in documents_without_repeats(spark, odd).collect()} == expected
