import random

import pytest
import xxhash

from hourweave.llm.components import components
from hourweave.llm.simhash_dedup import BKTree, near_duplicate_groups


def plain_fingerprint(text, width=3):
    words = bytes((text or "").encode()).lower().split()
    parts = [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, radius):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_groups_match_all_pairs(spark, radius):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É accents Stay", "x " * 5000]
    for _ in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([4, 60, 300]))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(3)):
            copy = list(text)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = [(i * 3 + 1, t, "made up") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fp string"), 3, radius).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == plain_groups(sorted(prints), prints, radius)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 7), (7, 7), (7, 7), (9, 9)]


def test_tree_search_finds_every_value_in_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 2]


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(10, 40)] + [(3, 39), (4, 4)]
    found = dict(components(spark.createDataFrame(path + star, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 5, *range(10, 40)]}
