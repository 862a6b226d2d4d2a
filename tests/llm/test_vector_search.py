import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourweave.llm.vector_search import (
    _asking, _bucket, _on_sphere, _places, cheapest_layout, likely_buckets, nearest_embeddings, nearest_vectors,
)
from hourweave.sources.tables import read_table


def plain(rows, k):
    rows = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in rows:
        scores = sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "embeddings", ["vec_id", "embedding"]).collect()
    known = plain(rows, 20)
    found = {}
    for r in nearest_embeddings(spark, f"{data_root}/{folder}").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {q for q in known if q % 20 == 0}
    hits = [len({r.vec_id for r in rs} & {i for i, _ in known[q]}) for q, rs in found.items()]
    assert sum(hits) / (20 * len(hits)) > 0.93
    vectors = dict(rows)
    for q, rs in found.items():
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert [(-r.score, r.vec_id) for r in rs] == sorted((-r.score, r.vec_id) for r in rs)
        assert all(math.isclose(r.score, np.dot(np.array(vectors[q], float), np.array(vectors[r.vec_id], float)), abs_tol=1e-12) for r in rs)


def test_ties_lengths_and_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(60)] + [(100 + i, (5 * rng.standard_normal(3)).tolist()) for i in range(50)]
    rows += [(200, None), (201, []), (202, [0.0] * 3), (203, [1.0, None, 2.0]), (204, [float("nan"), 1.0, 1.0]), (205, [float("inf")] * 3)]
    rows += [(206, [1.0, 1.0]), (207, [2.0, 1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    found = nearest_vectors(table, table, 5).collect()
    known = plain([r for r in rows if r[0] is not None], 5)
    hits = sum(any(r.vec_id == i for i, _ in known[r.query_id]) for r in found)
    assert hits / sum(map(len, known.values())) > 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 206] == [207]
    assert nearest_vectors(table.limit(0), table.where(F.lit(False))).count() == 0


def test_repeated_rows_take_no_places(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 4)) * 0.1 + 1)]
    table = spark.createDataFrame([*rows, *rows[:3] * 50], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table, 5).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert {q: len(set(ids)) for q, ids in found.items()} == dict.fromkeys(range(60), 5)
    known = plain(rows, 5)
    assert sum(len(set(ids) & {i for i, _ in known[q]}) for q, ids in found.items()) > 0.95 * 300


def test_lone_queries_among_tight_groups(spark):
    rng = np.random.default_rng(2)

    def directions(n):
        rows = rng.standard_normal((n, 16))
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    groups = np.repeat(directions(40), 50, axis=0) + 0.01 * rng.standard_normal((2000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([groups, directions(60)]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 2 = 0 or vec_id >= 2000"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    known = plain(rows, 20)
    assert all(len(ids) == 20 for ids in found.values())
    assert sum(len(found[q] & {i for i, _ in known[q]}) for q in range(2000, 2060)) > 0.93 * 20 * 60


def test_larger_tables_are_searched_more_narrowly():
    rng = np.random.default_rng(3)
    shares = []
    for groups in (40, 400, 2000):
        rows = np.repeat(rng.standard_normal((groups, 32)), 50, axis=0)
        rows += 0.05 * rng.standard_normal(rows.shape)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        queries = rows[rng.choice(len(rows), 50, replace=False)]
        scores = queries @ rows.T
        known = np.argsort(-scores, axis=1)[:, :20]
        distances = np.sqrt(2 - 2 * np.take_along_axis(scores, known[:, -1:], 1)[:, 0])
        layout = cheapest_layout(rows[rng.choice(len(rows), 2000, replace=False)], queries, distances, len(rows), 1 + 1e-9)
        visited, compared = np.zeros(scores.shape, bool), 0
        for table in range(layout.tables):
            held = _bucket(np.floor(_places(_on_sphere(rows, 1 + 1e-9), table, layout)))
            for at, place in enumerate(_places(_asking(queries), table, layout)):
                inside = np.isin(held, likely_buckets(place, distances[at], layout))
                visited[at] |= inside
                compared += inside.sum()
        assert np.take_along_axis(visited, known, 1).mean() > 0.93
        shares.append(compared / scores.size)
    assert shares[2] < shares[1] < shares[0] <= 1 and shares[2] < 0.2


def test_one_vector_fills_a_third_of_the_table(spark):
    rng = np.random.default_rng(4)
    rows = [(3 * i, [0.5, 0.5, -0.0, 0.5]) for i in range(400)] + [(3 * i + 1, v) for i, v in enumerate(rng.standard_normal((800, 4)).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    known = {q: [i for i, _ in best] for q, best in plain(rows, 5).items()}
    assert set(found) == set(known)
    assert sum(len(set(found[q]) & set(known[q])) for q in known) > 0.93 * 5 * len(known)
    same = [q for q in known if q % 3 == 0]
    assert sum(found[q] == known[q] for q in same) > 0.93 * len(same)
