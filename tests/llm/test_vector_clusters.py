import hashlib
import math
import random

import pytest

from hourweave.llm.vector_clusters import cluster_vectors, embedding_clusters


def plainly(rows, clusters, rounds, length, scale=64, seed=1):
    """The same clusters by loops over all rows."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(usable, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in usable:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return [(i, near(v)[1], near(v)[0]) for i, v in usable], centroids


@pytest.mark.parametrize("clusters", [1, 4, 500])
def test_clusters_equal_plain_loops(spark, clusters):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-2, 2) for _ in range(5)]) for i in range(150)]
    rows += rows[:30] + [(None, [0.5] * 5), (900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5),
                         (904, [math.inf] * 5), (905, []), (906, [0.0] * 5), (907, [-0.001] * 5)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, cluster int, vector int").repartition(3)
    near, centroids = cluster_vectors(vectors, clusters, 3, 5)
    as_floats = [(r.vec_id, r.embedding) for r in vectors.collect()]
    expected, known = plainly(as_floats, clusters, 3, 5)
    key = repr
    assert centroids == known
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in near.collect()), key=key) == sorted(expected, key=key)


def test_no_usable_vectors(spark):
    near, centroids = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert (near.count(), centroids) == (0, [])


def test_embeddings(spark, odd):
    table = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    expected, centroids = plainly(table, 16, 3, 64)
    total = sum(d for *_, d in expected)
    rows = embedding_clusters(spark, odd).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted(expected)
    for r in rows:
        assert r.inertia == total and r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
