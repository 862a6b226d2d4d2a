"""Clusters of vectors around centroids, in exact integer arithmetic inside Spark's own expressions.

Components are scaled to integers, so every sum, distance and centroid is the
same in any order of rows and on any number of executors.  The centroids are
the only thing that reaches the driver: a fixed number of short arrays.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table

#: Clusters, rounds of moving the centroids, length of the vectors, and integer steps per unit.
CLUSTERS, ROUNDS, LENGTH, SCALE = 16, 3, 64, 64


def integer_vectors(vectors: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) of the usable rows, each component x as floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == length) & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid with the least squared distance, the first of several."""
    def to(centroid: list[int]) -> Column:
        place = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        return F.aggregate(F.zip_with(vector, place, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*(F.struct(to(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r.vector) for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    near = vectors.select("vector", nearest_centroid(F.col("vector"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, scale: int = SCALE, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """Clusters of ``vectors`` (vec_id, embedding), and the centroids in their order.

    The table has vec_id, cluster and distance (squared, in integer steps).
    The first centroids are the vectors whose ids have the smallest digests
    with the seed.  Rows take no part if the vector is null, of another length,
    or holds null or non-finite components.  Repeated rows count each and can
    start as two equal centroids, of which the first gets the vectors.  With
    fewer vectors than ``clusters`` there are as many centroids as vectors, and
    an empty table gives an empty result.  Components beyond a thousand million
    steps are refused by an overflow error.  Other columns are ignored.
    """
    vectors = integer_vectors(vectors, length, scale)
    centroids = _first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    near = vectors.select("vec_id", nearest_centroid(F.col("vector"), centroids).alias("near"))
    return near.select("vec_id", "near.cluster", "near.distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread of its cluster and of all, and a digest of the centroid."""
    near, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    near = stored(near, "clusters")
    spread = {r.cluster: r.total for r in near.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, spread.get(i, 0), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    return near.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(spread.values())).cast("long").alias("inertia"), "centroid_sha256"
    )
