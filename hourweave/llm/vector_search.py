"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Each table projects the vectors on a few random Gaussian directions and cuts
every direction into cells; a bucket is one cell of each.  How far a projection
moves between a query and a neighbour is normally distributed, so the chance
that a neighbour lies in a bucket is known.  A query visits the buckets of each
table from the likeliest on, until they hold a wanted share of its neighbours.
Vectors in visited buckets are ranked by their exact inner product.

The number of tables and directions and the width of cells follow from the
size of the table and the measured distance of neighbours: the layout that
costs least on a sample is used, with finer buckets the more vectors there are.

The first search assumes one distance for all queries.  Those whose neighbours
turn out to lie farther away are searched again in an index laid out for their
own distance, and the few that still lack neighbours are compared with all vectors.

Of equal vectors only as many as one query can return are indexed, and equal
queries are searched once, so a vector that fills a third of a table costs
no more than others.

Inner products are turned into distances by scaling vectors to a common bound
and adding the component that puts them on the unit sphere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import erf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.llm.stored import stored
from hourweave.sources.tables import read_table

#: Share of a query's neighbours that the visited buckets of all tables hold, by estimate.
WANTED = 0.97
#: Queries from which the distance of neighbours is estimated, each against all vectors.
SAMPLE = 64
#: Vectors on which layouts are compared.
TRIED = 4_000
#: Visiting a bucket costs as much as comparing this many vectors.
VISIT = 200
#: Most directions of a layout.
DIRECTIONS = 16
#: Vectors of a bucket that are compared in one block; larger buckets are split.
BLOCK = 20_000
#: The same where queries are compared with all vectors.
ALL_BLOCK = 2_000
SEED = 7


class Layout(NamedTuple):
    """How an index cuts space: tables, directions of each, and the width of a cell."""

    tables: int
    directions: int
    width: float

    @property
    def share(self) -> float:
        """Share of the neighbours that each table has to find."""
        return 1 - (1 - WANTED) ** (1 / self.tables)


_normal = np.vectorize(lambda z: (1 + erf(z / sqrt(2))) / 2, otypes=[float])


def _places(sphere: np.ndarray, table: int, layout: Layout) -> np.ndarray:
    """Where vectors on the unit sphere lie along each direction, in cells."""
    rng = np.random.default_rng([SEED, sphere.shape[1], table])
    shift = rng.random(DIRECTIONS)[:layout.directions]
    return sphere @ rng.standard_normal((DIRECTIONS, sphere.shape[1]))[:layout.directions].T / layout.width + shift


_FACTORS = np.random.default_rng(SEED).integers(1, 1 << 62, DIRECTIONS) * 2 + 1


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the cells of all directions."""
    return (cells.astype(np.int64) * _FACTORS[:cells.shape[-1]]).sum(axis=-1)


def _on_sphere(vectors: np.ndarray, bound: float) -> np.ndarray:
    scaled = vectors / bound
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])


def _asking(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])


def _likeliest(chance: np.ndarray, share: float) -> np.ndarray:
    """Places of the largest chances, in falling order, that add up to ``share``."""
    order = np.argsort(-chance, kind="stable")
    return order[:np.searchsorted(np.cumsum(chance[order]), share) + 1]


def likely_buckets(place: np.ndarray, distance: float, layout: Layout) -> np.ndarray:
    """Buckets around a query's place, likeliest first, until neighbours at ``distance`` lie in them with the layout's share.

    Directions are added one by one; after each, the least likely cells go that
    together hold a small part of what the share leaves over.
    """
    spread = distance / layout.width
    reach = int(np.ceil(4 * spread)) + 1
    cells = np.floor(place)[:, None] + np.arange(-reach, reach + 1)
    edges = _normal((np.column_stack([cells, cells[:, -1] + 1]) - place[:, None]) / spread)
    spare = (1 - layout.share) / (2 * len(place))
    buckets, joint = np.zeros(1, np.int64), np.ones(1)
    for at, chance in enumerate(np.diff(edges)):
        joint = np.multiply.outer(joint, chance).ravel()
        buckets = np.add.outer(buckets, cells[at].astype(np.int64) * _FACTORS[at]).ravel()
        kept = _likeliest(joint, joint.sum() - spare)
        buckets, joint = buckets[kept], joint[kept]
    few = buckets[_likeliest(joint, layout.share)]
    return few[np.sort(np.unique(few, return_index=True)[1])]


def cheapest_layout(vectors: np.ndarray, queries: np.ndarray, distances: np.ndarray, total: int, bound: float) -> Layout:
    """The layout that compares and visits least for ``queries``, if ``total`` vectors lie like the sample ``vectors``."""
    sphere, asking = _on_sphere(vectors, bound), _asking(queries)
    best, least = Layout(1, 1, 4.0), np.inf
    for tables, wide in product((1, 2, 3), (1.0, 2.0, 4.0, 8.0)):
        for directions in range(1, DIRECTIONS + 1):
            layout = Layout(tables, directions, wide * float(np.median(distances)))
            held = _bucket(np.floor(_places(sphere, 0, layout)))
            visited = [likely_buckets(place, d, layout) for place, d in zip(_places(asking, 0, layout), distances)]
            visits = tables * VISIT * float(np.mean([len(v) for v in visited]))
            cost = visits + tables * total * float(np.mean([np.isin(held, v).mean() for v in visited]))
            if cost < least:
                best, least = layout, cost
            if visits > least:
                break
    return best


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _by_size(batch: pa.RecordBatch, key: str = "vec_id", kind: type = np.int64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids, or another column, and vectors of a batch, vectors of one length at a time."""
    ids = np.array(batch.column(key).to_pylist(), kind)
    vectors = batch.column("vector").to_pylist()
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], np.array([vectors[r] for r in rows], np.float64)


def _sampled(rows: DataFrame, n: int, *more: str) -> list:
    return rows.select("vec_id", "vector", *more).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()


def _neighbour_distance(vectors: DataFrame, queries: DataFrame, bound: float, k: int) -> float:
    """Distance on the sphere within which nine of ten sampled queries have their k nearest."""
    sample = [np.array(r.vector, np.float64) for r in _sampled(queries, SAMPLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in _by_size(batch):
                for number, query in enumerate(sample):
                    if len(query) == rows.shape[1]:
                        scores = rows @ query / np.linalg.norm(query) / bound
                        best[number] = np.sort(np.append(best.get(number, []), scores))[-k:]
        pairs = [(number, score) for number, scores in best.items() for score in scores]
        columns = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.float64()))], ["query", "score"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    top = vectors.mapInArrow(run, "query int, score double").withColumn("place", place).where(F.col("place") <= k)
    farthest = [r.score for r in top.groupBy("query").agg(F.min("score").alias("score")).collect()]
    return max(0.01, sqrt(max(0.0, 2 - 2 * float(np.quantile(farthest, 0.1))))) if farthest else 1.0


def _layout(vectors: DataFrame, queries: DataFrame, bound: float) -> Layout:
    """The cheapest layout for queries (vec_id, vector, distance), judged by those of the commonest length in a sample."""
    held, asking = _sampled(vectors, TRIED), _sampled(queries, SAMPLE, "distance")
    sizes = [len(r.vector) for r in asking]
    size = max(sorted(set(sizes)), key=sizes.count, default=0)
    held, asking = ([r for r in rows if len(r.vector) == size] for rows in (held, asking))
    if not held or not asking:
        return Layout(1, 1, 4.0)
    rows, wanted = (np.array([r.vector for r in some], np.float64) for some in (held, asking))
    return cheapest_layout(rows, wanted, np.array([r.distance for r in asking]), vectors.count(), bound)


def _index(vectors: DataFrame, bound: float, layout: Layout) -> DataFrame:
    """(size, probe, bucket, vec_id, vector): every vector in its bucket of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in _by_size(batch):
                sphere = _on_sphere(rows, bound)
                for table in range(layout.tables):
                    yield _keyed(rows, ids, table, _bucket(np.floor(_places(sphere, table, layout))))

    return vectors.mapInArrow(run, "size int, probe int, bucket long, vec_id long, vector array<double>")


def _keyed(rows: np.ndarray, ids: np.ndarray, table: int, buckets: np.ndarray) -> pa.RecordBatch:
    n, size = rows.shape
    vector = pa.ListArray.from_arrays(pa.array(np.arange(0, n * size + 1, size), pa.int32()), pa.array(rows.ravel()))
    columns = [pa.array(np.full(n, size, np.int32)), pa.array(np.full(n, table, np.int32)), pa.array(buckets), pa.array(ids), vector]
    return pa.RecordBatch.from_arrays(columns, ["size", "probe", "bucket", "vec_id", "vector"])


def _probes(queries: DataFrame, layout: Layout) -> DataFrame:
    """The same columns for queries (vec_id, vector, distance): one row for each bucket that a query visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (ids, rows), (distances, _) in zip(_by_size(batch), _by_size(batch, "distance", np.float64)):
                for table in range(layout.tables):
                    for at, place in enumerate(_places(_asking(rows), table, layout)):
                        buckets = likely_buckets(place, distances[at], layout)
                        yield _keyed(np.repeat(rows[at:at + 1], len(buckets), axis=0), np.repeat(ids[at], len(buckets)), table, buckets)

    return queries.mapInArrow(run, "size int, probe int, bucket long, vec_id long, vector array<double>")


def _nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The k best of one block for each query: (query, vector, score); equal scores go to the smaller id."""
    for own, query, scores in zip(query_ids, queries, queries @ rows.T):
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        some = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)))
        exact = (rows[some] * query).sum(axis=1)
        for at in np.lexsort((ids[some], -exact))[:k]:
            yield int(own), int(ids[some[at]]), float(exact[at])


def _compared(index: DataFrame, asking: DataFrame, k: int, most: int) -> DataFrame:
    """(query_id, vec_id, score): the k best of each block of at most about ``most`` vectors, for the queries that visit its bucket."""
    key = ["size", "probe", "bucket"]
    blocks = index.groupBy(*key).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    held = index.join(blocks, key).select(*key, F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = asking.join(blocks, key).select(
        *key, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "vec_id", "vector"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows = None, [], []
        for batch in batches:
            keys = np.column_stack([np.array(batch.column(i).to_pylist(), np.int64) for i in range(5)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            all_ids, found = np.array(batch.column("vec_id").to_pylist(), np.int64), []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                some = _matrix(batch.column("vector").slice(a, b - a))
                if tuple(keys[a, :4]) != block:
                    block, ids, rows = tuple(keys[a, :4]), [], []
                if keys[a, 4] == 0:
                    ids.append(all_ids[a:b])
                    rows.append(some)
                elif ids:
                    ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                    for at in range(0, b - a, 256):
                        found += _nearest(ids[0], rows[0], all_ids[a + at:min(b, a + at + 256)], some[at:at + 256], k)
            columns = zip(*found) if found else ((), (), ())
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    order = [*key, "block", "asks"]
    return held.union(asked).repartition(*order[:-1]).sortWithinPartitions(*order).mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest of ``vectors`` for each of ``queries``: (query_id, rank, vec_id, score).

    Both tables need vec_id and embedding; other columns are ignored.  ``score``
    is the inner product in double precision; equal scores go to the smaller
    vec_id, and a vector is never its own neighbour.  Vectors that are null,
    empty or zero, or hold null or non-finite components, take no part, nor do
    rows without vec_id; vectors of different lengths never match.  Of a
    repeated vec_id the row with the smallest vector counts.  With fewer than k candidates all found are
    returned; empty tables give an empty result.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        found = rows.where("vec_id is not null and embedding is not null").where(fine).select(F.col("vec_id").cast("long"), vector.alias("vector"))
        return found.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    most = k + 1  # one of them may be the query itself
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id"))
    vectors = stored(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= most).drop("copy"), "vectors")
    members = stored(usable(queries), "queries")
    queries = stored(members.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"), "distinct-queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    bound = (vectors.agg(F.max(length)).first()[0] or 1.0) * (1 + 1e-9)

    def ranked(scored: DataFrame, copies: int) -> DataFrame:
        """The best of each query, from rows in which a pair occurs up to ``copies`` times."""
        best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        few = scored.withColumn("rank", best).where(F.col("rank") <= most * copies)
        once = few.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", best).where(F.col("rank") <= most).drop("rank")

    def searched(asking: DataFrame, name: str) -> DataFrame:
        layout = _layout(vectors, asking, bound)
        index = stored(_index(vectors, bound, layout), f"{name}-buckets")
        return stored(ranked(_compared(index, _probes(asking.repartition("vec_id"), layout), most, BLOCK), layout.tables), name)

    def lacking(asked: DataFrame, found: DataFrame) -> DataFrame:
        """Queries with the distance of their farthest neighbour found, null if they have too few."""
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"), F.min("score").alias("least"))
        own = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("least") / length / bound))
        return asked.join(reached, "vec_id", "left").select("vec_id", "vector", F.when(F.col("found") >= most, own).alias("distance"))

    distance = _neighbour_distance(vectors, queries, bound, most)
    found = searched(queries.withColumn("distance", F.lit(distance)), "neighbours")
    far = stored(lacking(queries, found).where(F.col("distance").isNull() | (F.col("distance") > distance)), "far-queries")
    if not far.isEmpty():
        lone = far.where("distance is null")
        farther = distance if lone.isEmpty() else max(distance, _neighbour_distance(vectors, lone, bound, most))
        again = searched(far.fillna(farther, ["distance"]), "far-neighbours")
        left = lacking(lone.select("vec_id", "vector"), again).where("distance is null")
        whole = [F.size("vector").alias("size"), F.lit(0).alias("probe"), F.lit(0).cast("long").alias("bucket"), "vec_id", "vector"]
        rest = _compared(vectors.select(*whole), left.select(*whole), most, ALL_BLOCK)
        found = stored(ranked(found.union(again).union(rest), 3), "all-neighbours")

    others = members.join(queries.withColumnRenamed("vec_id", "query_id"), "vector").select(F.col("vec_id").alias("own"), "query_id").join(
        found, "query_id").where("own != vec_id")
    rank = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("own").alias("query_id"), "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)
