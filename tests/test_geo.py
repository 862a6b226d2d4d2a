"""Point-in-ring assignment against a brute-force even-odd test in plain Python."""

import os
import tempfile

from hourweave.plans.bikes import docks_in_district


def even_odd(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return False
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_docks_match_brute_force(spark, sf001, odd):
    for data_dir in (sf001, odd):
        docks = spark.read.parquet(os.path.join(data_dir, "bike_docks.parquet")).collect()
        rings = spark.read.parquet(os.path.join(data_dir, "districts.parquet")).collect()
        want = {(d.dock_id, r.district_code) for d in docks for r in rings
                if d.lat is not None and d.lon is not None and even_odd(r.ring, d.lon, d.lat)}
        got = {(r.dock_id, r.district_code) for r in docks_in_district(spark, data_dir).collect()}
        assert got == want


def test_edge_and_vertex_points_are_outside(spark):
    folder = tempfile.mkdtemp(prefix="hourweave-geo-")
    square = [[0.0, 0.0], [0.02, 0.0], [0.02, 0.02], [0.0, 0.02], [0.0, 0.0]]
    spark.createDataFrame([(1, "sq", square)], "district_code long, district_name string, ring array<array<double>>") \
        .write.parquet(os.path.join(folder, "districts.parquet"))
    # Made-up docks: one inside, one on an edge, one on a vertex, one outside, one without coordinates.
    spark.createDataFrame([("in", "a", 0.01, 0.01), ("edge", "b", 0.0, 0.01), ("vertex", "c", 0.02, 0.02),
                           ("out", "d", 0.03, 0.01), ("null", "e", None, None)],
                          "dock_id string, dock_name string, lat double, lon double") \
        .write.parquet(os.path.join(folder, "bike_docks.parquet"))
    got = {r.dock_id for r in docks_in_district(spark, folder).collect()}
    assert got == {"in"}
