"""Operators on small hand-worked inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from hourweave.operators.occupancy import free_bounded, free_cumulative
from hourweave.operators.scaling import minmax_over, shares_over
from hourweave.operators.stats import pearson, pearson_over
from hourweave.plans.signals import score_against


def test_minmax_constant_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 4.0), ("a", 3, None), ("a", 4, 6.0),
                                ("b", 1, 5.0), ("b", 2, 5.0), ("b", 3, None)], "k string, i int, x double")
    got = {(r.k, r.i): r.s for r in minmax_over(df, ["k"], "x", "s").collect()}
    assert [got[("a", i)] for i in (1, 2, 3, 4)] == [0.0, 0.5, None, 1.0]
    assert [got[("b", i)] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_share_weights(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 3.0), ("b", 1, 7.0), ("b", 2, 7.0)], "k string, h int, x double")
    got = {(r.k, r.h): r.share for r in shares_over(df, ["k"], "x", "share").collect()}
    assert got[("a", 1)] == 0.0 and math.isclose(got[("a", 2)], 1 / 3) and math.isclose(got[("a", 3)], 2 / 3)
    assert got[("b", 1)] == 0.5 and got[("b", 2)] == 0.5


def _cells(spark, deltas, capacity=10):
    rows = [("L", "2024-01-02", 7 + i, capacity, max(0, -d), max(0, d)) for i, d in enumerate(deltas)]
    return spark.createDataFrame(rows, "lot string, date string, hour int, capacity long, cars_in long, cars_out long").withColumn(
        "date", F.to_date("date"))


def test_free_spaces_cumulative(spark):
    got = [r.free for r in free_cumulative(_cells(spark, [-2, 5, -3, -20, 4])).orderBy("hour").collect()]
    assert got == [8, 10, 10, 0, 0]


def test_free_share_bounded(spark):
    got = [r.free_share for r in free_bounded(_cells(spark, [-2, 5, -3, -20, 4])).orderBy("hour").collect()]
    assert got == [1.0, 1.0, 0.7, 0.0, 0.4]


def test_free_share_without_seven_starts_full_and_applies_first_row(spark):
    cells = _cells(spark, [-2, 5, -3]).withColumn("hour", F.col("hour") + 1)
    got = [r.free for r in free_bounded(cells).orderBy("hour").collect()]
    assert got == [8, 10, 7]


def test_free_share_zero_capacity(spark):
    got = [r.free_share for r in free_bounded(_cells(spark, [1, 2], capacity=0)).collect()]
    assert got == [0.0, 0.0]


def test_pearson_over_equals_grouped_pearson(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 4.5), ("a", 3.0, None), ("a", 4.0, 7.0), ("a", None, 1.0),
            ("b", 1.0, 3.0), ("b", 2.0, 3.0), ("b", 3.0, 3.0),
            ("c", 1.0, 2.0),
            ("d", 5.0, 1.0), ("d", 3.0, 2.0), ("d", 1.0, 4.0), ("d", 1.0, 4.0)]
    df = spark.createDataFrame(rows, "k string, y double, x double")
    grouped = {r.k: r.r for r in df.groupBy("k").agg(pearson(F.col("y"), F.col("x")).alias("r")).collect()}
    windowed = df.select("k", pearson_over(F.col("y"), F.col("x"), Window.partitionBy("k")).alias("r")).collect()
    assert len(windowed) == len(rows)
    for r in windowed:
        if grouped[r.k] is None:
            assert r.r is None
        else:
            assert math.isclose(r.r, grouped[r.k], rel_tol=1e-12)
    assert grouped["b"] is None and grouped["c"] is None
    assert grouped["a"] is not None and grouped["d"] < 0


def test_pearson_null_on_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert df.agg(pearson(F.col("y"), F.col("x"))).first()[0] is None


def test_scores_against_target(spark):
    target = spark.createDataFrame([("d", 7, 0.0), ("d", 8, 0.5), ("d", 9, 1.0)], "k string, hour int, t double")
    cand = spark.createDataFrame([("d", "s", 7, None), ("d", "s", 8, 0.0), ("d", "s", 9, 0.5)], "k string, series string, hour int, c double")
    r = score_against(target, cand, ["k"], (7, 9)).first()
    assert math.isclose(r.corr, 1.0) and math.isclose(r.rmse, 0.5) and math.isclose(r.mae, 0.5) and math.isclose(r.r2, 0.0, abs_tol=1e-12)
