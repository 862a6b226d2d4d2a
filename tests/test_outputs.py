"""What the jobs write beside their result, read back after two runs with the same folder."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hourweave.oracle import normalise
from hourweave.plans import daily, ingest, parking
from hourweave.sources.sinks import save
from hourweave.streaming.upsert import upsert_by_date


def _rows(df):
    return normalise([tuple(r) for r in df.collect()], df.columns)


def test_unreadable_rows_are_quarantined(spark, tmp_path):
    # Made-up gate rows: one time can't be read, one row is repeated.
    rows = [("a", "2024-01-02 07", 5, 1, 0), ("a", "2024-01-02 07", 5, 1, 0), ("a", "no time", 5, 3, 0)]
    gates = spark.createDataFrame(rows, "lot string, slot_text string, capacity long, cars_in long, cars_out long")
    gates.write.parquet(f"{tmp_path}/parking_hourly.parquet")
    out = ingest.parking_hourly_ingest(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r.lot, r.date, r.hour, r.cars_in, r.gate_rows) for r in out] == [("a", dt.date(2024, 1, 2), 7, 1, 1)]
    assert [r.slot_text for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["no time"]
    gates.where("slot_text = 'no time'").write.parquet(f"{tmp_path}/unreadable/parking_hourly.parquet")
    assert ingest.parking_hourly_ingest(spark, f"{tmp_path}/unreadable", f"{tmp_path}/none").collect() == []


def test_layout_keeps_empty_texts_codes_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), (None, 2), ("0042", 3)], "site string, n int")
    assert _rows(save(rows, f"{tmp_path}/a", site=F.col("site"))) == _rows(rows)
    assert save(rows.where("n > 3"), f"{tmp_path}/a", site=F.col("site")).collect() == []


def test_late_row_rewrites_only_its_day(spark, tmp_path):
    def merge(*rows):
        new = spark.createDataFrame([(dt.date(2024, 1, day), n) for day, n in rows], "date date, n int")
        total = upsert_by_date(spark, new, f"{tmp_path}/store", f"{tmp_path}/table", lambda df: df.groupBy("date").agg(F.sum("n").alias("n")), "day")
        return {r.date.day: r.n for r in total.collect()}

    def files(day):
        return sorted(os.listdir(f"{tmp_path}/table/part_from=2024-01-0{day}"))

    assert merge((1, 10), (2, 20)) == {1: 10, 2: 20}
    first, second = files(1), files(2)
    assert merge((2, 5), (2, 20)) == {1: 10, 2: 25}
    assert files(1) == first and files(2) != second
