"""Jobs on small tables the tests build, and laws on the regular and odd tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hourweave.plans import calendar, daily, ingest, subway
from hourweave.plans.common import SUBWAY_SLOTS, subway_rows


def _write(spark, rows, schema, name):
    folder = tempfile.mkdtemp(prefix="hourweave-table-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


FEST_SCHEMA = "festival_id long, year long, district_name string, festival_name string, period_text string"


def test_festival_periods(spark):
    # Made-up festival rows covering each period form.
    rows = [(1, 2024, "가동", "a", "1. 5. ~ 1. 7.(tbc) / 1.7, 1.20."), (2, 2024, "가동", "b", "3월 중"),
            (3, 2024, "가동", "c", "1.9~1.2"), (4, 2023, "나동", "d", "10.17.")]
    folder = _write(spark, rows, FEST_SCHEMA, "festivals")
    got = sorted((r.festival_id, r.festival_date) for r in calendar.festival_dates(spark, folder).collect())
    assert got == [(1, dt.date(2024, 1, d)) for d in (5, 6, 7, 20)] + [(4, dt.date(2023, 10, 17))]
    audit = {r.festival_id: r.reason for r in calendar.festival_period_audit(spark, folder).collect()}
    assert audit == {2: "unreadable", 3: "reversed"}


def test_impossible_festival_date_fails_naming_it(spark):
    folder = _write(spark, [(9, 2023, "가동", "impossible fest", "2.30")], FEST_SCHEMA, "festivals")
    with pytest.raises(Exception, match="impossible fest"):
        calendar.festival_dates(spark, folder).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subway_ingest_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = subway_rows(spark, data_dir).where(F.col("direction").isin("승차", "하차"))
    flows = ingest.subway_flows_ingest(spark, data_dir)
    assert flows.count() == 20 * rows.count()
    cells = rows.select(F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c, _ in SUBWAY_SLOTS))).first()[0]
    assert flows.agg(F.sum("value")).first()[0] == cells


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traffic_ingest_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = ingest.traffic_flows_ingest(spark, data_dir)
    assert flows.where(F.col("site").rlike(r"(?U)^\s|\s$")).count() == 0
    assert flows.groupBy("date", "site", "direction", "hour").count().where("count > 1").count() == 0


def test_weather_gap_pairs_follow_the_order(spark, sf001):
    gaps = daily.weather_effect_gaps(spark, sf001).collect()
    order = daily.GROUP_ORDER
    assert all(order.index(r.group_a) < order.index(r.group_b) for r in gaps)
    for r in gaps:
        assert r.diff == pytest.approx(r.median_b - r.median_a)
        assert (r.pct is None) == (r.median_a == 0)


def test_station_presence_check(spark, sf001):
    presence = subway.requested_stations_present(spark, sf001)
    subway.check_stations_present(presence)
    missing = presence.withColumn("present", F.lit(False))
    with pytest.raises(ValueError, match="1000"):
        subway.check_stations_present(missing)
