"""Checks that are read off a job's own write."""

import datetime as dt

import pytest
from hourweave.plans import daily

DAYS = [(1, dt.date(2024, 1, d)) for d in (1, 2, 3)]


def test_usage_days_without_weather_are_logged(spark, odd, tmp_path, caplog):
    daily.parking_by_weather(spark, odd, str(tmp_path))
    usage = spark.read.parquet(f"{tmp_path}/usage")
    without, first = daily.days_without_weather(usage)
    assert without == usage.where("weather_category is null").count() and first == sorted(first)
    assert [r.args[0] for r in caplog.records if "no weather" in r.message] == [without] * bool(without)
