"""Weather, trip and rider tables against plain Python, on the regular and the odd tables."""

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from hourweave.functions.text import station_key
from hourweave.plans import bikes, common as C, daily, ingest, subway
from hourweave.streaming import jobs
from plainly import day_type, holidays, same_rows, table

MEASURES = {"weather_code": "weather_code", "temperature_c": "temperature_2m", "wind_speed": "wind_speed_10m", "precipitation": "precipitation",
            "rain": "rain", "snowfall": "snowfall"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def observations(data_dir, kind, names):
    """{(location, time text): (values, response id)} of the latest response that has the time."""
    found = {}
    responses = table(data_dir, "weather_responses")
    for r in responses[responses.granularity == kind].sort_values(["fetched_at", "response_id"]).itertuples():
        body = json.loads(r.body)[kind]
        for i, time in enumerate(body["time"]):
            values = [(body.get(name) or [])[i:i + 1] for name in names]
            found[r.location, time] = (tuple(v[0] if v else None for v in values), r.response_id)
    return found


def test_usage_by_weather(spark, data_dir):
    wet = {*range(51, 68), *range(71, 78), *range(80, 87), *range(95, 100)}
    days = observations(data_dir, "daily", ["weather_code", "precipitation_sum", "snowfall_sum"])
    names = dict(zip(table(data_dir, "districts").district_code, table(data_dir, "districts").district_name))
    usage = defaultdict(list)
    for r in C.district_daily_parking(spark, data_dir).collect():
        if found := days.get((names.get(r.district_code), r.date.isoformat())):
            code, rain, snow = found[0]
            kind = "precipitation" if (rain or 0) > 0 or (snow or 0) > 0 or code in wet else "clear" if code in (0, 1) else "cloudy"
            usage[r.district_code, r.date.year, kind].append(r.parking)
    rows = [(*key, len(cars), float(np.mean(cars)), max(cars)) for key, cars in usage.items()]
    columns = ["district_code", "year", "weather_category", "days", "average_usage", "peak_usage"]
    assert rows
    same_rows(daily.parking_by_weather(spark, data_dir), rows, columns, columns[:3])


def test_trips_of_areas_and_pairs(spark, data_dir):
    trips = table(data_dir, "bike_trips").drop_duplicates()
    docks, rows = bikes.docks_in_district(spark, data_dir).collect(), []
    for district in table(data_dir, "districts").district_code:
        inside = {r.dock_id for r in docks if r.district_code == district}
        start, end = trips.start_dock_id.isin(inside), trips.end_dock_id.isin(inside)
        rows.append((int(district), int(start.sum()), int(end.sum()), int((start | end).sum()), int(trips[start | end].trip_count.sum())))
    columns = ["district_code", "start_rows", "end_rows", "either_rows", "either_trips"]
    same_rows(bikes.area_trip_filter(spark, data_dir), rows, columns, columns[:1])
    used = trips[(trips.trip_count > 0) & trips.end_dock_id.notna()].groupby("trip_date").apply(lambda g: len(set(zip(g.start_dock_id, g.end_dock_id))), include_groups=False)
    found = {int(r.date.strftime("%Y%m%d")): r.approx_pairs for r in bikes.approx_distinct_od_pairs(spark, data_dir).collect()}
    assert found.keys() == {d for d in used.index if pd.notna(pd.to_datetime(str(d), format="%Y%m%d", errors="coerce"))}
    assert all(abs(n - used[d]) <= 0.05 * used[d] for d, n in found.items())


def test_riders_per_station(spark, data_dir):
    riders = table(data_dir, "subway_counts").drop_duplicates()
    names = spark.createDataFrame([(s,) for s in riders.station.unique()], "s string")
    keys = {r.s: r.k for r in names.select("s", station_key(names.s).alias("k")).collect()}
    riders["key"], riders["date"] = riders.station.map(keys), pd.to_datetime(riders.ride_date).dt.date
    slots = [c for c in riders if c.startswith("slot_")]
    totals = riders.assign(n=riders[slots].fillna(0).sum(axis=1).astype(int))
    rows = [(*key, int(n)) for key, n in totals.groupby(["key", "date", "direction"]).n.sum().items()]
    columns = ["station_key", "ride_date", "direction", "riders"]
    same_rows(jobs.streaming_subway_daily_totals(spark, data_dir), rows, columns, columns[:3])

    days = totals.groupby(["key", "date"]).n.sum()
    for r in subway.approx_station_percentiles(spark, data_dir).collect():
        own = np.sort(days[r.station_key].to_numpy())
        assert r.days == len(own)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks, off = np.flatnonzero(own == value) + 1, max(1, 0.01 * len(own))
            assert len(ranks) and min(abs(ranks - share * len(own))) <= off + 1

    free_days = holidays(data_dir)
    hourly = riders[["key", "date", *slots]].fillna(0).groupby(["key", "date"]).sum()
    hourly.columns = [5, *range(6, 24), 24] if slots[0] == "slot_before_06" else [{"slot_before_06": 5, "slot_after_24": 24}.get(c) or int(c[-2:]) for c in slots]
    hourly = hourly.assign(kind=[day_type(d, free_days) for _, d in hourly.index]).reset_index()
    profile = {(r.station_key, r.day_type, r.hour): r.value for r in subway.approx_profile_medians(spark, data_dir).collect()}
    assert len(profile) == 20 * hourly.groupby(["key", "kind"]).ngroups
    for (key, kind, hour), value in profile.items():
        own = hourly[(hourly.key == key) & (hourly.kind == kind)][hour]
        assert own.quantile(0.49, "lower") <= value <= own.quantile(0.51, "higher")


def test_union_holds_all_flows(spark, data_dir):
    parts = {"subway": ingest.subway_flows(spark, data_dir).toPandas().value, "traffic": ingest.traffic_flows(spark, data_dir).toPandas().value}
    bus = ingest.bus_flows(spark, data_dir).toPandas()
    parts["bus"] = pd.concat([bus.board, bus.alight])
    found = {r.source: (r.n, r.total) for r in ingest.flows_union(spark, data_dir).groupBy("source").agg({"*": "count", "value": "sum"}).toDF("source", "n", "total").collect()}
    assert found == {name: (len(values), pytest.approx(values.sum())) for name, values in parts.items()}
