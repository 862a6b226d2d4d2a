"""Jobs on cities, areas and car-park usage against plain Python, on the regular and the odd tables."""

import datetime as dt
from collections import defaultdict

import pytest
from hourweave.operators.keywords import names_with_keyword, resolve_labels
from hourweave.operators.occupancy import bounded_days, full_periods
from hourweave.plans import bikes, cities, profiles
from plainly import day_type, holidays, parking_cells, registered, same_rows, table


def test_names_hold_keywords_anywhere(spark):
    names = spark.createDataFrame([("가 라역",), ("다가라",), ("라가",), (None,), ("",), ("가라",), ("가라가라",)], "name string")
    keywords = spark.createDataFrame([("가라",), ("라",), ("",), (None,), (" ",), ("아주긴이름",)], "keyword string")
    found = {(r.name, r.keyword) for r in names_with_keyword(names, keywords).collect()}
    assert found == {(n, k) for n in ("가 라역", "다가라", "라가", "가라", "가라가라") for k in ("가라", "라") if k in n.replace(" ", "")}
    assert names_with_keyword(names, keywords.limit(0)).count() == 0


def test_labels_are_found_or_named(spark):
    labels = spark.createDataFrame([(x,) for x in (" 진입 ", "유입2", "유입1", "진출", None)], "label string")
    assert resolve_labels(labels, "roads", cities.TRAFFIC_WORDS) == {"inflow": "유입1", "outflow": "진출"}
    with pytest.raises(ValueError, match="roads has no label for outflow; its labels are .*진입"):
        resolve_labels(labels.where("label <> '진출'"), "roads", cities.TRAFFIC_WORDS)


def test_full_periods_end_at_gaps(spark):
    day = dt.date(2024, 1, 2)
    hours = [(7, 5), (8, 0), (9, 0), (10, 3), (11, 0), (13, 0), (14, 0)]
    rows = [("a", day, h, 10, 5, free) for h, free in hours] + [("b", day, 7, 1, 0, 0), ("c", day, 7, 1, None, None)]
    days = spark.createDataFrame(rows, "lot string, date date, hour int, cars_in long, capacity long, free long")
    periods = sorted((r.lot, r.start_hour, r.end_hour, r.hours, r.cars_in) for r in full_periods(days).collect())
    assert periods == [("a", 8, 9, 2, 20), ("a", 11, 11, 1, 10), ("a", 13, 14, 2, 20)]


def test_free_spaces_of_a_day_without_capacity_are_unknown(spark):
    cells = spark.createDataFrame([("a", dt.date(2024, 1, 2), h, None, 1, 3) for h in (7, 8, 9)], "lot string, date date, hour int, capacity long, cars_in long, cars_out long")
    assert [r.free for r in bounded_days(cells).collect()] == [None] * 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bike_matrix(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    place = {}
    for r in bikes.docks_in_district(spark, data_dir).collect():
        place[r.dock_id] = min(r.district_code, place.get(r.dock_id, r.district_code))
    free_days, trips = holidays(data_dir), defaultdict(int)
    for r in table(data_dir, "bike_trips").drop_duplicates().itertuples():
        try:
            date = dt.datetime.strptime(str(r.trip_date), "%Y%m%d").date()
        except ValueError:
            continue
        if r.basis == "출발시간" and isinstance(r.end_dock_id, str):
            trips[place.get(r.start_dock_id), place.get(r.end_dock_id), day_type(date, free_days)] += r.trip_count
    total = defaultdict(int)
    for (origin, _, kind), n in trips.items():
        total[origin, kind] += n
    rows = [(o, d, kind, n, n / total[o, kind]) for (o, d, kind), n in trips.items() if n]
    columns = ["origin_district", "destination_district", "day_type", "trips", "share"]
    same_rows(bikes.district_bike_od_matrix(spark, data_dir), rows, columns, columns[:3])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trips_touching_districts(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    inside = defaultdict(set)
    for r in bikes.docks_in_district(spark, data_dir).collect():
        inside[r.district_code].add(r.dock_id)
    rows, trips = [], table(data_dir, "bike_trips").drop_duplicates()
    for district in map(int, table(data_dir, "districts").district_code):
        starts, ends = trips.start_dock_id.isin(inside[district]), trips.end_dock_id.isin(inside[district])
        rows.append((district, starts.sum(), ends.sum(), (starts | ends).sum(), trips.trip_count[starts | ends].sum()))
    columns = ["district_code", "start_rows", "end_rows", "either_rows", "either_trips"]
    same_rows(bikes.area_trip_filter(spark, data_dir, str(tmp_path)), rows, columns, columns[:1])


def test_trips_move_once_to_their_district(spark, sf001, monkeypatch):
    monkeypatch.setattr(bikes, "TASK_ROWS", 10_000)
    plan = bikes.area_trip_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if " Exchange " in line]
    assert len(moved) == 1 and "hashpartitioning(district_code" in moved[0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_of_hourly_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shares = {(r.district_code, r.hour): r.share for r in profiles.blended_share_weights(spark, data_dir).collect()}
    arrivals = defaultdict(lambda: [0] * 18)
    for (lot, date, hour), (cars_in, _) in parking_cells(spark, data_dir).items():
        if 6 <= hour <= 23:
            arrivals[lot, date][hour - 6] += cars_in
    free_days, errors = holidays(data_dir), defaultdict(list)
    for district, lot in registered(data_dir, "parking_hourly"):
        if not any(d == district for d, _ in shares):
            continue
        for (name, date), cars in arrivals.items():
            if name == lot and sum(cars):
                error = [sum(cars) * shares[district, h + 6] - n for h, n in enumerate(cars)]
                assert sum(error) == pytest.approx(0, abs=1e-6)
                errors[lot, district, day_type(date, free_days)].append((sum(cars), [abs(e) for e in error]))
    rows = []
    for key, days in errors.items():
        cars, by_hour = sum(n for n, _ in days), [sum(h) for h in zip(*(e for _, e in days))]
        rows.append((*key, len(days), cars, sum(by_hour) / len(days) / 18, sum(by_hour) / cars, 6 + by_hour.index(max(by_hour))))
    columns = ["lot", "district_code", "day_type", "days", "cars", "mae", "wape", "worst_hour"]
    assert rows
    same_rows(profiles.hourly_estimate_backtest(spark, data_dir), rows, columns, columns[:3])
