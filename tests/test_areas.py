"""District boundaries from files, and the rows that concern a district."""

import json
from collections import Counter

import pytest

from hourweave.operators.geo import assign_points
from hourweave.plans import areas, bikes, exports
from hourweave.sources.boundaries import scan_boundaries
from plainly import same_rows, table


def feature(code, name, ring):
    return {"type": "Feature", "properties": {"district_code": code, "district_name": name, "other": [1]},
            "geometry": {"type": "Polygon", "coordinates": [ring, [[0, 0]]]}}


def test_first_feature_of_each_name_counts(spark, tmp_path):
    ring = [[127.123456789012345, 37.5], [127.2, 37.5], [127.2, 37.6], [127.123456789012345, 37.5]]
    features = [feature(2, "나동", ring), feature(1, "가동", ring[:3]), feature(3, "나동", ring[1:]), feature(4, "나동 ", ring[1:])]
    (tmp_path / "districts.geojson").write_text(json.dumps({"type": "FeatureCollection", "name": "x", "features": features}, indent=1), encoding="utf-8")
    found = {r.district_name: (r.district_code, r.ring, r.points) for r in scan_boundaries(spark, str(tmp_path / "districts.geojson"), ["가동"]).collect()}
    assert found == {"나동": (2, ring, 4), "가동": (1, ring[:3], 3), "나동 ": (4, ring[1:], 3)}
    with pytest.raises(ValueError, match="다동"):
        scan_boundaries(spark, str(tmp_path / "districts.geojson"), ["가동", "다동"])


def test_docks_lie_in_the_same_districts_by_file(spark, sf001, tmp_path):
    rows = table(sf001, "districts")
    features = [feature(int(r.district_code), r.district_name, [list(map(float, p)) for p in r.ring]) for r in rows.itertuples()]
    (tmp_path / "districts.geojson").write_text(json.dumps({"features": features}, ensure_ascii=False), encoding="utf-8")
    docks = spark.read.parquet(f"{sf001}/bike_docks.parquet").select("dock_id", "lon", "lat")
    by_file = assign_points(docks, scan_boundaries(spark, str(tmp_path / "districts.geojson")), "dock_id", "district_code")
    assert sorted(by_file.collect()) == sorted(bikes.docks_in_district(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_area_rows_by_rule(spark, request, tmp_path, folder):
    from hourweave.functions.text import station_key

    data_dir = request.getfixturevalue(folder)
    stations = spark.read.parquet(f"{data_dir}/subway_counts.parquet").select("station").union(
        spark.read.parquet(f"{data_dir}/site_registry.parquet").select("site_name")).distinct()
    keys = {r.station: r.k for r in stations.select("station", station_key(stations["station"]).alias("k")).collect()}
    docks = bikes.docks_in_district(spark, data_dir).collect()
    names = dict(zip(table(data_dir, "bike_docks").dock_id, table(data_dir, "bike_docks").dock_name))
    registry = table(data_dir, "site_registry")
    rows = []
    for district in map(int, table(data_dir, "districts").district_code):
        inside = {r.dock_id for r in docks if r.district_code == district}
        inside_names = {names[i] for i in inside}
        sites = {source: set(g.site_name) for source, g in registry[registry.district_code == district].groupby("source")}
        found = {
            "bike_docks": lambda r: (r.dock_id in inside, False, False),
            "bike_trips": lambda r: (False, r.start_dock_id in inside or r.end_dock_id in inside, r.start_dock_name in inside_names or r.end_dock_name in inside_names),
            "subway_counts": lambda r: (False, False, keys[r.station] in {keys[s] for s in sites["subway"]}),
            "road_traffic": lambda r: (False, False, r.site.strip() in {s.strip() for s in sites["traffic"]}),
            "bus_monthly": lambda r: (False, False, r.stop_name in sites["bus"]),
            "parking_hourly": lambda r: (False, False, r.lot in sites["parking_hourly"]),
            "parking_daily": lambda r: (False, r.district_code == district, r.lot in sites["parking_daily"]),
        }
        for name, rule in found.items():
            n = Counter()
            for flags in map(rule, table(data_dir, name).itertuples()):
                n.update([i for i, flag in enumerate(flags) if flag] + ["any"] * any(flags))
            rows.append((district, name, n[0], n[1], n[2], n["any"]))
    columns = ["district_code", "table_name", "by_place", "by_id", "by_name", "matched"]
    same_rows(areas.area_data_extract(spark, data_dir, str(tmp_path)), rows, columns, columns[:2])
    for district, name, *_, matched in rows:
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.where(kept.area == district).count() == matched


def test_trips_are_read_once_to_find_their_areas(spark, sf001):
    plan = areas.area_rows(spark, sf001)["bike_trips"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("bike_trips.parquet") == 1
    assert "Exchange hashpartitioning(start_dock" not in plan


def test_missing_months_are_named(spark, tmp_path):
    paths = [f"traffic/강남/2023/{m:02d}월.xlsx" for m in range(1, 13) if m not in (4, 11)] + ["traffic/강남/2023/notes.xlsx", "traffic/강남/03월.xlsx"]
    spark.createDataFrame([(p, b"") for p in paths], "file_path string, content binary").write.parquet(f"{tmp_path}/traffic_workbooks.parquet")
    assert exports.workbook_month_audit(spark, str(tmp_path)).where("files = 0").count() == 2
    with pytest.raises(ValueError, match="강남 2023: months 4, 11"):
        exports.traffic_workbook_totals(spark, str(tmp_path), strict=True)
