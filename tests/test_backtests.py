"""Backtests, event panels and validation tables against plain pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hourweave.plans import daily, profiles, proxies
from hourweave.plans.signals import district_signals
from plainly import day_type, holidays, same_rows, table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_blend_fit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    free_days = holidays(data_dir)
    signals = district_signals(spark, data_dir, include=("subway_peak", "traffic_peak", "parking_peak")).toPandas()
    signals["kind"] = [day_type(d, free_days) for d in signals.date]
    signals["year"] = pd.to_datetime(signals.date).dt.year
    median = signals.groupby(["district_code", "kind", "year", "series", "hour"]).value.median()
    group = median.groupby(level=[0, 1, 2, 3])
    scaled = ((median - group.transform("min")) / (group.transform("max") - group.transform("min"))).fillna(0.0)
    curves = {key: g.droplevel([0, 1, 2, 3]) for key, g in scaled.groupby(level=[0, 1, 2, 3])}

    def hours(district, kind, year, lag):
        s, t, p = (curves.get((district, kind, year, f"{name}_peak"), pd.Series(dtype=float)) for name in ("subway", "traffic", "parking"))
        return np.array([(s[h - lag], t[h - lag], p[h]) for h in range(7, 24) if h - lag in s and h - lag in t and h in p]).reshape(-1, 3).T

    def error(found, share):
        s, t, p = found
        return float(np.sqrt(np.mean((share * s + (1 - share) * t - p) ** 2))) if len(p) else None

    rows = proxies.proxy_blend_fit(spark, data_dir).collect()
    assert {(r.district_code, r.day_type, r.lag) for r in rows} == {
        (d, kind, lag) for d, kind, year, _ in curves for lag in (0, 1) if hours(d, kind, 2023, lag).size}
    for r in rows:
        old, new = (hours(r.district_code, r.day_type, year, r.lag) for year in (2023, 2024))
        assert r.rmse_2023 == pytest.approx(error(old, r.subway_share), abs=1e-6)
        assert all(r.rmse_2023 <= error(old, share) + 1e-9 for share in np.linspace(0, 1, 201))
        assert 0 <= r.subway_share <= 1 and ((old[0] != old[1]).any() or r.subway_share == 0.5)
        assert (r.rmse_2024 is None) == (not new.size)
        if new.size:
            assert (r.rmse_2024, r.even_rmse_2024) == pytest.approx((error(new, r.subway_share), error(new, 0.5)), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_panels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = profiles.traffic_cells(spark, data_dir).toPandas()
    value = {k: float(v) for k, v in cells.groupby(["district_code", "date", "hour"]).value.mean().dropna().items()}
    calendar = table(data_dir, "calendar_days")
    events = {pd.Timestamp(d).date() for d in calendar[calendar.kind == "rally"].day}
    rows = []
    for district in {int(d) for d in table(data_dir, "site_registry").query("source == 'traffic'").district_code}:
        for event in events:
            panel = []
            alike = [d for d in {d for c, d, _ in value if c == district} if (d.year, d.month, d.weekday() > 4) == (event.year, event.month, event.weekday() > 4)]
            for hour in range(24):
                known = [value[district, d, hour] for d in alike if (district, d, hour) in value] or [0.0]
                panel += [("event", hour, value.get((district, event, hour))), ("mean", hour, float(np.mean(known))), ("max", hour, max(known)),
                          ("median", hour, float(np.median(known))), ("min", hour, min(known))]
            low, high = min(v for *_, v in panel if v is not None), max(v for *_, v in panel if v is not None)
            rows += [(district, event, s, h, v, None if v is None or low == high else (v - low) / (high - low)) for s, h, v in panel]
    columns = ["district_code", "event_date", "series", "hour", "value", "scaled"]
    assert rows
    same_rows(profiles.event_day_profile(spark, data_dir), rows, columns, columns[:4], 1e-6)


def test_rally_day_without_traffic_has_an_empty_panel(spark, tmp_path):
    # Made-up calendar with a rally in a month without counts.
    hours = {f"h{h:02d}": 5.0 for h in range(24)}
    spark.createDataFrame([{"count_date": 20230105, "site": "a", "direction": "유입", **hours}]).write.parquet(f"{tmp_path}/road_traffic.parquet")
    spark.createDataFrame([(1, "traffic", "a")], "district_code long, source string, site_name string").write.parquet(f"{tmp_path}/site_registry.parquet")
    spark.createDataFrame([(dt.date(2024, 6, 1), "rally")], "day date, kind string").write.parquet(f"{tmp_path}/calendar_days.parquet")
    panel = profiles.event_day_profile(spark, str(tmp_path)).collect()
    assert len(panel) == 24 * 5
    assert {(r.series == "event", r.value, r.scaled) for r in panel} == {(True, None, None), (False, 0.0, None)}


def test_district_without_a_source_misses_all_its_dates(spark):
    districts = spark.createDataFrame([(1,), (2,)], "district_code long")
    seen = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "district_code long, date date")
    missing = daily.missing_span_dates(districts, {"traffic": seen}, "2024-01-01", "2024-01-02")
    assert sorted((r.district_code, r.missing_date.day) for r in missing.collect()) == [(1, 2), (2, 1), (2, 2)]
