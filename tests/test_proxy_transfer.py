"""Transfer of proxy curves against plain pandas."""

import numpy as np
import pandas as pd
import pytest

from hourweave.plans import common as C
from hourweave.plans import proxies
from plainly import day_type, holidays, same_rows


def hourly(spark, data_dir):
    """Both flows per district, date and hour of the three sources."""
    frames = {
        "parking": C.district_parking_hourly(spark, data_dir).toDF("d", "date", "hour", "a", "b"),
        "subway": C.district_subway_hourly(spark, data_dir).toDF("d", "date", "hour", "a", "b"),
        "traffic": C.district_traffic_hourly(spark, data_dir).toDF("d", "date", "hour", "a", "b"),
    }
    return {name: df.where("hour between 6 and 23").toPandas() for name, df in frames.items()}


def curves(flows, free_days):
    """{(district, day type, series): {hour: value}}"""
    found, raw = {}, {}
    for name, df in flows.items():
        df = df.assign(kind=[day_type(d, free_days) for d in df.date], stay=df.a - df.b, peak=df[["a", "b"]].max(axis=1))
        for what in ("stay", "peak"):
            for key, group in df.groupby(["d", "kind"]):
                median = group.groupby("hour")[what].median()
                span = median.max() - median.min()
                raw[*key, f"{name}_{what}_raw"] = median
                found[*key, f"{name}_{what}"] = (median - median.min()) / span if span else median * 0.0
    for (d, kind, series), curve in list(found.items()):
        if series.startswith("subway") and (other := found.get((d, kind, series.replace("subway", "traffic")))) is not None:
            found[d, kind, series.split("_")[1] + "_mix"] = ((curve + other) / 2).dropna()
    return found | {k: v for k, v in raw.items() if k[2] in ("subway_stay_raw", "traffic_stay_raw")}


def compared(found, one, other, kinds, hours, lag=0):
    """Correlation and RMSE of two (district, series) over several day types."""
    pairs = [
        (found[one[0], kind, one[1]].get(h), found[other[0], kind, other[1]].get(h - lag))
        for kind in kinds for h in hours if (one[0], kind, one[1]) in found and (other[0], kind, other[1]) in found
    ]
    a, b = np.array([p for p in pairs if None not in p], float).reshape(-1, 2).T
    if not len(a):
        return None
    corr = float(np.corrcoef(a, b)[0, 1]) if len(a) > 1 and a.std() and b.std() else None
    return corr, float(np.sqrt(np.mean((a - b) ** 2)))


def plainly(found):
    stays, peaks = ["subway_stay", "traffic_stay", "stay_mix"], ["subway_peak", "traffic_peak", "peak_mix"]
    districts = sorted({d for d, *_ in found})
    modes = [
        ("all", ["work", "rest"], range(6, 24), "parking_stay", 1, 0, [*stays, *peaks, "parking_peak", "subway_stay_raw", "traffic_stay_raw"], stays),
        ("rest", ["rest"], range(7, 24), "parking_stay", 1, 0, [*stays, *peaks, "parking_peak"], stays),
        ("work", ["work"], range(8, 24), "parking_peak", -1, 1, peaks, peaks),
    ]
    rows = []
    for mode, kinds, hours, truth, sign, lag, candidates, matches in modes:
        def order(row, sign):
            d, series, (corr, rmse) = row
            return corr is None, sign * (corr or 0), rmse, d, series

        scored = [(d, s, c) for d in districts for s in candidates if (c := compared(found, (d, truth), (d, s), kinds, hours, lag))]
        source, series, score = min(scored, key=lambda r: order(r, sign))
        rows.append((mode, int(source), series, int(source), series, 0, *score))
        hours = [h - lag for h in hours]
        others = [
            (d, s, c) for d in districts if d != source for s in matches
            if (c := compared(found, (source, series.replace("_raw", "")), (d, s), kinds, hours))
        ]
        for rank, (d, s, score) in enumerate(sorted(others, key=lambda r: order(r, -1)), 1):
            rows.append((mode, int(source), series, int(d), s, rank, *score))
    return rows


COLUMNS = ["mode", "source_district", "source_series", "target_district", "series", "rank", "corr", "rmse"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_transfer_equals_plain_pandas(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = plainly(curves(hourly(spark, data_dir), holidays(data_dir)))
    same_rows(proxies.proxy_transfer(spark, data_dir), rows, COLUMNS, ["mode", "target_district", "series"])


def test_many_districts(spark, monkeypatch):
    # Made-up curves of six districts, two without car parks.
    rng = np.random.default_rng(2)
    series = ["parking_stay", "parking_peak", "subway_stay", "subway_peak", "traffic_stay", "traffic_peak"]
    medians = pd.DataFrame(
        [(d, kind, s, h, float(rng.integers(0, 50))) for d in range(6) for kind in ("work", "rest") for s in series[2 * (d > 3):] for h in range(6, 24)],
        columns=["district_code", "day_type", "series", "hour", "median"])
    grouped = medians.groupby(["district_code", "day_type", "series"])["median"]
    medians["scaled"] = (medians["median"] - grouped.transform("min")) / (grouped.transform("max") - grouped.transform("min"))
    found = {key: g.set_index("hour").scaled for key, g in medians.groupby(["district_code", "day_type", "series"])}
    for (d, kind, s), curve in list(found.items()):
        if s.startswith("subway"):
            found[d, kind, s.split("_")[1] + "_mix"] = (curve + found[d, kind, s.replace("subway", "traffic")]) / 2
    found |= {(*key[:2], key[2] + "_raw"): g.set_index("hour")["median"] for key, g in medians.groupby(["district_code", "day_type", "series"])
              if key[2] in ("subway_stay", "traffic_stay")}
    monkeypatch.setattr(proxies, "scaled_curves", lambda signals, keys: spark.createDataFrame(medians))
    monkeypatch.setattr(proxies, "district_signals", lambda *a, **b: spark.createDataFrame([], "group string"))
    monkeypatch.setattr(proxies, "with_day_groups", lambda signals, *a: signals)
    same_rows(proxies.proxy_transfer(spark, ""), plainly(found), COLUMNS, ["mode", "target_district", "series"])
