"""Tables and rules in plain pandas, for tests that work out a job's result a second time."""

import math

import pandas as pd

from hourweave.plans import common as C


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def holidays(data_dir):
    days = table(data_dir, "calendar_days")
    return set(pd.to_datetime(days[days.kind == "holiday"].day).dt.date)


def day_type(date, free_days):
    return "rest" if date.weekday() >= 5 or date in free_days else "work"


def same_rows(df, rows, columns, keys, tolerance=1e-9):
    """Whether a DataFrame holds exactly these rows, floats within a tolerance."""
    got = {tuple(r[k] for k in keys): tuple(r[c] for c in columns) for r in df.collect()}
    expected = {tuple(row[columns.index(k)] for k in keys): tuple(row) for row in rows}
    assert len(got) == df.count() and got.keys() == expected.keys()
    for key, row in expected.items():
        for name, a, b in zip(columns, got[key], row):
            close = isinstance(b, float) and a is not None and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            assert close or a == b, (key, name, a, b)


def parking_cells(spark, data_dir):
    """{(lot, date, hour): (cars_in, cars_out)} of the gate log."""
    return {(r.lot, r.date, r.hour): (r.cars_in, r.cars_out) for r in C.parking_hourly_cells(spark, data_dir).collect()}


def registered(data_dir, source):
    sites = table(data_dir, "site_registry")
    return {(int(r.district_code), r.site_name) for r in sites[sites.source == source].itertuples()}
