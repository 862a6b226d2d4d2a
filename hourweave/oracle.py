"""Run a reference SQL statement in DuckDB over the raw Parquet tables and compare results.

Used by the tests: each job with a reference SQL statement must return the
same rows (order-insensitive, floats to 6 places) as the statement.
"""

from __future__ import annotations

import math
import os

import pandas as pd

RAW_TABLES = [
    "districts", "site_registry", "subway_counts", "road_traffic", "bus_monthly", "parking_hourly",
    "parking_daily", "weather_responses", "bike_docks", "bike_trips", "festivals", "calendar_days",
    "traffic_workbooks",
]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Comparable form of a cell: NULL/NaN as None, numbers as floats to 6 places, times as ISO text."""
    try:
        import numpy as np

        if isinstance(v, np.generic):
            v = v.item()
    except ImportError:
        pass
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6) + 0.0
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:19]
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, (list, tuple, dict)):
        return str(v)
    if pd.isna(v):
        return None
    return v


def normalise(rows: list[tuple], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark result and an expected frame (empty list when equal)."""
    cols = spark_df.columns
    problems = []
    if [c.lower() for c in expected.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {cols} vs {list(expected.columns)}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()], cols)
    exp = normalise([tuple(r) for r in expected.itertuples(index=False, name=None)], cols)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs expected {len(exp)}")
    for a, b in zip(got, exp):
        if a != b:
            ok = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-6 * max(1.0, abs(y)))
                for x, y in zip(a, b)
            )
            if not ok:
                problems.append(f"first difference: {a} vs {b}")
                break
    return problems
