"""District hourly signals and their day-type curves.

A signal is one value per (district, date, hour, series), built from the
district's registered sites only.  Curves are per-hour medians over the dates
of a day group, then min-max scaled over the curve's hours.  Candidate curves
are rows of a ``series`` column, so scoring any number of them is a single
grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.calendar import rest_or_work
from hourweave.operators.scaling import minmax_over
from hourweave.operators.stats import mae, pearson, rmse
from hourweave.plans import common as C

PROFILE_HOURS = (6, 23)


def _long(df: DataFrame, series: dict[str, Column]) -> DataFrame:
    return df.select("district_code", "date", "hour", F.inline(F.array(*[
        F.struct(F.lit(name).alias("series"), expr.cast("double").alias("value")) for name, expr in series.items()
    ])))


def district_signals(spark: SparkSession, data_dir: str, hours: tuple[int, int] = PROFILE_HOURS,
                     include: tuple[str, ...] = ("parking_stay", "parking_peak", "subway_peak", "traffic_peak")) -> DataFrame:
    """(district_code, date, hour, series, value) for the requested series; NULL counts as 0."""
    lo, hi = hours
    parts = []
    if any(s.startswith("parking") for s in include):
        p = C.district_parking_hourly(spark, data_dir).where(F.col("hour").between(lo, hi))
        parts.append(_long(p, {
            "parking_stay": F.col("cars_in") - F.col("cars_out"),
            "parking_peak": F.greatest("cars_in", "cars_out"),
        }))
    if any(s.startswith("subway") for s in include):
        s = C.district_subway_hourly(spark, data_dir, hours)
        parts.append(_long(s, {
            "subway_peak": F.greatest("board", "alight"),
            "subway_stay": F.col("board") - F.col("alight"),
            "subway_net": F.col("alight") - F.col("board"),
            "subway_riders": F.col("board") + F.col("alight"),
        }))
    if any(s.startswith("traffic") for s in include):
        t = C.district_traffic_hourly(spark, data_dir, hours)
        parts.append(_long(t, {
            "traffic_peak": F.greatest("in", "out"),
            "traffic_stay": F.col("in") - F.col("out"),
            "traffic_total": F.col("in") + F.col("out"),
        }))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("series").isin(list(include)))


def with_day_groups(signals: DataFrame, spark: SparkSession, data_dir: str, groups: str = "day_type") -> DataFrame:
    """Attach the day group: 'work'/'rest', or additionally 'sat'/'sun' rows when ``groups='with_weekend_days'``."""
    names = [rest_or_work(F.col("date"), F.col("is_holiday"))]
    if groups == "with_weekend_days":
        names.append(F.when(F.weekday("date") == 5, "sat").when(F.weekday("date") == 6, "sun"))
    typed = C.with_calendar(signals, C.calendar_flags(spark, data_dir))
    return typed.withColumn("group", F.explode(F.array_compact(F.array(*names)))).drop("is_holiday", "is_rally", "is_outlier")


def scaled_curves(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """Median per hour over dates, then min-max within ``keys`` + series over the curve's hours."""
    med = grouped.groupBy(*keys, "series", "hour").agg(F.median("value").alias("median"))
    return minmax_over(med, [*keys, "series"], "median", "scaled")


def lagged(curves: DataFrame, keys: list[str], lag: int, col: str = "scaled") -> DataFrame:
    """Curve value moved ``lag`` hours later: hour h takes hour h - lag (the first hours become NULL)."""
    if lag == 0:
        return curves
    shifted = curves.select(*keys, "series", (F.col("hour") + lag).alias("hour"), F.col(col).alias("_lag"))
    return curves.drop(col).join(shifted, [*keys, "series", "hour"], "left").withColumnRenamed("_lag", col)


def score_against(target: DataFrame, candidates: DataFrame, keys: list[str], hours: tuple[int, int]) -> DataFrame:
    """Correlation, RMSE, MAE and R² of each candidate series against the target curve.

    ``target`` has (keys, hour, t); ``candidates`` (keys, series, hour, c).
    Correlation uses complete pairs, RMSE and MAE the hours where the
    candidate exists, and R² = 1 - SSE/SST with SST over every target hour.
    """
    lo, hi = hours
    t = target.where(F.col("hour").between(lo, hi))
    names = candidates.select(*keys, "series").distinct()
    spine = t.join(names, keys)
    j = spine.join(candidates, [*keys, "series", "hour"], "left")
    sse = F.sum(F.pow(F.col("t") - F.col("c"), 2))
    sst = F.var_pop("t") * F.count("t")
    return j.groupBy(*keys, "series").agg(
        pearson(F.col("t"), F.col("c")).alias("corr"),
        rmse(F.col("t"), F.col("c")).alias("rmse"),
        mae(F.col("t"), F.col("c")).alias("mae"),
        F.when(sst > 0, 1 - sse / sst).alias("r2"),
    )
