"""Proxy selection: which hourly signal best stands in for car-park demand.

Car parks with an hourly gate log give the truth; subway and road-traffic
curves of the same district are the candidates.  Candidates are scored,
ranked, lagged and finally carried over to districts without hourly truth.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.operators.scaling import minmax_over
from hourweave.operators.stats import pearson, rmse
from hourweave.plans import common as C
from hourweave.plans.signals import district_signals, lagged, scaled_curves, score_against, with_day_groups
from hourweave.sources.scratch import materialize

KEYS = ["district_code", "day_type"]


def _curves(spark: SparkSession, data_dir: str, groups: str = "day_type") -> DataFrame:
    sig = with_day_groups(district_signals(spark, data_dir), spark, data_dir, groups)
    return materialize(scaled_curves(sig.withColumnRenamed("group", "day_type"), KEYS))


def _with_blend(curves: DataFrame) -> DataFrame:
    """Add the 'blend' series: mean of the scaled subway and traffic peak curves at each hour."""
    sub = curves.where(F.col("series") == "subway_peak").select(*KEYS, "hour", F.col("scaled").alias("s"))
    tra = curves.where(F.col("series") == "traffic_peak").select(*KEYS, "hour", F.col("scaled").alias("t"))
    blend = sub.join(tra, [*KEYS, "hour"]).select(
        *KEYS, F.lit("blend").alias("series"), "hour", F.lit(None).cast("double").alias("median"),
        ((F.col("s") + F.col("t")) / 2).alias("scaled"),
    )
    return curves.unionByName(blend)


def scaled_day_type_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled median curves of the four district signals per day type, on the hours all four share."""
    curves = _curves(spark, data_dir)
    shared = curves.groupBy(*KEYS, "hour").agg(F.count_distinct("series").alias("k")).where(F.col("k") == 4).drop("k")
    return curves.join(shared, [*KEYS, "hour"], "left_semi").select(*KEYS, "series", "hour", "median", "scaled")


def feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the lagged subway, traffic and blend curves against the car-park stay curve, hours 7-23."""
    curves = _with_blend(_curves(spark, data_dir))
    target = curves.where(F.col("series") == "parking_stay").select(*KEYS, "hour", F.col("scaled").alias("t"))
    cands = lagged(curves.where(F.col("series").isin("subway_peak", "traffic_peak", "blend")), KEYS, 1)
    cands = cands.select(*KEYS, "series", "hour", F.col("scaled").alias("c"))
    return score_against(target, cands, KEYS, (7, 23))


def district_proxy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ranking of candidate proxies per district and day type: most positive correlation first."""
    scores = feature_scores(spark, data_dir)
    w = Window.partitionBy(*KEYS).orderBy(F.desc_nulls_last("corr"), F.asc_nulls_last("rmse"), F.asc_nulls_last("mae"), "series")
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).select(*KEYS, "series", "rank", "corr", "rmse")


def lagged_proxy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of lag-0 and lag-1 proxy curves against the car-park peak curve per day group, plus Saturday vs Sunday."""
    curves = _with_blend(_curves(spark, data_dir, "with_weekend_days"))
    target = curves.where(F.col("series") == "parking_peak").select(*KEYS, "hour", F.col("scaled").alias("t"))
    cands = curves.where(F.col("series").isin("subway_peak", "traffic_peak", "blend"))
    out = None
    for lag in (0, 1):
        c = lagged(cands, KEYS, lag).select(*KEYS, "series", "hour", F.col("scaled").alias("c"))
        j = target.where(F.col("hour").between(7, 23)).join(c, [*KEYS, "hour"])
        r = j.groupBy(*KEYS, "series").agg(rmse(F.col("t"), F.col("c")).alias("rmse")).withColumn("lag", F.lit(lag))
        out = r if out is None else out.unionByName(r)
    sat = target.where(F.col("day_type") == "sat").select("district_code", "hour", F.col("t").alias("a"))
    sun = target.where(F.col("day_type") == "sun").select("district_code", "hour", F.col("t").alias("b"))
    ss = sat.join(sun, ["district_code", "hour"]).where(F.col("hour").between(7, 23)).groupBy("district_code").agg(
        rmse(F.col("a"), F.col("b")).alias("rmse")
    ).select("district_code", F.lit("sat_vs_sun").alias("day_type"), F.lit("parking").alias("series"), "rmse", F.lit(0).alias("lag"))
    out = out.unionByName(ss)
    return out.select("district_code", F.col("day_type").alias("group"), "series", F.col("lag").cast("int"), "rmse")


def weekend_stay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled Saturday and Sunday stay curves per district for car parks (in - out) and subway (board - alight)."""
    sig = district_signals(spark, data_dir, include=("parking_stay", "subway_stay")).where(F.weekday("date") >= 5)
    sig = sig.withColumn("day", F.when(F.weekday("date") == 5, "sat").otherwise("sun")).withColumn(
        "series", F.when(F.col("series") == "parking_stay", "parking").otherwise("subway")
    )
    curves = scaled_curves(sig, ["district_code", "day"])
    return curves.select("district_code", "day", "series", "hour", F.col("scaled").alias("value"))


# ---------------------------------------------------------------- best blend


def proxy_blend_fit(spark: SparkSession, data_dir: str, learned: int = 2023, tested: int = 2024) -> DataFrame:
    """The mix of subway and traffic curves nearest to each district's car-park curve in one year, tested on the next.

    With a share w of subway, the squared error over a curve's hours is
    a*w*w - 2*b*w + c for three sums over those hours; so one aggregation gives
    the best share, held within 0 and 1, and the error of any share.  Lag 1
    takes both proxies from one hour earlier.
    """
    years = [learned, tested]
    signals = with_day_groups(district_signals(spark, data_dir), spark, data_dir).withColumn("year", F.year("date")).where(F.col("year").isin(years))
    keys = [*KEYS, "year"]
    curves = materialize(scaled_curves(signals.withColumnRenamed("group", "day_type"), keys))

    def curve(series: str, name: str) -> DataFrame:
        return curves.where(F.col("series") == series).select(*keys, "hour", F.col("scaled").alias(name))

    proxies = curve("subway_peak", "s").join(curve("traffic_peak", "t"), [*keys, "hour"])
    shifted = proxies.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("hour", F.col("hour") + F.col("lag"))
    hours = shifted.join(curve("parking_peak", "p"), [*keys, "hour"]).where(F.col("hour").between(7, 23))
    apart, off = F.col("s") - F.col("t"), F.col("p") - F.col("t")
    sums = hours.groupBy(*KEYS, "lag").pivot("year", years).agg(
        F.sum(apart * apart).alias("a"), F.sum(apart * off).alias("b"), F.sum(off * off).alias("c"), F.count("s").alias("n"))

    def error(share: Column, year: int) -> Column:
        a, b, c, n = (F.col(f"{year}_{name}") for name in "abcn")
        return F.sqrt(F.greatest(F.lit(0.0), a * share * share - 2 * b * share + c) / n)

    a, b = F.col(f"{learned}_a"), F.col(f"{learned}_b")
    best = F.when(a == 0, F.lit(0.5)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(b, a))))
    fitted = sums.where(F.col(f"{learned}_n") > 0).withColumn("subway_share", best)
    return fitted.select(
        *KEYS, "lag", "subway_share", error(F.col("subway_share"), learned).alias("rmse_2023"),
        error(F.col("subway_share"), tested).alias("rmse_2024"), error(F.lit(0.5), tested).alias("even_rmse_2024"))


# ---------------------------------------------------------------- cross-site correlation


def _cross_site_profile(long: DataFrame, site: str, keys: list[str]) -> DataFrame:
    """Mean per site and direction over dates, then the median across sites per direction."""
    per_site = long.groupBy(*keys, site, "direction", "hour").agg(F.avg("value").alias("m"))
    return per_site.groupBy(*keys, "direction", "hour").agg(F.median("m").alias("v"))


def proxy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of cross-site traffic and subway peak profiles, their blend and lagged weekday variants
    with the district's car-park peak curve, per day type (hours 7-23).

    Traffic and subway profiles are means per site over dates, medians across
    sites, then the busier direction; the blend is subway + traffic / 2 on the
    day-type-scaled curves; on working days the candidates are also tried one
    hour later.
    """
    cal = C.calendar_flags(spark, data_dir)
    tr = C.traffic_site_hourly(C.traffic_rows(spark, data_dir), (6, 23)).join(C.registry_traffic_sites(spark, data_dir), "site")
    tr = tr.select("district_code", "site", "date", "hour", F.inline(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in").alias("value")),
        F.struct(F.lit("out").alias("direction"), F.col("out").alias("value")),
    )))
    st = C.subway_station_hourly(C.subway_rows(spark, data_dir), (6, 23)).join(C.registry_stations(spark, data_dir), "station_key")
    st = st.select("district_code", F.col("station_key").alias("site"), "date", "hour", F.inline(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("board").cast("double").alias("value")),
        F.struct(F.lit("out").alias("direction"), F.col("alight").cast("double").alias("value")),
    )))
    keys = ["district_code", "day_type"]
    tr = C.with_rest_work(tr, cal)
    st = C.with_rest_work(st, cal)
    tp = _cross_site_profile(tr, "site", keys).groupBy(*keys, "hour").agg(F.max("v").alias("median")).withColumn("series", F.lit("traffic"))
    sp = _cross_site_profile(st, "site", keys).groupBy(*keys, "hour").agg(F.max("v").alias("median")).withColumn("series", F.lit("subway"))
    prof = materialize(minmax_over(tp.unionByName(sp), [*keys, "series"], "median", "scaled"))
    s = prof.where(F.col("series") == "subway").select(*keys, "hour", F.col("scaled").alias("s"))
    t = prof.where(F.col("series") == "traffic").select(*keys, "hour", F.col("scaled").alias("t"))
    blend = s.join(t, [*keys, "hour"]).select(*keys, "hour", F.lit("blend").alias("series"), (F.col("s") + F.col("t") / 2).alias("scaled"))
    cands = prof.select(*keys, "hour", "series", "scaled").unionByName(blend)
    park = C.with_rest_work(C.district_parking_hourly(spark, data_dir).where(F.col("hour").between(6, 23)), cal)
    target = park.groupBy(*keys, "hour").agg(F.median(F.greatest("cars_in", "cars_out")).alias("p"))
    target = materialize(minmax_over(target, keys, "p", "target"))
    out = None
    for lag in (0, 1):
        c = lagged(cands.withColumn("median", F.lit(None)), keys, lag).drop("median")
        if lag:
            c = c.where(F.col("day_type") == "work")
        j = target.where(F.col("hour").between(7, 23)).join(c, [*keys, "hour"])
        r = j.groupBy(*keys, "series").agg(
            pearson(F.col("target"), F.col("scaled")).alias("corr"), F.count("scaled").alias("hours")
        ).withColumn("lag", F.lit(lag))
        out = r if out is None else out.unionByName(r)
    return out.select(*keys, "series", F.col("lag").cast("int"), "corr", "hours")


# ---------------------------------------------------------------- transfer


class TransferMode(NamedTuple):
    """Which days and hours count, what the truth is, and which curves may stand in for it."""

    name: str
    day_types: list[str]
    hours: tuple[int, int]
    truth: str
    highest: bool  # whether the best curve correlates most or least
    lag: int  # hours by which the curves run ahead of the truth
    candidates: list[str]
    matches: list[str]  # curves of other districts that are ranked


_STAYS, _PEAKS = (["subway_" + kind, "traffic_" + kind, kind + "_mix"] for kind in ("stay", "peak"))
_SCALED = [*_STAYS, *_PEAKS, "parking_peak"]
TRANSFER_MODES = [
    TransferMode("all", ["work", "rest"], (6, 23), "parking_stay", False, 0, [*_SCALED, "subway_stay_raw", "traffic_stay_raw"], _STAYS),
    TransferMode("rest", ["rest"], (7, 23), "parking_stay", False, 0, _SCALED, _STAYS),
    TransferMode("work", ["work"], (8, 23), "parking_peak", True, 1, _PEAKS, _PEAKS),
]


def transfer_curves(curves: DataFrame) -> DataFrame:
    """(district_code, day_type, series, hour, value): the scaled curves, their mixes, and the unscaled stays."""
    scaled = curves.select(*KEYS, "series", "hour", F.col("scaled").alias("value"))
    raw = curves.where(F.col("series").isin("subway_stay", "traffic_stay")).select(
        *KEYS, F.concat("series", F.lit("_raw")).alias("series"), "hour", F.col("median").alias("value"))
    kind = F.substring_index("series", "_", -1)
    mixes = scaled.where(F.col("series").isin("subway_stay", "traffic_stay", "subway_peak", "traffic_peak")).groupBy(
        *KEYS, F.concat(kind, F.lit("_mix")).alias("series"), "hour").agg(F.avg("value").alias("value"), F.count("*").alias("n")).where("n = 2").drop("n")
    return scaled.unionByName(raw).unionByName(mixes)


def _transferred(mode: TransferMode, curves: DataFrame) -> DataFrame:
    """The best curve of one mode as rank 0, and the curves of all other districts by likeness to it."""
    curves = curves.where(F.col("day_type").isin(mode.day_types))
    scores = [pearson(F.col("a"), F.col("b")).alias("corr"), rmse(F.col("a"), F.col("b")).alias("rmse")]
    best_first = [F.desc_nulls_last("corr") if mode.highest else F.asc_nulls_last("corr"), "rmse", "district_code", "series"]
    truth = curves.where((F.col("series") == mode.truth) & F.col("hour").between(*mode.hours)).select(*KEYS, "hour", F.col("value").alias("a"))
    ahead = curves.where(F.col("series").isin(mode.candidates)).select(*KEYS, "series", (F.col("hour") + mode.lag).alias("hour"), F.col("value").alias("b"))
    scored = truth.join(ahead, [*KEYS, "hour"]).groupBy("district_code", "series").agg(*scores)
    best = scored.orderBy(*best_first).limit(1).select(F.col("district_code").alias("source_district"), F.col("series").alias("source_series"), "corr", "rmse")

    first, last = (hour - mode.lag for hour in mode.hours)
    within = curves.where(F.col("hour").between(first, last))
    named = F.broadcast(best.select("source_district", "source_series", F.regexp_replace("source_series", "_raw$", "").alias("curve")))
    picked = within.join(named, (F.col("district_code") == F.col("source_district")) & (F.col("series") == F.col("curve"))).select(
        "source_district", "source_series", "day_type", "hour", F.col("value").alias("a"))
    others = within.where(F.col("series").isin(mode.matches)).join(F.broadcast(picked), ["day_type", "hour"]).where("district_code <> source_district")
    likeness = others.withColumnRenamed("value", "b").groupBy("source_district", "source_series", "district_code", "series").agg(*scores)
    place = F.row_number().over(Window.partitionBy("source_district").orderBy(F.desc_nulls_last("corr"), "rmse", "district_code", "series"))
    ranked = likeness.withColumn("rank", place.cast("int")).withColumnRenamed("district_code", "target_district")
    own = best.select("*", F.col("source_district").alias("target_district"), F.col("source_series").alias("series"), F.lit(0).alias("rank"))
    return own.unionByName(ranked).withColumn("mode", F.lit(mode.name))


def proxy_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curve that best stands in for hourly car-park truth, and the nearest curves of all other districts, in three modes.

    'all' and 'rest' look for the curve that runs most against the car parks'
    stay curve, 'work' for the one that leads their peak curve by an hour.  The
    pick has rank 0; curves of other districts, with or without hourly car
    parks, are ranked by their correlation with it.
    """
    series = ("parking_stay", "parking_peak", "subway_peak", "subway_stay", "traffic_peak", "traffic_stay")
    signals = with_day_groups(district_signals(spark, data_dir, include=series), spark, data_dir)
    curves = materialize(transfer_curves(scaled_curves(signals.withColumnRenamed("group", "day_type"), KEYS)))
    out = reduce(DataFrame.unionByName, (_transferred(mode, curves) for mode in TRANSFER_MODES))
    return out.select("mode", "source_district", "source_series", "target_district", "series", "rank", "corr", "rmse")
