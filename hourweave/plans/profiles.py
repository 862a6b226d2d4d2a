"""Demand profiles by day class, direction and event, and the hourly weights exported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.operators.checks import Checks
from hourweave.operators.occupancy import free_bounded
from hourweave.operators.scaling import minmax_over, shares_over
from hourweave.plans import common as C
from hourweave.plans.calendar import district_festival_days
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save, save_documents
from hourweave.sources.tables import read_table

# ---------------------------------------------------------------- traffic cells


def traffic_cells(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """(district_code, site, date, direction, hour, value) of registered sites.

    Distinct raw rows meeting after trimming are added; a cell is NULL only
    when every contributing cell is NULL.
    """
    lo, hi = hours
    rows = C.traffic_rows(spark, data_dir).where(F.col("date").isNotNull() & F.col("dir").isNotNull())
    cols = [(c, h) for c, h in C.TRAFFIC_HOURS if lo <= h <= hi]
    wide = rows.groupBy("site", "date", F.col("dir").alias("direction")).agg(*[F.sum(c).alias(c) for c, _ in cols])
    long = wide.select("site", "date", "direction", F.inline(F.array(*[
        F.struct(F.lit(h).alias("hour"), F.col(c).alias("value")) for c, h in cols
    ])))
    return long.join(C.registry_traffic_sites(spark, data_dir), "site")


def festival_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound traffic per district for weekday, weekend, festival weekday and festival weekend:
    the median across sites of each site's mean over the class's dates (holidays ignored)."""
    cells = traffic_cells(spark, data_dir).where(F.col("direction") == "in")
    fest = district_festival_days(spark, data_dir).withColumn("is_festival", F.lit(True))
    typed = cells.join(fest, ["district_code", "date"], "left")
    day_class = F.concat(
        F.when(F.col("is_festival"), F.lit("festival_")).otherwise(F.lit("")),
        F.when(F.weekday("date") >= 5, F.lit("weekend")).otherwise(F.lit("weekday")),
    )
    per_site = typed.withColumn("day_class", day_class).groupBy("district_code", "site", "day_class", "hour").agg(
        F.avg("value").alias("m")
    )
    return per_site.groupBy("district_code", "day_class", "hour").agg(F.median("m").alias("value"))


def directional_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, weekday/weekend, direction ('in', 'out', 'pooled') and hour: median across sites of site means."""
    cells = traffic_cells(spark, data_dir).withColumn(
        "day_type", F.when(F.weekday("date") >= 5, "weekend").otherwise("weekday")
    )
    per_site = cells.groupBy("district_code", "site", "day_type", "direction", "hour").agg(F.avg("value").alias("m"))
    # Each site-hour holds one mean per direction label (a handful), gathered
    # so the pooled mean is added beside them without a second pass.
    both = per_site.groupBy("district_code", "site", "day_type", "hour").agg(
        F.collect_list(F.struct("direction", "m")).alias("ms"),
        F.max(F.when(F.col("direction") == "in", F.col("m"))).alias("i"),
        F.max(F.when(F.col("direction") == "out", F.col("m"))).alias("o"),
    )
    pooled = F.struct(F.lit("pooled").alias("direction"), ((F.col("i") + F.col("o")) / 2).alias("m"))
    has_pooled = F.col("i").isNotNull() & F.col("o").isNotNull()
    means = F.when(has_pooled, F.concat(F.col("ms"), F.array(pooled))).otherwise(F.col("ms"))
    all_medians = both.select("district_code", "day_type", "hour", F.inline(means))
    return all_medians.groupBy("district_code", "day_type", "direction", "hour").agg(F.median("m").alias("value"))


EVENT_SERIES = ["event", "mean", "max", "median", "min"]


def _cohort_key(d):
    """Days alike for an event: same year, month and Saturday/Sunday-or-not class."""
    return F.struct(F.year(d).alias("y"), F.month(d).alias("m"), (F.weekday(d) >= 5).alias("w"))


def event_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rally day's hourly traffic against its cohort (same year, month and weekend class), per district.

    The daily value is the mean over the district's sites and both directions.
    The cohort join is an equi-join on (year, month, class), so each rally day
    only pulls its own month's rows.  The cohort statistics are 0 when the
    cohort has no value; 'event' stays NULL when the rally day has none.
    Values are scaled on one range per panel (all five series and hours of a
    district and rally day).
    """
    cells = traffic_cells(spark, data_dir)
    daily = cells.groupBy("district_code", "date", "hour").agg(F.avg("value").alias("v"))
    rallies = read_table(spark, data_dir, "calendar_days", ["day", "kind"]).where(F.col("kind") == "rally").select(
        F.col("day").alias("event_date")).distinct()
    cohort = daily.withColumn("k", _cohort_key(F.col("date"))).join(
        F.broadcast(rallies.withColumn("k", _cohort_key(F.col("event_date")))), "k").drop("k")
    found = cohort.groupBy("district_code", "event_date", "hour").agg(
        F.max(F.when(F.col("date") == F.col("event_date"), F.col("v"))).alias("event"),
        F.avg("v").alias("mean"), F.max("v").alias("max"), F.median("v").alias("median"), F.min("v").alias("min"),
    )
    events = F.lit([r.event_date for r in rallies.collect()]).cast("array<date>")  # the calendar's few rally days
    panels = C.registry_traffic_sites(spark, data_dir).select("district_code").distinct().select(
        "district_code", F.explode(events).alias("event_date")).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    stats = panels.join(found, ["district_code", "event_date", "hour"], "left").fillna(0.0, ["mean", "max", "median", "min"])
    long = stats.select("district_code", "event_date", "hour", F.inline(F.array(*[
        F.struct(F.lit(n).alias("series"), F.col(n).alias("value")) for n in EVENT_SERIES
    ])))
    scaled = minmax_over(long, ["district_code", "event_date"], "value", "scaled", constant=None)
    return scaled.select(
        "district_code", "event_date", "series", "hour", "value",
        F.when(F.col("value").isNotNull(), F.col("scaled")).alias("scaled"),
    )


def blended_share_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly shares (06-23) per district from the mean of its raw traffic and subway profiles.

    Each profile is the median across sites of the per-site mean of the two
    directions' means over dates, NULL cells and dates without a direction
    left out; the blend is min-max scaled over the
    district's hours and divided by its sum.
    """
    t = traffic_cells(spark, data_dir, (6, 23))
    t_site = t.groupBy("district_code", "site", "direction", "hour").agg(F.avg("value").alias("m")).groupBy(
        "district_code", "site", "hour").agg(F.avg("m").alias("m"))
    traffic = t_site.groupBy("district_code", "hour").agg(F.median("m").alias("traffic"))
    known = C.subway_rows(spark, data_dir).where(F.col("direction").isin("승차", "하차"))
    slots = [F.sum(c).alias(c) for c, _ in C.SUBWAY_SLOTS]  # lines added; NULL only where no line has a count
    daily = known.groupBy("station_key", "ride_date", "direction").agg(*slots)
    s = C.subway_slots_long(daily, ["station_key", "direction"], (6, 23)).join(C.registry_stations(spark, data_dir), "station_key")
    s_site = s.groupBy("district_code", "station_key", "direction", "hour").agg(F.avg("value").alias("m")).groupBy(
        "district_code", "station_key", "hour").agg(F.avg("m").alias("m"))
    subway = s_site.groupBy("district_code", "hour").agg(F.median("m").alias("subway"))
    blend = traffic.join(subway, ["district_code", "hour"]).withColumn("blend", (F.col("traffic") + F.col("subway")) / 2)
    return shares_over(blend, ["district_code"], "blend", "share").select("district_code", "hour", "share")


def hourly_parking_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car park's daily total spread over hours 06-23 with its district's blended shares."""
    from hourweave.plans.ingest import parking_daily

    daily = parking_daily(spark, data_dir).where(F.col("cars").isNotNull() & F.col("district_code").isNotNull())
    shares = blended_share_weights(spark, data_dir)
    j = daily.join(shares, "district_code")
    return j.select("lot", "date", "hour", "district_code", (F.col("cars") * F.col("share")).alias("estimated_cars"))


def hourly_estimate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the blended hourly shares on car parks whose hourly arrivals are known, per lot, district and day type.

    Each day's arrivals are spread over the hours 6-23 by the district's shares
    and compared with the arrivals of every hour, absent ones as 0.
    """
    cells = C.parking_hourly_cells(spark, data_dir).where(F.col("hour").between(6, 23))
    days = cells.groupBy("lot", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "cars_in"))).alias("arrivals"), F.sum("cars_in").alias("total")).where("total > 0")
    shares = blended_share_weights(spark, data_dir).groupBy("district_code").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "share"))).alias("shares"))
    lots = C.registry_lots(spark, data_dir, "parking_hourly").join(shares, "district_code")
    grid = C.with_rest_work(days.join(lots, "lot"), C.calendar_flags(spark, data_dir)).select(
        "*", F.explode(F.sequence(F.lit(6), F.lit(23))).alias("hour"))
    actual = F.coalesce(F.try_element_at("arrivals", F.col("hour")), F.lit(0))
    estimate = F.col("total") * F.coalesce(F.try_element_at("shares", F.col("hour")), F.lit(0.0))
    hours = grid.groupBy("lot", "district_code", "day_type", "hour").agg(
        F.count("*").alias("days"), F.sum(actual).alias("cars"), F.sum(F.abs(estimate - actual)).alias("error"))
    return hours.groupBy("lot", "district_code", "day_type").agg(
        F.max("days").alias("days"), F.sum("cars").alias("cars"), (F.sum("error") / F.sum("days")).alias("mae"),
        (F.sum("error") / F.sum("cars")).alias("wape"), F.max_by("hour", F.struct("error", -F.col("hour"))).alias("worst_hour"),
    )


def hourly_weights_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly demand weights per district, day type and hour, checked to be complete, with a JSON document per district."""
    folder = folder or run_dir(spark, "hourly-weights")
    checks = Checks()
    weights = save(whole_weight_grid(hourly_weights(spark, data_dir), checks), f"{folder}/table")
    checks.fail_on_any()
    save_documents(weight_documents(weights, spark, data_dir), f"{folder}/documents", ["district_code"])
    return weights


def hourly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand weights per district for 07-22: 'weekday' is the median free share of its car parks on
    working days; 'holiday' is one minus the scaled subway peak on rest days, rescaled over 07-22."""
    cal = C.calendar_flags(spark, data_dir)
    lots = C.registry_lots(spark, data_dir, "parking_hourly")
    cells = C.parking_hourly_cells(spark, data_dir).join(lots, "lot", "left_semi")
    free = free_bounded(cells).join(lots, "lot")
    free = C.with_rest_work(free, cal).where((F.col("day_type") == "work") & F.col("hour").between(7, 22))
    weekday = free.groupBy("district_code", "hour").agg(F.median("free_share").alias("weight")).withColumn(
        "day_type", F.lit("weekday"))
    sub = C.with_rest_work(C.district_subway_hourly(spark, data_dir, (6, 23)), cal).where(F.col("day_type") == "rest")
    med = sub.groupBy("district_code", "hour").agg(F.median(F.greatest("board", "alight")).alias("peak"))
    s = minmax_over(med, ["district_code"], "peak", "s").where(F.col("hour").between(7, 22)).withColumn("w", 1 - F.col("s"))
    holiday = minmax_over(s, ["district_code"], "w", "weight").select("district_code", "hour", "weight").withColumn(
        "day_type", F.lit("holiday"))
    both = weekday.unionByName(holiday)
    return both.select("district_code", "day_type", F.format_string("%02d", "hour").alias("hour"), "weight")


def whole_weight_grid(weights: DataFrame, checks: Checks) -> DataFrame:
    """The same rows, watched for districts without one weight for each hour 07-22 of both day types."""
    district = Window.partitionBy("district_code")
    cell = F.when(F.col("hour").between("07", "22"), F.struct("day_type", "hour"))
    counted = weights.withColumn("_cells", F.count("weight").over(district)).withColumn("_hours", F.size(F.collect_set(cell).over(district)))
    bad = (F.col("_cells") != 32) | (F.col("_hours") != 32)
    return checks.watch(counted, "incomplete weights of a district", bad, F.col("district_code")).drop("_cells", "_hours")


def weight_documents(weights: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, document): JSON with metadata and weights by day type and hour, one per district."""
    names = read_table(spark, data_dir, "districts", ["district_code", "district_name"])
    per_type = weights.groupBy("district_code", "day_type").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "weight")))).alias("w"))
    doc = per_type.groupBy("district_code").agg(F.map_from_entries(F.collect_list(F.struct("day_type", "w"))).alias("weights"))
    doc = doc.join(names, "district_code", "left")
    meta = F.struct(
        F.col("district_name").alias("location"), F.lit("car-park free share and subway peak").alias("base"),
        F.array(*[F.lit(f"{h:02d}") for h in range(7, 23)]).alias("hours"),
        F.lit("median free share of the district's hourly car parks on working days").alias("weekday_basis"),
        F.lit("one minus scaled subway peak on rest days, rescaled over 07-22").alias("holiday_basis"),
    )
    return doc.select("district_code", F.to_json(F.struct(meta.alias("metadata"), "weights")).alias("document"))
