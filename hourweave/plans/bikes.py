"""Shared-bike jobs: docks in districts, trips touching an area, dock flows and top pairs.

Trip rows are heavily skewed (one riverside dock starts about a tenth of all
rows).  Every job here aggregates on keys that include more than the dock
(hour, view, date, month or pair), combines map-side before the shuffle, and
joins the small per-dock district lists rather than the trips with each
other; adaptive execution splits a skewed join partition if one appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourweave.operators.geo import assign_points
from hourweave.plans import common as C
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table


# Trip rows that one task should hold at a time, on average.
TASK_ROWS = 200_000


def docks_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dock_id, district_code) for every dock strictly inside a district ring."""
    docks = read_table(spark, data_dir, "bike_docks", ["dock_id", "lon", "lat"])
    rings = read_table(spark, data_dir, "districts", ["district_code", "ring"])
    return assign_points(docks, rings, "dock_id", "district_code")


def _dock_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """dock_id -> array of district codes it lies in (one small row per located dock)."""
    return docks_in_district(spark, data_dir).groupBy("dock_id").agg(
        F.array_sort(F.collect_set("district_code")).alias("districts")
    )


def area_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip rows tagged with each district they touch and whether by start or end.

    Districts are attached where the trips are read.  The rows then move once,
    to the tasks of their district, where copies meet and from where they can be
    written by district; a district with many trips is dealt over several tasks.
    """
    trips = read_table(spark, data_dir, "bike_trips")
    # Written first: the size of a stored table is known when the joins with the trips are planned.
    places = save(_dock_districts(spark, data_dir), run_dir(spark, "dock-districts"))
    tagged = trips
    for end in ("start", "end"):
        tagged = tagged.join(places.select(F.col("dock_id").alias(f"{end}_dock_id"), F.col("districts").alias(f"{end}_districts")), f"{end}_dock_id", "left")
    starts, ends = (F.coalesce(f"{end}_districts", F.array().cast("array<bigint>")) for end in ("start", "end"))
    district = F.col("district_code")
    touching = tagged.select("*", F.explode(F.array_union(starts, ends)).alias("district_code")).select(
        *trips.columns, district, F.array_contains(starts, district).alias("by_start"), F.array_contains(ends, district).alias("by_end"))
    total, districts = trips.count(), max(1, read_table(spark, data_dir, "districts").count())
    # Parts of a quarter task even out how many rows the tasks get.
    deal = F.pmod(F.xxhash64("trip_date", "start_dock_id", "end_dock_id"), F.lit(1 + 4 * total // (districts * TASK_ROWS)))
    rows = touching.withColumn("deal", deal).repartition(1 + total // TASK_ROWS, "district_code", "deal").dropDuplicates().drop("deal")
    return C.with_trip_times(rows).select(*trips.columns, "date", "hour", "district_code", "by_start", "by_end")


def area_trip_filter(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per district: rows touching it by start, by end, by either, and the trips of those rows; the rows go to ``trips``."""
    folder = folder or run_dir(spark, "area-trips")
    rows = save(area_trip_rows(spark, data_dir), f"{folder}/trips", gathered=True, district=F.col("district_code"))
    counts = rows.groupBy("district_code").agg(
        F.count_if("by_start").alias("start_rows"),
        F.count_if("by_end").alias("end_rows"),
        F.count(F.lit(1)).alias("either_rows"),
        F.sum("trip_count").alias("either_trips"),
    )
    districts = read_table(spark, data_dir, "districts", ["district_code"])
    out = districts.join(counts, "district_code", "left")
    return out.fillna(0, subset=["start_rows", "end_rows", "either_rows", "either_trips"]).select(
        "district_code",
        F.col("start_rows").cast("bigint"), F.col("end_rows").cast("bigint"),
        F.col("either_rows").cast("bigint"), F.col("either_trips").cast("bigint"),
    )


def district_bike_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pair of districts by day type, and their share of the origin's trips.

    Places outside all districts are one NULL district.  Trips are added up per
    pair of docks before districts are attached, so a busy dock is small by then.
    """
    rows = C.bike_rows(spark, data_dir).where(
        (F.col("basis") == C.BIKE_DEPARTURE) & F.col("end_dock_id").isNotNull() & F.col("date").isNotNull())
    days = rows.groupBy("start_dock_id", "end_dock_id", "date").agg(F.sum("trip_count").alias("trips"))
    pairs = C.with_rest_work(days, C.calendar_flags(spark, data_dir)).groupBy("start_dock_id", "end_dock_id", "day_type").agg(F.sum("trips").alias("trips"))
    places = docks_in_district(spark, data_dir).groupBy("dock_id").agg(F.min("district_code").alias("district"))
    for end in ("origin", "destination"):
        dock = "start_dock_id" if end == "origin" else "end_dock_id"
        pairs = pairs.join(places.select(F.col("dock_id").alias(dock), F.col("district").alias(f"{end}_district")), dock, "left")
    matrix = pairs.groupBy("origin_district", "destination_district", "day_type").agg(F.sum("trips").alias("trips")).where("trips > 0")
    of_origin = F.sum("trips").over(Window.partitionBy("origin_district", "day_type"))
    return matrix.withColumn("share", F.col("trips") / of_origin)


VIEWS = [
    ("departures", C.BIKE_DEPARTURE, "start_dock_id"),
    ("arrivals", C.BIKE_ARRIVAL, "end_dock_id"),
    ("arrivals_by_departure", C.BIKE_DEPARTURE, "end_dock_id"),
]


def dock_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and trips per dock, view and hour; a row may count in two views."""
    trips = C.bike_rows(spark, data_dir)
    views = F.array(*[
        F.when(F.col("basis") == basis, F.struct(F.lit(name).alias("view"), F.col(dock).alias("dock_id")))
        for name, basis, dock in VIEWS
    ])
    exploded = trips.select("hour", "trip_count", F.explode(views).alias("v")).where(
        F.col("v").isNotNull() & F.col("v.dock_id").isNotNull()
    )
    return exploded.groupBy(F.col("v.dock_id").alias("dock_id"), F.col("v.view").alias("view"), "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("trip_count").alias("trips")
    )


def dock_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (dock id, name) spelling with trip rows using it and whether the dock list has it."""
    raw = read_table(spark, data_dir, "bike_trips", ["start_dock_id", "start_dock_name", "end_dock_id", "end_dock_name"])
    pairs = raw.select(F.explode(F.array(
        F.struct(F.col("start_dock_id").alias("dock_id"), F.col("start_dock_name").alias("dock_name")),
        F.when(F.col("end_dock_id").isNotNull(),
               F.struct(F.col("end_dock_id").alias("dock_id"), F.col("end_dock_name").alias("dock_name"))),
    )).alias("p")).where(F.col("p").isNotNull()).select("p.*")
    used = pairs.groupBy("dock_id", "dock_name").agg(F.count(F.lit(1)).alias("trip_rows"))
    listed = read_table(spark, data_dir, "bike_docks", ["dock_id", "dock_name"]).distinct().withColumn(
        "in_docks", F.lit(True)
    )
    both = used.join(listed, ["dock_id", "dock_name"], "full")
    return both.select(
        "dock_id", "dock_name",
        F.coalesce(F.col("trip_rows"), F.lit(0)).cast("bigint").alias("trip_rows"),
        F.coalesce(F.col("in_docks"), F.lit(False)).alias("in_docks"),
    )


def dock_pair_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` origin-destination pairs by departing trips for each month.

    The rank filter on a window lets Spark insert a partial per-partition
    top-k before the shuffle, so only k candidates per month and partition move.
    """
    trips = C.bike_rows(spark, data_dir).where(
        (F.col("basis") == C.BIKE_DEPARTURE) & F.col("end_dock_id").isNotNull() & F.col("date").isNotNull()
    )
    pairs = trips.groupBy(F.trunc("date", "month").alias("month"), "start_dock_id", "end_dock_id").agg(
        F.sum("trip_count").alias("trips")
    )
    w = Window.partitionBy("month").orderBy(F.desc("trips"), "start_dock_id", "end_dock_id")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "start_dock_id", "end_dock_id", "trips")


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct (start, end) pairs used per day, relative error ``rsd``."""
    raw = read_table(spark, data_dir, "bike_trips", ["trip_date", "start_dock_id", "end_dock_id", "trip_count"])
    rows = raw.where((F.col("trip_count") > 0) & F.col("end_dock_id").isNotNull()).withColumn(
        "date", C.packed_date(F.col("trip_date"))
    ).where(F.col("date").isNotNull())
    return rows.groupBy("date").agg(
        F.approx_count_distinct(F.struct("start_dock_id", "end_dock_id"), rsd).cast("bigint").alias("approx_pairs")
    )


def dock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net (arrivals - departures) per dock and day, departure-timed rows."""
    trips = C.bike_rows(spark, data_dir).where(
        (F.col("basis") == C.BIKE_DEPARTURE) & F.col("date").isNotNull()
    )
    sides = trips.select("date", "trip_count", F.explode(F.array(
        F.struct(F.col("start_dock_id").alias("dock_id"), F.lit(True).alias("dep")),
        F.when(F.col("end_dock_id").isNotNull(), F.struct(F.col("end_dock_id").alias("dock_id"), F.lit(False).alias("dep"))),
    )).alias("s")).where(F.col("s").isNotNull())
    out = sides.groupBy(F.col("s.dock_id").alias("dock_id"), "date").agg(
        F.sum(F.when(F.col("s.dep"), F.col("trip_count")).otherwise(0)).alias("departures"),
        F.sum(F.when(~F.col("s.dep"), F.col("trip_count")).otherwise(0)).alias("arrivals"),
    )
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def bike_rental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departures per hour over the network, weekday beside weekend (holidays count as weekend)."""
    trips = C.bike_rows(spark, data_dir).where((F.col("basis") == C.BIKE_DEPARTURE) & F.col("date").isNotNull())
    per_hour = trips.groupBy("date", "hour").agg(F.sum("trip_count").alias("rentals"))
    typed = C.with_weekend_weekday(per_hour, C.calendar_flags(spark, data_dir))
    means = typed.groupBy("hour").agg(
        F.avg(F.when(F.col("day_type") == "weekday", F.col("rentals"))).alias("weekday_mean"),
        F.avg(F.when(F.col("day_type") == "weekend", F.col("rentals"))).alias("weekend_mean"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return F.broadcast(hours).join(means, "hour", "left").select("hour", "weekday_mean", "weekend_mean")


# Reference SQL (DuckDB dialect) for the jobs above, over the raw tables as views.
DOCK_HOURLY_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
v AS (
  SELECT start_dock_id AS dock_id, 'departures' AS view, slot_hhmm, trip_count FROM t WHERE basis = '출발시간'
  UNION ALL SELECT end_dock_id, 'arrivals', slot_hhmm, trip_count FROM t WHERE basis = '도착시간'
  UNION ALL SELECT end_dock_id, 'arrivals_by_departure', slot_hhmm, trip_count FROM t WHERE basis = '출발시간'
)
SELECT dock_id, view, CAST(coalesce(slot_hhmm, 0) // 100 AS INTEGER) AS hour, count(*) AS rows, sum(trip_count) AS trips
FROM v WHERE dock_id IS NOT NULL GROUP BY ALL
"""

DOCK_NAME_VARIANTS_SQL = """
WITH used AS (
  SELECT dock_id, dock_name, count(*) AS trip_rows FROM (
    SELECT start_dock_id AS dock_id, start_dock_name AS dock_name FROM bike_trips
    UNION ALL SELECT end_dock_id, end_dock_name FROM bike_trips WHERE end_dock_id IS NOT NULL
  ) GROUP BY ALL
), listed AS (SELECT DISTINCT dock_id, dock_name FROM bike_docks)
SELECT coalesce(u.dock_id, l.dock_id) AS dock_id, coalesce(u.dock_name, l.dock_name) AS dock_name,
       coalesce(u.trip_rows, 0) AS trip_rows, l.dock_id IS NOT NULL AS in_docks
FROM used u FULL JOIN listed l ON u.dock_id = l.dock_id AND u.dock_name IS NOT DISTINCT FROM l.dock_name
"""

DOCK_PAIR_TOPK_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
p AS (
  SELECT date_trunc('month', strptime(CAST(trip_date AS VARCHAR), '%Y%m%d'))::DATE AS month,
         start_dock_id, end_dock_id, sum(trip_count) AS trips
  FROM t WHERE basis = '출발시간' AND end_dock_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY trips DESC, start_dock_id, end_dock_id) AS rank FROM p
)
SELECT month, CAST(rank AS INTEGER) AS rank, start_dock_id, end_dock_id, trips FROM r WHERE rank <= 10
"""

DOCK_DAILY_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE basis = '출발시간'),
s AS (
  SELECT start_dock_id AS dock_id, trip_date, trip_count AS dep, 0 AS arr FROM t
  UNION ALL SELECT end_dock_id, trip_date, 0, trip_count FROM t WHERE end_dock_id IS NOT NULL
)
SELECT dock_id, strptime(CAST(trip_date AS VARCHAR), '%Y%m%d')::DATE AS date,
       sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM s GROUP BY ALL
"""

BIKE_RENTAL_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE basis = '출발시간'),
h AS (SELECT DISTINCT day FROM calendar_days WHERE kind = 'holiday'),
r AS (
  SELECT strptime(CAST(trip_date AS VARCHAR), '%Y%m%d')::DATE AS date, CAST(coalesce(slot_hhmm, 0) // 100 AS INTEGER) AS hour,
         sum(trip_count) AS rentals
  FROM t GROUP BY ALL
), typed AS (
  SELECT r.*, CASE WHEN isodow(date) >= 6 OR h.day IS NOT NULL THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM r LEFT JOIN h ON r.date = h.day
)
SELECT g.hour, avg(rentals) FILTER (WHERE day_type = 'weekday') AS weekday_mean,
       avg(rentals) FILTER (WHERE day_type = 'weekend') AS weekend_mean
FROM range(24) g(hour) LEFT JOIN typed ON typed.hour = g.hour GROUP BY g.hour
"""

BIKE_TRIPS_CONFORM_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT strptime(CAST(trip_date AS VARCHAR), '%Y%m%d')::DATE AS date,
       CASE basis WHEN '출발시간' THEN 'departure' WHEN '도착시간' THEN 'arrival' END AS basis,
       CAST(coalesce(slot_hhmm, 0) // 100 AS INTEGER) AS hour, start_dock_id, end_dock_id, sum(trip_count) AS trips
FROM t GROUP BY ALL
"""
