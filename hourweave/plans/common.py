"""Canonical cleaned inputs shared by the jobs.

Raw tables arrive dirty: exact repeats, drifting spellings, text-typed dates
and counts, wide hour columns.  The functions here clean each table once, in
one place, so every job sees the same rows:

* exact repeats are dropped (on the columns the source promises identify a
  row where there is such a promise, else on the whole row);
* names become join keys (station key, trimmed site);
* packed or loose dates become dates and hours become integers.

Nothing here collects data to the driver; small fixed-size tables (the
calendar) are broadcast, tables that grow with the data are left to adaptive
execution, which broadcasts them only when their measured size is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.calendar import rest_or_work, weekend_or_weekday
from hourweave.functions.dates import hour_of_slot, loose_date, packed_date, packed_month, slot_timestamp
from hourweave.functions.numbers import loose_number
from hourweave.functions.text import station_key, trim_unicode
from hourweave.sources.tables import read_table
from hourweave.sources.weather import (
    DAILY_MEASURES,
    HOURLY_MEASURES,
    daily_observations,
    hourly_observations,
    latest_per_key,
)

# Study span of the calendar-driven jobs.
SPAN_START = "2023-01-01"
SPAN_END = "2024-12-31"

# Subway slot columns and the hour each stands for: before 06 is hour 5, after 24 is hour 24.
SUBWAY_SLOTS = [("slot_before_06", 5)] + [(f"slot_{h:02d}", h) for h in range(6, 24)] + [("slot_after_24", 24)]
SUBWAY_DIRECTIONS = {"승차": "board", "하차": "alight"}
TRAFFIC_HOURS = [(f"h{h:02d}", h) for h in range(24)]
TRAFFIC_DIRECTIONS = {"유입": "in", "유출": "out"}
BUS_HOURS = list(range(24))
# Bike trip basis labels: departure-timed and arrival-timed rows.
BIKE_DEPARTURE = "출발시간"
BIKE_ARRIVAL = "도착시간"
BIKE_BASIS = {BIKE_DEPARTURE: "departure", BIKE_ARRIVAL: "arrival"}


def label_map(mapping: dict[str, str], c: Column) -> Column:
    """Dictionary lookup; unknown labels give NULL."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), c)


def span_dates(start: str = SPAN_START, end: str = SPAN_END) -> Column:
    """Array of every date of the span, for ``explode`` on a row (a generator, not a join)."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))


def sum_cols(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


# ---------------------------------------------------------------- calendar

def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed day with holiday, rally and outlier flags (repeats harmless)."""
    cal = read_table(spark, data_dir, "calendar_days", ["day", "kind"])
    return cal.groupBy(F.col("day").alias("date")).agg(
        F.bool_or(F.col("kind") == "holiday").alias("is_holiday"),
        F.bool_or(F.col("kind") == "rally").alias("is_rally"),
        F.bool_or(F.col("kind") == "outlier").alias("is_outlier"),
    )


def with_calendar(df: DataFrame, cal: DataFrame, date_col: str = "date") -> DataFrame:
    """Attach calendar flags (false when the day is not listed).  The calendar is a fixed-size table."""
    flags = F.broadcast(cal.withColumnRenamed("date", "_cal_date"))
    out = df.join(flags, F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")
    return out.fillna(False, subset=["is_holiday", "is_rally", "is_outlier"])


def with_rest_work(df: DataFrame, cal: DataFrame, date_col: str = "date", name: str = "day_type") -> DataFrame:
    out = with_calendar(df, cal, date_col)
    return out.withColumn(name, rest_or_work(F.col(date_col), F.col("is_holiday"))).drop(
        "is_holiday", "is_rally", "is_outlier"
    )


def with_weekend_weekday(df: DataFrame, cal: DataFrame, date_col: str = "date", name: str = "day_type") -> DataFrame:
    out = with_calendar(df, cal, date_col)
    return out.withColumn(name, weekend_or_weekday(F.col(date_col), F.col("is_holiday"))).drop(
        "is_holiday", "is_rally", "is_outlier"
    )


def without_outliers(df: DataFrame, cal: DataFrame, date_col: str = "date") -> DataFrame:
    outliers = F.broadcast(cal.where("is_outlier").select(F.col("date").alias("_od")))
    return df.join(outliers, F.col(date_col) == F.col("_od"), "left_anti")


# ---------------------------------------------------------------- registry

def registry(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, "site_registry").where(F.col("source") == source)


def registry_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (district_code, station_key) of registered subway stations.

    A transfer station registered once per line still counts once per district.
    """
    reg = registry(spark, data_dir, "subway")
    return reg.select("district_code", station_key(F.col("site_name")).alias("station_key")).distinct()


def registry_traffic_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = registry(spark, data_dir, "traffic")
    return reg.select("district_code", trim_unicode(F.col("site_name")).alias("site")).distinct()


def registry_lots(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Distinct (district_code, lot) of registered car parks; lot names as delivered."""
    return registry(spark, data_dir, source).select("district_code", F.col("site_name").alias("lot")).distinct()


# ---------------------------------------------------------------- subway

def subway_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subway rows with a station key.  Rows equal on (date, line, station, direction) are copies."""
    raw = read_table(spark, data_dir, "subway_counts")
    dedup = raw.dropDuplicates(["ride_date", "line", "station", "direction"])
    return dedup.withColumn("station_key", station_key(F.col("station")))


def subway_total(prefix: str = "") -> Column:
    """All 20 slots of a wide subway row added, NULL cells as 0."""
    return sum_cols([F.coalesce(F.col(prefix + c), F.lit(0)) for c, _ in SUBWAY_SLOTS])


def subway_slots_long(df: DataFrame, keep: list[str], hours: tuple[int, int] = (5, 24)) -> DataFrame:
    """Unpivot the slot columns of ``df`` into (hour, value) rows, keeping NULL cells."""
    lo, hi = hours
    pairs = [F.struct(F.lit(h).alias("hour"), F.col(c).cast("double").alias("value"))
             for c, h in SUBWAY_SLOTS if lo <= h <= hi]
    return df.select(*keep, F.inline(F.array(*pairs)))


def subway_station_daily_wide(rows: DataFrame, by_direction: bool) -> DataFrame:
    """Per station key and date (and direction label), each slot summed over lines, NULL cells as 0.

    Summing wide before unpivoting shuffles one row per station and day instead of twenty.
    """
    keys = ["station_key", "ride_date"] + (["direction"] if by_direction else [])
    aggs = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c, _ in SUBWAY_SLOTS]
    return rows.groupBy(*keys).agg(*aggs)


def subway_station_hourly(rows: DataFrame, hours: tuple[int, int] = (5, 24)) -> DataFrame:
    """(station_key, date, hour, board, alight, riders) with NULL cells as 0, lines added."""
    lo, hi = hours
    board = label_map({"승차": "board"}, F.col("direction")).isNotNull()
    alight = label_map({"하차": "alight"}, F.col("direction")).isNotNull()
    aggs = []
    for c, h in SUBWAY_SLOTS:
        if lo <= h <= hi:
            v = F.coalesce(F.col(c), F.lit(0))
            aggs.append(F.sum(F.when(board, v).otherwise(0)).alias(f"b_{h}"))
            aggs.append(F.sum(F.when(alight, v).otherwise(0)).alias(f"a_{h}"))
    wide = rows.groupBy("station_key", F.col("ride_date").alias("date")).agg(*aggs)
    pairs = [F.struct(F.lit(h).alias("hour"), F.col(f"b_{h}").alias("board"), F.col(f"a_{h}").alias("alight"))
             for c, h in SUBWAY_SLOTS if lo <= h <= hi]
    long = wide.select("station_key", "date", F.inline(F.array(*pairs)))
    return long.withColumn("riders", F.col("board") + F.col("alight"))


def district_subway_hourly(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (5, 24)) -> DataFrame:
    """(district_code, date, hour, board, alight) over each district's registered stations."""
    st = subway_station_hourly(subway_rows(spark, data_dir), hours)
    reg = registry_stations(spark, data_dir)
    joined = st.join(reg, "station_key")
    return joined.groupBy("district_code", "date", "hour").agg(
        F.sum("board").alias("board"), F.sum("alight").alias("alight")
    )


# ---------------------------------------------------------------- road traffic

def traffic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct road-traffic rows with decoded date, trimmed site and direction code.

    Rows equal on (count_date, site, direction) are copies; a site spelled with a
    trailing space is a distinct raw row that meets its twin after trimming.
    """
    raw = read_table(spark, data_dir, "road_traffic")
    dedup = raw.dropDuplicates(["count_date", "site", "direction"])
    return dedup.select(
        packed_date(F.col("count_date")).alias("date"),
        trim_unicode(F.col("site")).alias("site"),
        label_map(TRAFFIC_DIRECTIONS, F.col("direction")).alias("dir"),
        "count_date",
        F.col("site").alias("raw_site"),
        F.col("direction").alias("raw_direction"),
        *[F.col(c) for c, _ in TRAFFIC_HOURS],
    )


def traffic_total() -> Column:
    return sum_cols([F.coalesce(F.col(c), F.lit(0.0)) for c, _ in TRAFFIC_HOURS])


def traffic_site_hourly(rows: DataFrame, hours: tuple[int, int] = (0, 23), nulls_as_zero: bool = True) -> DataFrame:
    """(site, date, hour, in, out) summed over distinct rows, hours in range."""
    lo, hi = hours
    aggs = []
    for c, h in TRAFFIC_HOURS:
        if lo <= h <= hi:
            v = F.coalesce(F.col(c), F.lit(0.0)) if nulls_as_zero else F.col(c)
            aggs.append(F.sum(F.when(F.col("dir") == "in", v)).alias(f"i_{h}"))
            aggs.append(F.sum(F.when(F.col("dir") == "out", v)).alias(f"o_{h}"))
    wide = rows.where(F.col("date").isNotNull() & F.col("dir").isNotNull()).groupBy("site", "date").agg(*aggs)
    pairs = [F.struct(F.lit(h).alias("hour"), F.col(f"i_{h}").alias("in"), F.col(f"o_{h}").alias("out"))
             for c, h in TRAFFIC_HOURS if lo <= h <= hi]
    return wide.select("site", "date", F.inline(F.array(*pairs)))


def district_traffic_hourly(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """(district_code, date, hour, in, out) over each district's registered sites, NULL cells as 0."""
    st = traffic_site_hourly(traffic_rows(spark, data_dir), hours)
    st = st.fillna(0.0, subset=["in", "out"])
    joined = st.join(registry_traffic_sites(spark, data_dir), "site")
    return joined.groupBy("district_code", "date", "hour").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))


# ---------------------------------------------------------------- bus

def bus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "bus_monthly")
    dedup = raw.dropDuplicates(["stop_name", "use_month"])
    return dedup.withColumn("month", packed_month(F.col("use_month"))).withColumn(
        "stop", trim_unicode(F.col("stop_name"))
    )


# ---------------------------------------------------------------- car parks, hourly gate log

def parking_gate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gate-log rows with the parsed slot date and hour (NULL when unreadable)."""
    raw = read_table(spark, data_dir, "parking_hourly")
    return parse_gate_rows(raw.dropDuplicates())


def parse_gate_rows(raw: DataFrame) -> DataFrame:
    ts = slot_timestamp(F.col("slot_text"))
    return raw.withColumn("_ts", ts).withColumn("date", F.to_date("_ts")).withColumn(
        "hour", F.hour("_ts")
    ).drop("_ts")


def rollup_gate_rows(gates: DataFrame) -> DataFrame:
    """One row per lot, date and hour: largest capacity, added counts (NULL as 0), gate rows."""
    return gates.where(F.col("date").isNotNull()).groupBy("lot", "date", "hour").agg(
        F.max("capacity").alias("capacity"),
        F.sum(F.coalesce(F.col("cars_in"), F.lit(0))).alias("cars_in"),
        F.sum(F.coalesce(F.col("cars_out"), F.lit(0))).alias("cars_out"),
        F.count(F.lit(1)).alias("gate_rows"),
    )


def parking_hourly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_gate_rows(parking_gate_rows(spark, data_dir))


def district_parking_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, date, hour, cars_in, cars_out) over each district's registered hourly lots."""
    cells = parking_hourly_cells(spark, data_dir)
    joined = cells.join(registry_lots(spark, data_dir, "parking_hourly"), "lot")
    return joined.groupBy("district_code", "date", "hour").agg(
        F.sum("cars_in").alias("cars_in"), F.sum("cars_out").alias("cars_out")
    )


# ---------------------------------------------------------------- car parks, daily exports

def parking_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily export rows with dates and counts read; re-exported copies (equal but for the file) once."""
    raw = read_table(spark, data_dir, "parking_daily")
    dedup = raw.dropDuplicates(["usage_date", "district_code", "lot", "cars_text", "usage_time"])
    return dedup.withColumn("date", loose_date(F.col("usage_date"))).withColumn(
        "cars", loose_number(F.col("cars_text")).cast("bigint")
    )


def district_daily_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, date, parking) cars per district and day; NULL districts, dates and cars left out."""
    rows = parking_daily_rows(spark, data_dir).where(
        F.col("date").isNotNull() & F.col("district_code").isNotNull() & F.col("cars").isNotNull()
    )
    return rows.groupBy("district_code", "date").agg(F.sum("cars").alias("parking"))


# ---------------------------------------------------------------- bikes

def with_trip_times(trips: DataFrame) -> DataFrame:
    """Trip rows with the decoded date and hour."""
    return trips.withColumn("date", packed_date(F.col("trip_date"))).withColumn("hour", hour_of_slot(F.col("slot_hhmm")))


def bike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bike trip rows with decoded date and hour.

    Few rows repeat, so they are dealt out before copies are dropped, by columns
    that later groupings by date and docks share: those need no further shuffle.
    """
    raw = with_trip_times(read_table(spark, data_dir, "bike_trips"))
    return raw.repartition("date", "start_dock_id", "end_dock_id").dropDuplicates()


# ---------------------------------------------------------------- weather

def hourly_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, ts, measures..., response_id, fetched_at), latest fetch per location and hour."""
    obs = hourly_observations(read_table(spark, data_dir, "weather_responses"))
    return latest_per_key(obs, ["location", "ts"], HOURLY_MEASURES)


def daily_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = daily_observations(read_table(spark, data_dir, "weather_responses"))
    return latest_per_key(obs, ["location", "date"], DAILY_MEASURES)
