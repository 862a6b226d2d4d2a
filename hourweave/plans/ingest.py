"""Ingest jobs: wide, dirty raw tables to long, typed, de-duplicated tables.

Each job writes its clean table, laid out by the dates its readers prune on, and
returns it; rows it cannot read go to a ``quarantine`` table beside it instead of
being silently dropped.  ``folder`` is where both go: a run with the same folder
replaces the tables of the run before, and without one every run gets a folder
of its own under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.plans import common as C
from hourweave.plans.reference_sql import PACKED_DATE, PARKING_CELLS, PARKING_DAILY_ROWS, TRIM
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table

# ---------------------------------------------------------------- subway


def _subway_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.subway_rows(spark, data_dir)
    return rows.withColumn("dir", C.label_map(C.SUBWAY_DIRECTIONS, F.col("direction")))


def subway_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hourly subway flows: 20 rows per distinct source row (hours 5, 6-23, 24), NULL cells kept."""
    rows = _subway_labelled(spark, data_dir).where(F.col("dir").isNotNull())
    long = C.subway_slots_long(
        rows, ["ride_date", "line", "station_key", F.col("station").alias("raw_station"), F.col("dir").alias("direction")]
    )
    return long.select("ride_date", "line", "station_key", "raw_station", "direction", "hour", "value")


def subway_flows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose direction label is neither board nor alight."""
    return _subway_labelled(spark, data_dir).where(F.col("dir").isNull()).drop("dir")


# ---------------------------------------------------------------- road traffic


def traffic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hourly road traffic per (date, trimmed site, direction, hour 0-23).

    Distinct rows that meet after trimming are added hour by hour; a value is
    NULL only when every contributing cell is NULL.  Summing wide first keeps
    the shuffle at one row per site and day.
    """
    rows = C.traffic_rows(spark, data_dir).where(F.col("date").isNotNull() & F.col("dir").isNotNull())
    wide = rows.groupBy("date", "site", F.col("dir").alias("direction")).agg(
        *[F.sum(c).alias(c) for c, _ in C.TRAFFIC_HOURS]
    )
    pairs = [F.struct(F.lit(h).alias("hour"), F.col(c).alias("value")) for c, h in C.TRAFFIC_HOURS]
    return wide.select("date", "site", "direction", F.inline(F.array(*pairs)))


def traffic_flows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.traffic_rows(spark, data_dir)
    bad = rows.where(F.col("date").isNull() | F.col("dir").isNull())
    return bad.withColumn(
        "reason", F.when(F.col("date").isNull(), "invalid date").otherwise("unknown direction")
    )


# ---------------------------------------------------------------- bus


def bus_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long monthly bus riders per (month, trimmed stop, hour 0-23) with board and alight."""
    rows = C.bus_rows(spark, data_dir).where(F.col("month").isNotNull())
    cols = [f"board_{h:02d}" for h in C.BUS_HOURS] + [f"alight_{h:02d}" for h in C.BUS_HOURS]
    wide = rows.groupBy("month", "stop").agg(*[F.sum(c).alias(c) for c in cols])
    pairs = [
        F.struct(F.lit(h).alias("hour"), F.col(f"board_{h:02d}").alias("board"), F.col(f"alight_{h:02d}").alias("alight"))
        for h in C.BUS_HOURS
    ]
    return wide.select("month", "stop", F.inline(F.array(*pairs)))


def bus_flows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bus_rows(spark, data_dir).where(F.col("month").isNull())


# ---------------------------------------------------------------- union of flows


def all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subway, road-traffic and bus flows in one long table tagged by source."""
    subway = subway_flows(spark, data_dir).select(
        F.lit("subway").alias("source"), F.col("station_key").alias("site"), "line",
        F.col("ride_date").alias("date"), "hour", "direction", "value",
    )
    traffic = traffic_flows(spark, data_dir).select(
        F.lit("traffic").alias("source"), "site", F.lit(None).cast("string").alias("line"),
        "date", "hour", "direction", "value",
    )
    bus = bus_flows(spark, data_dir)
    bus_long = bus.select(
        "month", "stop", "hour",
        F.inline(F.array(
            F.struct(F.lit("board").alias("direction"), F.col("board").alias("value")),
            F.struct(F.lit("alight").alias("direction"), F.col("alight").alias("value")),
        )),
    ).select(
        F.lit("bus").alias("source"), F.col("stop").alias("site"), F.lit(None).cast("string").alias("line"),
        F.col("month").alias("date"), "hour", "direction", "value",
    )
    return subway.unionByName(traffic).unionByName(bus_long)


# ---------------------------------------------------------------- car parks


def parking_hourly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parking_gate_rows(spark, data_dir).where(F.col("date").isNull()).drop("date", "hour")


def merge_parking_hourly(spark: SparkSession, gate_rows: DataFrame, store_path: str, table_path: str) -> DataFrame:
    """Upsert new gate rows (for instance late-logged ones) into the hourly table.

    ``store_path`` keeps the distinct parsed gate rows by month; new
    rows already in the store are ignored, so re-applying a batch after a stop
    never double counts.  The hourly cells of every touched month are rebuilt
    from the store and its partition replaced in ``table_path``.
    """
    from hourweave.streaming.upsert import upsert_by_date

    return upsert_by_date(
        spark, C.parse_gate_rows(gate_rows.dropDuplicates()).where(F.col("date").isNotNull()),
        store_path, table_path, rollup_cells,
    )


def rollup_cells(gates: DataFrame) -> DataFrame:
    return C.rollup_gate_rows(gates).select("lot", "date", "hour", "capacity", "cars_in", "cars_out", "gate_rows")


def parking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lot and date of the daily exports; re-exported copies once, unreadable dates out."""
    rows = C.parking_daily_rows(spark, data_dir).where(F.col("date").isNotNull())
    return rows.groupBy("lot", "date").agg(
        F.min("district_code").alias("district_code"),
        F.sum("cars").alias("cars"),
        F.sum("usage_time").alias("usage_time"),
        F.count(F.lit(1)).alias("rows"),
    )


def parking_daily_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parking_daily_rows(spark, data_dir).where(F.col("date").isNull())


# ---------------------------------------------------------------- bikes


def bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (date, basis, hour, start dock, end dock); a NULL end dock is its own group."""
    rows = C.bike_rows(spark, data_dir).where(F.col("date").isNotNull())
    return rows.groupBy(
        "date",
        C.label_map(C.BIKE_BASIS, F.col("basis")).alias("basis"),
        "hour",
        "start_dock_id",
        "end_dock_id",
    ).agg(F.sum("trip_count").alias("trips"))


def bike_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bike_rows(spark, data_dir).where(F.col("date").isNull())


# ---------------------------------------------------------------- jobs


def subway_flows_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Long hourly subway flows by year and month; rows with unknown direction labels are quarantined."""
    folder = folder or run_dir(spark, "subway-flows")
    save(subway_flows_quarantine(spark, data_dir), f"{folder}/quarantine")
    return save(subway_flows(spark, data_dir), f"{folder}/table", year=F.year("ride_date"), month=F.month("ride_date"))


def traffic_flows_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Long hourly road traffic by year; rows with invalid dates or unknown directions are quarantined."""
    folder = folder or run_dir(spark, "traffic-flows")
    save(traffic_flows_quarantine(spark, data_dir), f"{folder}/quarantine")
    return save(traffic_flows(spark, data_dir), f"{folder}/table", year=F.year("date"))


def bus_flows_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Long monthly bus riders by year; rows with invalid months are quarantined."""
    folder = folder or run_dir(spark, "bus-flows")
    save(bus_flows_quarantine(spark, data_dir), f"{folder}/quarantine")
    return save(bus_flows(spark, data_dir), f"{folder}/table", year=F.year("month"))


def flows_union(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Subway, road-traffic and bus flows in one long table by source and year."""
    folder = folder or run_dir(spark, "all-flows")
    return save(all_flows(spark, data_dir), f"{folder}/table", source=F.col("source"), year=F.year("date"))


def parking_hourly_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per lot, date and hour of the gate log; unreadable times are quarantined.

    With a folder that already holds cells, gate rows it hasn't seen are merged
    into them and known ones change nothing, whenever the run before stopped.
    """
    folder = folder or run_dir(spark, "parking-hourly")
    save(parking_hourly_quarantine(spark, data_dir), f"{folder}/quarantine")
    gates = read_table(spark, data_dir, "parking_hourly")
    return merge_parking_hourly(spark, gates, f"{folder}/store", f"{folder}/table")


def parking_daily_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per lot and date of the daily exports by year; rows with unreadable dates are quarantined."""
    folder = folder or run_dir(spark, "parking-daily")
    save(parking_daily_quarantine(spark, data_dir), f"{folder}/quarantine")
    return save(parking_daily(spark, data_dir), f"{folder}/table", year=F.year("date"))


def bike_trips_conform(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Trips per date, basis, hour and pair of docks by month; rows with invalid dates are quarantined."""
    folder = folder or run_dir(spark, "bike-trips")
    save(bike_trips_quarantine(spark, data_dir), f"{folder}/quarantine")
    return save(bike_trips(spark, data_dir), f"{folder}/table", month=F.date_format("date", "yyyy-MM"))


# Reference SQL (DuckDB dialect).

PARKING_HOURLY_INGEST_SQL = f"WITH {PARKING_CELLS.strip()} SELECT * FROM cells"

PARKING_DAILY_INGEST_SQL = f"""
WITH {PARKING_DAILY_ROWS.strip()}
SELECT lot, date, min(district_code) AS district_code, sum(cars) AS cars, sum(usage_time) AS usage_time, count(*) AS rows
FROM pd_rows WHERE date IS NOT NULL GROUP BY lot, date
"""

TRAFFIC_FLOWS_INGEST_SQL = f"""
WITH t AS (
  SELECT {PACKED_DATE.format(c='count_date')} AS date, {TRIM.format(c='site')} AS site,
         CASE direction WHEN '유입' THEN 'in' WHEN '유출' THEN 'out' END AS direction, * EXCLUDE (count_date, site, direction)
  FROM (SELECT DISTINCT * FROM road_traffic)
), u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^h\\d\\d$'))))
SELECT date, site, direction, CAST(substr(col, 2) AS INTEGER) AS hour, sum(v) AS value
FROM u WHERE date IS NOT NULL AND direction IS NOT NULL GROUP BY ALL
"""

BUS_FLOWS_INGEST_SQL = f"""
WITH b AS (
  SELECT CASE WHEN regexp_full_match(CAST(use_month AS VARCHAR), '\\d{{6}}')
              THEN CAST(try_strptime(CAST(use_month AS VARCHAR) || '01', '%Y%m%d') AS DATE) END AS month,
         {TRIM.format(c='stop_name')} AS stop, * EXCLUDE (use_month, stop_name)
  FROM (SELECT DISTINCT * FROM bus_monthly)
), u AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^(board|alight)_'))))
SELECT month, stop, CAST(right(col, 2) AS INTEGER) AS hour,
       sum(v) FILTER (WHERE col LIKE 'board%') AS board, sum(v) FILTER (WHERE col LIKE 'alight%') AS alight
FROM u WHERE month IS NOT NULL GROUP BY ALL
"""
