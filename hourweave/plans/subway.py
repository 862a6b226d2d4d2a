"""Subway ridership jobs: name audits, station extracts, profiles and busiest hours.

Station rows are summed wide (twenty slot columns) per station key and day
before any unpivot, so shuffles carry one row per station-day.  Medians are
exact and interpolated (Spark's ``median``, which combines value counts
map-side); the approximate variants use ``percentile_approx`` sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.functions.text import station_key
from hourweave.plans import common as C
from hourweave.sources.scratch import materialize, run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings behind each station key, with row counts and first and last dates (repeats included)."""
    raw = read_table(spark, data_dir, "subway_counts", ["station", "ride_date"])
    return raw.groupBy(station_key(F.col("station")).alias("station_key"), F.col("station").alias("raw_station")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ride_date").alias("first_date"), F.max("ride_date").alias("last_date")
    )


def requested_stations_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each registered station: does the ridership table have its key on its line?

    Fails naming the districts that have no station in the table at all.
    """
    presence = materialize(station_presence(spark, data_dir))
    check_stations_present(presence)
    return presence


def station_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = read_table(spark, data_dir, "subway_counts", ["station", "line"]).select(
        station_key(F.col("station")).alias("station_key"), "line"
    ).distinct().withColumn("present", F.lit(True))
    reg = C.registry(spark, data_dir, "subway").withColumn("station_key", station_key(F.col("site_name")))
    out = reg.join(seen, ["station_key", "line"], "left")
    return out.select(
        "site_id", "district_code", "site_name", "line", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def check_stations_present(presence: DataFrame) -> None:
    """Fail naming every district none of whose registered stations occurs in the data."""
    missing = presence.groupBy("district_code").agg(F.bool_or("present").alias("any_present")).where(
        ~F.col("any_present")
    )
    bad = sorted(r.district_code for r in missing.select("district_code").collect())
    if bad:
        raise ValueError(f"no registered station occurs in the ridership data for districts {bad}")


def station_extract(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily riders per station key, line and direction label by year, all 20 slots added."""
    folder = folder or run_dir(spark, "station-extract")
    rows = C.subway_rows(spark, data_dir)
    riders = rows.groupBy("station_key", "ride_date", "line", "direction").agg(F.sum(C.subway_total()).alias("riders"))
    return save(riders, f"{folder}/table", year=F.year("ride_date"))


def station_peak_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest station-hours, boardings and alightings added (a global top-k, merged per partition)."""
    hourly = C.subway_station_hourly(C.subway_rows(spark, data_dir))
    top = hourly.orderBy(F.desc("riders"), "station_key", "date", "hour").limit(k)
    # The window runs over the k rows left after the limit, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("riders"), "station_key", "date", "hour")))
    return ranked.select(
        F.col("rank").cast("int"), "station_key", F.col("date").alias("ride_date"), "hour", F.col("riders").cast("bigint")
    )


def approx_station_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of daily riders per station key (sketch, rank error 1/accuracy)."""
    rows = C.subway_rows(spark, data_dir)
    daily = rows.groupBy("station_key", "ride_date").agg(F.sum(C.subway_total()).alias("riders"))
    q = daily.groupBy("station_key").agg(
        F.percentile_approx("riders", [0.5, 0.9, 0.99], accuracy).alias("q"), F.count(F.lit(1)).alias("days")
    )
    return q.select(
        "station_key",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"), "days",
    )


def _typed_station_hourly(spark: SparkSession, data_dir: str, hours=(5, 24)) -> DataFrame:
    hourly = C.subway_station_hourly(C.subway_rows(spark, data_dir), hours)
    return C.with_rest_work(hourly, C.calendar_flags(spark, data_dir))


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per station key, day type and slot hour over the dates the station has rows."""
    typed = _typed_station_hourly(spark, data_dir)
    return typed.groupBy("station_key", "day_type", "hour").agg(F.avg("riders").alias("mean_riders"))


def peak_direction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over dates of the busier direction per station key, day type and hour 6-23."""
    typed = _typed_station_hourly(spark, data_dir, (6, 23))
    peak = F.greatest("board", "alight")
    return typed.groupBy("station_key", "day_type", "hour").agg(F.median(peak).alias("value"))


def approx_profile_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median riders per station key, day type and hour from a quantile sketch."""
    typed = _typed_station_hourly(spark, data_dir)
    return typed.groupBy("station_key", "day_type", "hour").agg(
        F.percentile_approx("riders", 0.5, accuracy).cast("double").alias("value")
    )


# Reference SQL (DuckDB dialect).  The station key removes bracketed text, all
# Unicode white space (\s plus the \p{Z} separators) and every station suffix.
STATION_KEY_SQL = "replace(regexp_replace(regexp_replace({c}, '\\([^)]*\\)|\\[[^\\]]*\\]|（[^）]*）', '', 'g'), '[\\s\\p{{Z}}]+', '', 'g'), '역', '')"

_SLOTS_SQL = " + ".join(
    ["coalesce(slot_before_06, 0)"] + [f"coalesce(slot_{h:02d}, 0)" for h in range(6, 24)] + ["coalesce(slot_after_24, 0)"]
)

STATION_NAME_VARIANTS_SQL = f"""
SELECT {STATION_KEY_SQL.format(c='station')} AS station_key, station AS raw_station, count(*) AS rows,
       min(ride_date) AS first_date, max(ride_date) AS last_date
FROM subway_counts GROUP BY ALL
"""

STATION_EXTRACT_SQL = f"""
SELECT {STATION_KEY_SQL.format(c='station')} AS station_key, ride_date, line, direction, sum({_SLOTS_SQL}) AS riders
FROM (SELECT DISTINCT * FROM subway_counts) GROUP BY ALL
"""

_HOURLY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subway_counts),
k AS (
  SELECT {STATION_KEY_SQL.format(c='station')} AS station_key, ride_date, direction, * EXCLUDE (station, ride_date, direction, line) FROM s
), u AS (
  SELECT * FROM k UNPIVOT INCLUDE NULLS (v FOR slot IN (COLUMNS('^slot_')))
), h AS (
  SELECT station_key, ride_date, CASE slot WHEN 'slot_before_06' THEN 5 WHEN 'slot_after_24' THEN 24
         ELSE CAST(substr(slot, 6) AS INTEGER) END AS hour,
         sum(CASE WHEN direction = '승차' THEN coalesce(v, 0) ELSE 0 END) AS board,
         sum(CASE WHEN direction = '하차' THEN coalesce(v, 0) ELSE 0 END) AS alight
  FROM u GROUP BY ALL
)
"""

STATION_PEAK_TOPK_SQL = _HOURLY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY board + alight DESC, station_key, ride_date, hour) AS INTEGER) AS rank,
       station_key, ride_date, hour, CAST(board + alight AS BIGINT) AS riders
FROM h ORDER BY rank LIMIT 20
"""

_TYPED_SQL = """, hol AS (SELECT DISTINCT day FROM calendar_days WHERE kind = 'holiday'),
t AS (SELECT h.*, CASE WHEN isodow(ride_date) >= 6 OR hol.day IS NOT NULL THEN 'rest' ELSE 'work' END AS day_type
      FROM h LEFT JOIN hol ON h.ride_date = hol.day)
"""

STATION_PROFILES_SQL = _HOURLY_SQL + _TYPED_SQL + """
SELECT station_key, day_type, hour, avg(board + alight) AS mean_riders FROM t GROUP BY ALL
"""

PEAK_DIRECTION_PROFILE_SQL = _HOURLY_SQL + _TYPED_SQL + """
SELECT station_key, day_type, hour, median(greatest(board, alight)) AS value FROM t WHERE hour BETWEEN 6 AND 23 GROUP BY ALL
"""
