"""Car-park jobs: free spaces, day-type profiles, year-on-year scaling and daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.functions.calendar import WEEKDAY_NAMES, weekday_name, weekend_or_weekday
from hourweave.functions.text import station_key, trim_unicode
from hourweave.operators.occupancy import bounded_days, free_bounded, free_cumulative, full_periods
from hourweave.operators.scaling import minmax_over
from hourweave.operators.stats import pearson_over
from hourweave.plans import common as C
from hourweave.plans.reference_sql import HOLIDAYS, PACKED_DATE, PARKING_CELLS, PARKING_DAILY_ROWS, SLOT_TS, TRIM
from hourweave.plans.subway import STATION_KEY_SQL
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table


def free_spaces_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free spaces per lot and hour: capacity plus the day's running (out - in), clipped afterwards."""
    cells = C.parking_hourly_cells(spark, data_dir)
    return free_cumulative(cells).select("lot", "date", "hour", "free")


def free_share_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free share per lot and hour 7-23, full at 07:00 and clipped at every step."""
    return free_bounded(C.parking_hourly_cells(spark, data_dir))


def full_car_park_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each car park was full: every unbroken run of hours without a free space, and the cars that still entered."""
    return full_periods(bounded_days(C.parking_hourly_cells(spark, data_dir), beside=("cars_in",)))


def district_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars, usage time, source rows and reporting car parks per district and date of the daily exports.

    Copies are dropped once dates and counts are read, so a row exported again
    with another date format still counts once.
    """
    rows = C.parking_daily_rows(spark, data_dir).where(
        F.col("date").isNotNull() & F.col("cars").isNotNull() & F.col("district_code").isNotNull()
    ).dropDuplicates(["date", "district_code", "lot", "cars", "usage_time"])
    return rows.groupBy("district_code", "date").agg(
        F.sum("cars").alias("cars"), F.coalesce(F.sum("usage_time"), F.lit(0.0)).alias("usage_time"),
        F.count("*").alias("source_rows"), F.count_distinct(trim_unicode(F.col("lot"))).alias("lots"),
    )


def stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median net arrivals (in - out) per lot, day type and hour over the dates having that hour."""
    cells = C.with_rest_work(C.parking_hourly_cells(spark, data_dir), C.calendar_flags(spark, data_dir))
    return cells.groupBy("lot", "day_type", "hour").agg(F.median(F.col("cars_in") - F.col("cars_out")).alias("value"))


MEASURES = ["cars_in", "cars_out", "free"]


def availability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median in, out and free curves per lot for 'work', 'rest' and each weekday, scaled together.

    Each lot-day row is counted in its day-type group and its weekday group
    (an ``explode`` of two labels), so one aggregation builds all nine curves.
    """
    cells = free_cumulative(C.parking_hourly_cells(spark, data_dir))
    typed = C.with_rest_work(cells, C.calendar_flags(spark, data_dir))
    grouped = typed.select(
        "lot", "hour", *MEASURES, F.explode(F.array(F.col("day_type"), weekday_name(F.col("date")))).alias("group")
    )
    long = grouped.select(
        "lot", "hour", "group",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES])),
    )
    med = long.groupBy("lot", "measure", "group", "hour").agg(F.median("v").alias("median"))
    # The work curve and the correlations are windows over one lot's curves
    # (at most 9 x 24 rows), so the fact rows are read and shuffled once.
    scaled = minmax_over(med, ["lot", "measure"], "median", "scaled")
    work = F.max(F.when(F.col("group") == "work", F.col("median"))).over(Window.partitionBy("lot", "measure", "hour"))
    with_work = scaled.withColumn("_work", work)
    r = pearson_over(F.col("median"), F.col("_work"), Window.partitionBy("lot", "measure", "group"))
    corr = F.when(F.col("group").isin(WEEKDAY_NAMES), r)
    return with_work.select("lot", "measure", "group", "hour", "median", "scaled", corr.alias("corr_to_work"))


def profile_scaled_to_prior_year(spark: SparkSession, data_dir: str, year: int = 2024, prior: int = 2023) -> DataFrame:
    """A lot's median inflow curve of ``year`` scaled with the range of its ``prior`` curve (may leave [0, 1])."""
    cells = C.with_rest_work(C.parking_hourly_cells(spark, data_dir), C.calendar_flags(spark, data_dir))
    cells = cells.where(F.col("date").between(f"{prior}-01-01", f"{year}-12-31"))
    med = cells.groupBy("lot", "day_type", F.year("date").alias("year"), "hour").agg(
        F.median("cars_in").alias("median")
    )
    # The prior-year range is a window over one lot's curves (two years x 24 hours).
    w = Window.partitionBy("lot", "day_type")
    prior_median = F.when(F.col("year") == prior, F.col("median"))
    ranged = med.withColumn("lo", F.min(prior_median).over(w)).withColumn("hi", F.max(prior_median).over(w))
    cur = ranged.where(F.col("year") == year)
    value = F.when(F.col("hi") != F.col("lo"), (F.col("median") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return cur.select("lot", "day_type", "hour", F.col("median").alias("median_2024"), value.alias("value"))


def parking_daily_by_year(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Cleaned daily car-park rows with a weekday/weekend label (holidays count as weekend) and year."""
    rows = C.parking_daily_rows(spark, data_dir).where(F.col("date").isNotNull() & F.col("district_code").isNotNull())
    typed = C.with_calendar(rows, C.calendar_flags(spark, data_dir))
    labelled = typed.select(
        "date", "district_code", "lot", "cars", "usage_time",
        weekend_or_weekday(F.col("date"), F.col("is_holiday")).alias("day_type"),
        F.year("date").alias("year"),
    )
    return save(labelled, f"{folder or run_dir(spark, 'parking-by-year')}/table", year=F.col("year"))


def date_coverage_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates each site covers, per source, day type and weekday."""
    subway = read_table(spark, data_dir, "subway_counts", ["station", "ride_date"]).select(
        F.lit("subway").alias("source"), station_key(F.col("station")).alias("site"), F.col("ride_date").alias("date")
    )
    traffic = C.traffic_rows(spark, data_dir).select(F.lit("traffic").alias("source"), "site", "date")
    parking = C.parse_gate_rows(read_table(spark, data_dir, "parking_hourly", ["lot", "slot_text"])).select(
        F.lit("parking_hourly").alias("source"), F.col("lot").alias("site"), "date"
    )
    dates = subway.unionByName(traffic).unionByName(parking).where(F.col("date").isNotNull()).distinct()
    typed = C.with_rest_work(dates, C.calendar_flags(spark, data_dir))
    return typed.groupBy("source", "site", "day_type", F.weekday("date").alias("weekday_num")).agg(
        F.count(F.lit(1)).alias("days")
    )


# Reference SQL (DuckDB dialect).
STAY_PROFILE_SQL = f"""
WITH {PARKING_CELLS.strip()}, {HOLIDAYS}
SELECT lot, CASE WHEN isodow(date) >= 6 OR hol.day IS NOT NULL THEN 'rest' ELSE 'work' END AS day_type, hour,
       median(cars_in - cars_out) AS value
FROM cells LEFT JOIN hol ON cells.date = hol.day GROUP BY ALL
"""

FREE_SPACES_CUMULATIVE_SQL = f"""
WITH {PARKING_CELLS.strip()},
cap AS (SELECT lot, arg_min(capacity, date + INTERVAL (hour) HOUR) AS c FROM cells WHERE capacity IS NOT NULL GROUP BY lot)
SELECT cells.lot, date, hour,
       CAST(least(c, greatest(0, c + sum(cars_out - cars_in) OVER (PARTITION BY cells.lot, date ORDER BY hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) AS BIGINT) AS free
FROM cells LEFT JOIN cap ON cells.lot = cap.lot
"""

PARKING_DAILY_BY_YEAR_SQL = f"""
WITH {PARKING_DAILY_ROWS.strip()}, {HOLIDAYS}
SELECT date, district_code, lot, cars, usage_time,
       CASE WHEN isodow(date) >= 6 OR hol.day IS NOT NULL THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(year(date) AS INTEGER) AS year
FROM pd_rows LEFT JOIN hol ON pd_rows.date = hol.day
WHERE date IS NOT NULL AND district_code IS NOT NULL
"""

DATE_COVERAGE_BY_DAY_TYPE_SQL = f"""
WITH {HOLIDAYS}, d AS (
  SELECT 'subway' AS source, {STATION_KEY_SQL.format(c='station')} AS site, ride_date AS date FROM subway_counts
  UNION
  SELECT 'traffic', {TRIM.format(c='site')}, {PACKED_DATE.format(c='count_date')} FROM road_traffic
  UNION
  SELECT 'parking_hourly', lot, CAST({SLOT_TS.format(c='slot_text')} AS DATE) FROM parking_hourly
)
SELECT source, site, CASE WHEN isodow(date) >= 6 OR hol.day IS NOT NULL THEN 'rest' ELSE 'work' END AS day_type,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday_num, count(*) AS days
FROM d LEFT JOIN hol ON d.date = hol.day WHERE date IS NOT NULL GROUP BY ALL
"""

_FREE = f"""
{PARKING_CELLS.strip()}, r AS (
  SELECT lot, date, hour, cars_in, cars_out, row_number() OVER (PARTITION BY lot, date ORDER BY hour) AS rn,
         first_value(capacity) OVER (PARTITION BY lot, date ORDER BY hour
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cap
  FROM cells WHERE hour BETWEEN 7 AND 23
), f AS (
  SELECT lot, date, hour, cars_in, rn, cap,
         CASE WHEN cap IS NULL THEN NULL WHEN hour = 7 THEN cap ELSE least(cap, greatest(0, cap + cars_out - cars_in)) END AS free
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.lot, r.date, r.hour, r.cars_in, r.rn, r.cap,
         CASE WHEN r.cap IS NOT NULL THEN least(r.cap, greatest(0, f.free + r.cars_out - r.cars_in)) END
  FROM f JOIN r ON r.lot = f.lot AND r.date = f.date AND r.rn = f.rn + 1
)"""

FREE_SHARE_BOUNDED_SQL = f"""
WITH RECURSIVE {_FREE.strip()}
SELECT lot, date, hour, CAST(free AS BIGINT) AS free,
       CASE WHEN cap IS NULL OR cap = 0 THEN 0.0 ELSE free / cap END AS free_share
FROM f
"""

FULL_CAR_PARK_PERIODS_SQL = f"""
WITH RECURSIVE {_FREE.strip()}, runs AS (
  SELECT lot, date, hour, cars_in, hour - row_number() OVER (PARTITION BY lot, date ORDER BY hour) AS run FROM f WHERE cap > 0 AND free = 0
)
SELECT lot, date, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS hours, CAST(sum(cars_in) AS BIGINT) AS cars_in
FROM runs GROUP BY lot, date, run
"""

DISTRICT_DAILY_USAGE_SQL = f"""
WITH {PARKING_DAILY_ROWS.strip()}
SELECT district_code, date, CAST(sum(cars) AS BIGINT) AS cars, coalesce(sum(usage_time), 0) AS usage_time, count(*) AS source_rows,
       count(DISTINCT {TRIM.format(c='lot')}) AS lots
FROM (SELECT DISTINCT * FROM pd_rows) WHERE date IS NOT NULL AND cars IS NOT NULL AND district_code IS NOT NULL GROUP BY ALL
"""
