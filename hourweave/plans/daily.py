"""Daily comparisons of mobility signals with car-park usage, per district.

Each district's daily series comes from its registered sites; the series are
joined on date (only shared dates count), summed by weekday, scaled within the
district, and correlated.  All joins are on (district, date) keys of
pre-aggregated daily tables, never on raw rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.functions.dates import loose_date
from hourweave.functions.text import station_key, trim_unicode
from hourweave.functions.weather import WET_CODES_WIDE, class_3, regroup
from hourweave.operators.checks import Checks, copies
from hourweave.operators.scaling import minmax_over
from hourweave.operators.stats import pearson, pearson_over
from hourweave.plans import common as C
from hourweave.plans.reference_sql import LOOSE_DATE, PACKED_DATE, PARKING_CELLS, PARKING_DAILY_ROWS, SLOT_TS, TRIM
from hourweave.plans.subway import STATION_KEY_SQL
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table

log = logging.getLogger(__name__)

# --------------------------------------------------------------- daily series


def district_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, date, traffic): all hours and directions of registered sites, NULL cells as 0."""
    rows = C.traffic_rows(spark, data_dir).where(F.col("date").isNotNull())
    per_site = rows.groupBy("site", "date").agg(F.sum(C.traffic_total()).alias("traffic"))
    joined = per_site.join(C.registry_traffic_sites(spark, data_dir), "site")
    return joined.groupBy("district_code", "date").agg(F.sum("traffic").alias("traffic"))


def district_daily_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, date, subway): all slots, directions and lines of registered station keys."""
    rows = C.subway_rows(spark, data_dir)
    per_station = rows.groupBy("station_key", F.col("ride_date").alias("date")).agg(
        F.sum(C.subway_total()).alias("subway")
    )
    joined = per_station.join(C.registry_stations(spark, data_dir), "station_key")
    return joined.groupBy("district_code", "date").agg(F.sum("subway").alias("subway"))


def daily_overlap(signal: DataFrame, name: str, parking: DataFrame) -> DataFrame:
    """Shared dates of a district signal and daily car-park usage, with the weekday."""
    j = signal.join(parking, ["district_code", "date"])
    return j.select("district_code", "date", name, "parking", F.weekday("date").alias("weekday_num"))


def _weekday_compare(overlap: DataFrame, name: str) -> DataFrame:
    sums = overlap.groupBy("district_code", "weekday_num").agg(
        F.sum(name).alias(f"{name}_sum"), F.sum("parking").alias("parking_sum"), F.count(F.lit(1)).alias("days")
    )
    sums = minmax_over(sums, ["district_code"], f"{name}_sum", f"{name}_scaled")
    return minmax_over(sums, ["district_code"], "parking_sum", "parking_scaled")


def traffic_vs_parking_by_weekday(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Weekday sums of road traffic and car-park usage over shared dates, each scaled 0-1 per district.

    The shared dates go to ``overlap``, span dates that either source lacks to ``missing``.
    """
    folder = folder or run_dir(spark, "traffic-vs-parking")
    traffic = save(district_daily_traffic(spark, data_dir), f"{folder}/traffic")
    parking = save(C.district_daily_parking(spark, data_dir), f"{folder}/parking")
    overlap = save(daily_overlap(traffic, "traffic", parking), f"{folder}/overlap")
    districts = read_table(spark, data_dir, "site_registry", ["district_code"]).distinct()
    save(missing_span_dates(districts, {"traffic": traffic, "parking": parking}), f"{folder}/missing")
    out = _weekday_compare(overlap, "traffic")
    return out.select(
        "district_code", F.col("weekday_num").cast("int"), F.col("traffic_sum").cast("double"),
        F.col("parking_sum").cast("bigint"), "days", "traffic_scaled", "parking_scaled",
    )


def subway_vs_parking_by_weekday(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Weekday sums of subway riders and car-park usage, scaled, with their seven-point correlation.

    The shared dates go to ``overlap``.
    """
    folder = folder or run_dir(spark, "subway-vs-parking")
    overlap = save(daily_overlap(district_daily_subway(spark, data_dir), "subway", C.district_daily_parking(spark, data_dir)), f"{folder}/overlap")
    out = _weekday_compare(overlap, "subway")
    # A window over each district's seven weekday rows, so the sums are computed once.
    corr = pearson_over(F.col("parking_sum"), F.col("subway_sum"), Window.partitionBy("district_code"))
    return out.select(
        "district_code", F.col("weekday_num").cast("int"), F.col("subway_sum").cast("bigint"),
        F.col("parking_sum").cast("bigint"), "days", "subway_scaled", "parking_scaled", corr.alias("corr_7pt"),
    )


def missing_span_dates(
    districts: DataFrame, sources: dict[str, DataFrame], start: str = C.SPAN_START, end: str = C.SPAN_END
) -> DataFrame:
    """(district_code, source, missing_date): span dates for which a source has no row of a district."""
    out = None
    for name, df in sources.items():
        spine = districts.select("district_code", F.explode(C.span_dates(start, end)).alias("date"))
        miss = spine.join(df.select("district_code", "date"), ["district_code", "date"], "left_anti").select(
            "district_code", F.lit(name).alias("source"), F.col("date").alias("missing_date")
        )
        out = miss if out is None else out.unionByName(miss)
    return out


def weekday_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and weekday: days and the correlation of daily traffic with daily car-park usage."""
    overlap = daily_overlap(district_daily_traffic(spark, data_dir), "traffic", C.district_daily_parking(spark, data_dir))
    return overlap.groupBy("district_code", F.col("weekday_num").cast("int").alias("weekday_num")).agg(
        F.count(F.lit(1)).alias("days"), pearson(F.col("parking"), F.col("traffic")).alias("corr")
    )


# --------------------------------------------------------------- weather


def district_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of each district (location = district name), latest fetch per date."""
    weather = C.daily_weather_latest(spark, data_dir)
    districts = read_table(spark, data_dir, "districts", ["district_code", "district_name"])
    return districts.join(weather, F.col("district_name") == F.col("location")).drop("location")


def usage_with_weather(parking: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily car-park usage per district with the day's weather (NULL weather when the archive lacks the date).

    ``weather_rows`` counts the weather rows of the day; above 1, usage is repeated.
    """
    weather = weather.select(
        "district_code", "date", "weather_code", "precipitation_sum", "snowfall_sum", "temperature_c",
        copies(["district_code", "date"]).alias("weather_rows"),
    )
    j = parking.join(weather, ["district_code", "date"], "left")
    cls = class_3(F.col("weather_code"), F.col("precipitation_sum"), F.col("snowfall_sum"), WET_CODES_WIDE)
    return j.withColumn("weather_category", F.when(F.col("weather_rows") > 0, cls))


def days_without_weather(usage: DataFrame) -> tuple[int, list]:
    """How many usage rows have no weather, and the first ten dates of them."""
    missing = usage.where(F.col("weather_category").isNull())
    return missing.count(), [r.date for r in missing.select("date").distinct().orderBy("date").limit(10).collect()]


def parking_by_weather(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Days, mean and peak daily car-park usage per district, year and three-way weather class.

    Repeated weather for a day with usage fails the job; usage dates without
    weather are logged.  Both are noticed while daily usage with its weather is
    written to ``usage``.  The result goes to ``summary``.
    """
    folder = folder or run_dir(spark, "parking-by-weather")
    repeats, gaps = Checks(), Checks()
    usage = usage_with_weather(C.district_daily_parking(spark, data_dir), district_daily_weather(spark, data_dir))
    usage = repeats.watch(usage, "repeated weather of a day", F.col("weather_rows") > 1, F.col("date")).drop("weather_rows")
    usage = save(gaps.watch(usage, "no weather", F.col("weather_category").isNull(), F.col("date")), f"{folder}/usage")
    repeats.fail_on_any()
    if gaps.examples():
        without, first = days_without_weather(usage)
        log.warning("%d usage dates have no weather, the first on %s", without, ", ".join(map(str, first)))
    summary = usage.where(F.col("weather_category").isNotNull()).groupBy("district_code", F.year("date").alias("year"), "weather_category").agg(
        F.count(F.lit(1)).alias("days"), F.avg("parking").alias("average_usage"), F.max("parking").alias("peak_usage")
    )
    return save(summary, f"{folder}/summary")


# Fixed order of weather groups; every pair (a before b) gets a gap row.
GROUP_ORDER = ["clear", "cloudy", "snow", "rainy"]


def weather_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and interpolated median usage per district and weather group, working days only."""
    parking = C.district_daily_parking(spark, data_dir)
    cal = C.calendar_flags(spark, data_dir)
    work = C.with_calendar(parking, cal).where((F.weekday("date") < 5) & ~F.col("is_holiday"))
    weather = district_daily_weather(spark, data_dir)
    j = work.join(weather, ["district_code", "date"])
    j = j.withColumn("group", regroup(F.col("weather_code"), F.col("precipitation_sum"), F.col("snowfall_sum")))
    return j.groupBy("district_code", "group").agg(F.count(F.lit(1)).alias("days"), F.median("parking").alias("median"))


def weather_effect_gaps(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every pairwise gap of median working-day usage between weather groups, in the fixed order.

    The (at most four) group medians are pivoted into one row per district and
    the six ordered pairs are generated from a literal list, so no self-join.
    Days and medians per group go to ``groups``.
    """
    folder = folder or run_dir(spark, "weather-effect")
    med = save(weather_group_medians(spark, data_dir), f"{folder}/groups")
    wide = med.groupBy("district_code").agg(
        *[F.max(F.when(F.col("group") == g, F.col("median"))).alias(g) for g in GROUP_ORDER]
    )
    pairs = [(a, b) for i, a in enumerate(GROUP_ORDER) for b in GROUP_ORDER[i + 1:]]
    rows = wide.select("district_code", F.inline(F.array(*[
        F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b"),
                 F.col(a).alias("median_a"), F.col(b).alias("median_b"))
        for a, b in pairs
    ])))
    rows = rows.where(F.col("median_a").isNotNull() & F.col("median_b").isNotNull())
    diff = F.col("median_b") - F.col("median_a")
    return rows.select(
        "district_code", "group_a", "group_b", "median_a", "median_b", diff.alias("diff"),
        F.when(F.col("median_a") != 0, 100.0 * diff / F.col("median_a")).alias("pct"),
    )


# --------------------------------------------------------------- extracts


def site_monthly_extract(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Month by hour (06-23) vehicle totals by road site, both directions added, NULL cells as 0."""
    folder = folder or run_dir(spark, "site-monthly")
    rows = C.traffic_rows(spark, data_dir).where(F.col("date").isNotNull())
    hours = [(c, h) for c, h in C.TRAFFIC_HOURS if 6 <= h <= 23]
    wide = rows.groupBy("site", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c, _ in hours]
    )
    pairs = [F.struct(F.lit(h).alias("hour"), F.col(c).alias("total")) for c, h in hours]
    return save(wide.select("site", "year", "month", F.inline(F.array(*pairs))), f"{folder}/table", site=F.col("site"))


#: Columns of the daily mobility table.
MEASURES = ["subway", "traffic", "parking_daily_cars", "parking_hourly_in"]


def district_daily_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district and date of the span with subway, traffic, daily and hourly car-park measures.

    Each measure is aggregated on its own to (district, date); the four are
    stacked and folded with one grouping instead of three full outer joins.
    """
    span = F.col("date").between(C.SPAN_START, C.SPAN_END)
    subway = district_daily_subway(spark, data_dir)
    traffic = district_daily_traffic(spark, data_dir)
    pd_rows = C.parking_daily_rows(spark, data_dir).where(F.col("date").isNotNull()).drop("district_code")
    pd = pd_rows.join(C.registry_lots(spark, data_dir, "parking_daily"), "lot").groupBy("district_code", "date").agg(
        F.sum(F.coalesce(F.col("cars"), F.lit(0))).alias("parking_daily_cars")
    )
    ph = C.district_parking_hourly(spark, data_dir).groupBy("district_code", "date").agg(
        F.sum("cars_in").alias("parking_hourly_in")
    )

    def widen(df: DataFrame, name: str) -> DataFrame:
        return df.select("district_code", "date", *[
            (F.col(name) if c == name else F.lit(None)).cast("double" if c == "traffic" else "bigint").alias(c)
            for c in MEASURES
        ])

    stacked = widen(subway, "subway").unionByName(widen(traffic, "traffic")).unionByName(
        widen(pd, "parking_daily_cars")).unionByName(widen(ph, "parking_hourly_in"))
    return stacked.where(span).groupBy("district_code", "date").agg(*[F.max(c).alias(c) for c in MEASURES])


def missing_flow_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site_id, source, site_name, missing_date) for span days a registered site delivered nothing."""
    reg = read_table(spark, data_dir, "site_registry", ["site_id", "source", "site_name", "line"]).where(
        F.col("source").isin("subway", "traffic", "parking_daily", "parking_hourly")
    )
    subway_seen = read_table(spark, data_dir, "subway_counts", ["station", "line", "ride_date"]).select(
        F.lit("subway").alias("source"), station_key(F.col("station")).alias("match"), "line", F.col("ride_date").alias("date")
    )
    traffic_seen = read_table(spark, data_dir, "road_traffic", ["site", "count_date"]).select(
        F.lit("traffic").alias("source"), trim_unicode(F.col("site")).alias("match"), F.lit(None).cast("string").alias("line"),
        C.packed_date(F.col("count_date")).alias("date"),
    )
    daily_seen = read_table(spark, data_dir, "parking_daily", ["lot", "usage_date"]).select(
        F.lit("parking_daily").alias("source"), F.col("lot").alias("match"), F.lit(None).cast("string").alias("line"),
        loose_date(F.col("usage_date")).alias("date"),
    )
    hourly_seen = C.parse_gate_rows(read_table(spark, data_dir, "parking_hourly", ["lot", "slot_text"])).select(
        F.lit("parking_hourly").alias("source"), F.col("lot").alias("match"), F.lit(None).cast("string").alias("line"), "date",
    )
    seen = subway_seen.unionByName(traffic_seen).unionByName(daily_seen).unionByName(hourly_seen).where(
        F.col("date").isNotNull()
    ).distinct()
    match = F.when(F.col("source") == "subway", station_key(F.col("site_name"))).when(
        F.col("source") == "traffic", trim_unicode(F.col("site_name"))
    ).otherwise(F.col("site_name"))
    sites = reg.withColumn("match", match).withColumn("line_key", F.when(F.col("source") == "subway", F.col("line")))
    seen = seen.withColumnRenamed("line", "seen_line")
    present = sites.join(seen, ["source", "match"]).where(
        F.col("line_key").eqNullSafe(F.col("seen_line"))
    ).select("site_id", "date").distinct()
    spine = sites.select("site_id", "source", "site_name", F.explode(C.span_dates()).alias("date"))
    missing = spine.join(present, ["site_id", "date"], "left_anti")
    return missing.select("site_id", "source", "site_name", F.col("date").alias("missing_date"))


def bus_stop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly riders per trimmed stop and hour over the months the stop has rows."""
    rows = C.bus_rows(spark, data_dir).where(F.col("month").isNotNull())
    hours = list(range(24))
    wide = rows.groupBy("stop", "month").agg(*[
        F.sum(F.coalesce(F.col(f"board_{h:02d}"), F.lit(0.0)) + F.coalesce(F.col(f"alight_{h:02d}"), F.lit(0.0))).alias(f"r{h}")
        for h in hours
    ])
    long = wide.select("stop", "month", F.inline(F.array(*[
        F.struct(F.lit(h).alias("hour"), F.col(f"r{h}").alias("riders")) for h in hours
    ])))
    return long.groupBy("stop", "hour").agg(F.avg("riders").alias("mean_riders"))


# Reference SQL (DuckDB dialect).
_SUBWAY_SLOTS_SUM = " + ".join(
    ["coalesce(slot_before_06, 0)"] + [f"coalesce(slot_{h:02d}, 0)" for h in range(6, 24)] + ["coalesce(slot_after_24, 0)"])
_TRAFFIC_SUM = " + ".join(f"coalesce(h{h:02d}, 0)" for h in range(24))

_DAILY_PARKING = f"""{PARKING_DAILY_ROWS.strip()},
park AS (SELECT district_code, date, sum(cars) AS parking FROM pd_rows
         WHERE date IS NOT NULL AND district_code IS NOT NULL AND cars IS NOT NULL GROUP BY ALL)"""

_DAILY_TRAFFIC = f"""sites AS (SELECT DISTINCT district_code, {TRIM.format(c='site_name')} AS site FROM site_registry WHERE source = 'traffic'),
tr AS (
  SELECT s.district_code, t.date, sum(t.v) AS traffic
  FROM (SELECT {PACKED_DATE.format(c='count_date')} AS date, {TRIM.format(c='site')} AS site, {_TRAFFIC_SUM} AS v
        FROM (SELECT DISTINCT * FROM road_traffic)) t JOIN sites s ON t.site = s.site
  WHERE t.date IS NOT NULL GROUP BY ALL
)"""

_DAILY_SUBWAY = f"""st AS (SELECT DISTINCT district_code, {STATION_KEY_SQL.format(c='site_name')} AS station_key FROM site_registry WHERE source = 'subway'),
sw AS (
  SELECT st.district_code, s.ride_date AS date, sum(s.v) AS subway
  FROM (SELECT {STATION_KEY_SQL.format(c='station')} AS station_key, ride_date, {_SUBWAY_SLOTS_SUM} AS v
        FROM (SELECT DISTINCT * FROM subway_counts)) s JOIN st ON s.station_key = st.station_key
  GROUP BY ALL
)"""


DAILY_MOBILITY_CTE = f"""{PARKING_DAILY_ROWS.strip()}, {PARKING_CELLS.strip()}, {_DAILY_TRAFFIC}, {_DAILY_SUBWAY},
lots AS (SELECT DISTINCT district_code, source, site_name AS lot FROM site_registry),
daily_cars AS (SELECT lots.district_code, date, sum(coalesce(cars, 0)) AS n FROM pd_rows JOIN lots ON lots.lot = pd_rows.lot AND source = 'parking_daily'
               WHERE date IS NOT NULL GROUP BY ALL),
hourly_in AS (SELECT lots.district_code, date, sum(cars_in) AS n FROM cells JOIN lots ON lots.lot = cells.lot AND source = 'parking_hourly' GROUP BY ALL),
mobility AS (
  SELECT * FROM (
    SELECT district_code, date, subway, traffic, daily_cars.n AS parking_daily_cars, hourly_in.n AS parking_hourly_in
    FROM sw FULL JOIN tr USING (district_code, date) FULL JOIN daily_cars USING (district_code, date) FULL JOIN hourly_in USING (district_code, date)
  ) WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
)"""
DISTRICT_DAILY_MOBILITY_SQL = f"WITH {DAILY_MOBILITY_CTE} SELECT * FROM mobility"


def _minmax_sql(col: str) -> str:
    return (f"CASE WHEN max({col}) OVER w = min({col}) OVER w THEN 0.0 "
            f"ELSE ({col} - min({col}) OVER w) / (max({col}) OVER w - min({col}) OVER w) END")


TRAFFIC_VS_PARKING_BY_WEEKDAY_SQL = f"""
WITH {_DAILY_PARKING}, {_DAILY_TRAFFIC},
g AS (
  SELECT tr.district_code, CAST(isodow(tr.date) - 1 AS INTEGER) AS weekday_num, CAST(sum(traffic) AS DOUBLE) AS traffic_sum,
         CAST(sum(parking) AS BIGINT) AS parking_sum, count(*) AS days
  FROM tr JOIN park ON tr.district_code = park.district_code AND tr.date = park.date GROUP BY ALL
)
SELECT *, {_minmax_sql('traffic_sum')} AS traffic_scaled, {_minmax_sql('parking_sum')} AS parking_scaled
FROM g WINDOW w AS (PARTITION BY district_code)
"""

SUBWAY_VS_PARKING_BY_WEEKDAY_SQL = f"""
WITH {_DAILY_PARKING}, {_DAILY_SUBWAY},
g AS (
  SELECT sw.district_code, CAST(isodow(sw.date) - 1 AS INTEGER) AS weekday_num, CAST(sum(subway) AS BIGINT) AS subway_sum,
         CAST(sum(parking) AS BIGINT) AS parking_sum, count(*) AS days
  FROM sw JOIN park ON sw.district_code = park.district_code AND sw.date = park.date GROUP BY ALL
), c AS (
  SELECT district_code, CASE WHEN var_pop(subway_sum) > 0 AND var_pop(parking_sum) > 0 THEN corr(parking_sum, subway_sum) END AS corr_7pt
  FROM g GROUP BY district_code
)
SELECT g.*, {_minmax_sql('subway_sum')} AS subway_scaled, {_minmax_sql('parking_sum')} AS parking_scaled, c.corr_7pt
FROM g JOIN c USING (district_code) WINDOW w AS (PARTITION BY g.district_code)
"""

WEEKDAY_CORRELATION_SQL = f"""
WITH {_DAILY_PARKING}, {_DAILY_TRAFFIC}
SELECT tr.district_code, CAST(isodow(tr.date) - 1 AS INTEGER) AS weekday_num, count(*) AS days,
       CASE WHEN var_pop(traffic) > 0 AND var_pop(parking) > 0 THEN corr(parking, traffic) END AS corr
FROM tr JOIN park ON tr.district_code = park.district_code AND tr.date = park.date GROUP BY ALL
"""

SITE_MONTHLY_EXTRACT_SQL = f"""
WITH t AS (
  SELECT {PACKED_DATE.format(c='count_date')} AS date, {TRIM.format(c='site')} AS site, * EXCLUDE (count_date, site, direction)
  FROM (SELECT DISTINCT * FROM road_traffic)
), u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^h\\d\\d$'))))
SELECT site, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(substr(col, 2) AS INTEGER) AS hour,
       sum(coalesce(v, 0)) AS total
FROM u WHERE date IS NOT NULL AND CAST(substr(col, 2) AS INTEGER) BETWEEN 6 AND 23 GROUP BY ALL
"""

BUS_STOP_PROFILES_SQL = f"""
WITH b AS (
  SELECT CASE WHEN regexp_full_match(CAST(use_month AS VARCHAR), '\\d{{6}}')
              THEN CAST(try_strptime(CAST(use_month AS VARCHAR) || '01', '%Y%m%d') AS DATE) END AS month,
         {TRIM.format(c='stop_name')} AS stop, * EXCLUDE (use_month, stop_name)
  FROM (SELECT DISTINCT * FROM bus_monthly)
), u AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^(board|alight)_')))),
m AS (SELECT stop, month, CAST(right(col, 2) AS INTEGER) AS hour, sum(coalesce(v, 0)) AS riders
      FROM u WHERE month IS NOT NULL GROUP BY ALL)
SELECT stop, hour, avg(riders) AS mean_riders FROM m GROUP BY ALL
"""

MISSING_FLOW_DATES_SQL = f"""
WITH reg AS (
  SELECT site_id, source, site_name, CASE WHEN source = 'subway' THEN line END AS line,
         CASE source WHEN 'subway' THEN {STATION_KEY_SQL.format(c='site_name')} WHEN 'traffic' THEN {TRIM.format(c='site_name')}
                     ELSE site_name END AS match
  FROM site_registry WHERE source IN ('subway', 'traffic', 'parking_daily', 'parking_hourly')
), seen AS (
  SELECT 'subway' AS source, {STATION_KEY_SQL.format(c='station')} AS match, line, ride_date AS date FROM subway_counts
  UNION SELECT 'traffic', {TRIM.format(c='site')}, NULL, {PACKED_DATE.format(c='count_date')} FROM road_traffic
  UNION SELECT 'parking_daily', lot, NULL, {LOOSE_DATE.format(c='usage_date')} FROM parking_daily
  UNION SELECT 'parking_hourly', lot, NULL, CAST({SLOT_TS.format(c='slot_text')} AS DATE) FROM parking_hourly
), span AS (
  SELECT *, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date FROM reg
)
SELECT site_id, source, site_name, date AS missing_date
FROM span
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.source = span.source AND s.match = span.match
                  AND s.line IS NOT DISTINCT FROM span.line AND s.date = span.date)
"""
