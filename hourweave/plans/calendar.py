"""Festival periods and the per-district calendar every profile job labels days with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.calendar import rest_or_work
from hourweave.plans import common as C
from hourweave.sources.tables import read_table

# A period piece is 'M.D' or 'M.D~M.D', each part allowing trailing dots.
_SINGLE = r"^(\d{1,2})\.(\d{1,2})\.*$"
_RANGE = r"^(\d{1,2})\.(\d{1,2})\.*~(\d{1,2})\.(\d{1,2})\.*$"


def _date(year, m, d):
    return F.try_to_date(F.format_string("%d-%s-%s", year, m, d), "yyyy-M-d")


def festival_pieces(festivals: DataFrame) -> DataFrame:
    """One row per period piece: bracketed text and white space dropped, split on '/' or ','.

    Each piece carries its start and end date (NULL when not a readable piece)
    and a flag for impossible dates such as 2.30.
    """
    cleaned = F.regexp_replace(F.regexp_replace("period_text", r"\([^)]*\)", ""), r"(?U)\s+", "")
    pieces = festivals.select(
        "festival_id", "year", "district_name", "festival_name", "period_text",
        F.explode(F.split(cleaned, "[/,]")).alias("piece"),
    )
    single = F.col("piece").rlike(_SINGLE)
    rng = F.col("piece").rlike(_RANGE)
    m1 = F.when(single, F.regexp_extract("piece", _SINGLE, 1)).when(rng, F.regexp_extract("piece", _RANGE, 1))
    d1 = F.when(single, F.regexp_extract("piece", _SINGLE, 2)).when(rng, F.regexp_extract("piece", _RANGE, 2))
    m2 = F.when(single, m1).when(rng, F.regexp_extract("piece", _RANGE, 3))
    d2 = F.when(single, d1).when(rng, F.regexp_extract("piece", _RANGE, 4))
    out = pieces.withColumn("readable", single | rng).withColumn("start", _date(F.col("year"), m1, d1)).withColumn(
        "end", _date(F.col("year"), m2, d2)
    )
    impossible = F.col("readable") & (F.col("start").isNull() | F.col("end").isNull())
    return out.withColumn("impossible", impossible)


def festival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (festival_id, district_name, festival_date) covered by each festival's period text.

    An impossible date fails the job with the festival named; reversed ranges
    and unreadable pieces give nothing (see ``festival_period_audit``).
    """
    fest = read_table(spark, data_dir, "festivals", ["festival_id", "year", "district_name", "festival_name", "period_text"])
    pieces = festival_pieces(fest)
    checked = pieces.withColumn(
        "start",
        F.when(
            F.col("impossible"),
            F.raise_error(F.concat(F.lit("impossible date in festival "), F.col("festival_id").cast("string"),
                                   F.lit(" "), F.col("festival_name"), F.lit(": "), F.col("piece"))),
        ).otherwise(F.col("start")),
    )
    ok = checked.where(F.col("readable") & (F.col("start") <= F.col("end")))
    days = ok.select("festival_id", "district_name", F.explode(F.sequence("start", "end")).alias("festival_date"))
    return days.distinct()


def festival_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Festivals whose period yields no date, with 'reversed' or 'unreadable' as the reason."""
    fest = read_table(spark, data_dir, "festivals", ["festival_id", "year", "district_name", "festival_name", "period_text"])
    pieces = festival_pieces(fest)
    per = pieces.groupBy("festival_id", "year", "period_text").agg(
        F.bool_or(F.col("readable") & ~F.col("impossible") & (F.col("start") <= F.col("end"))).alias("yields"),
        F.bool_or(F.col("readable") & ~F.col("impossible") & (F.col("start") > F.col("end"))).alias("reversed"),
    )
    return per.where(~F.col("yields")).select(
        "festival_id", "year", "period_text", F.when(F.col("reversed"), "reversed").otherwise("unreadable").alias("reason")
    )


def district_festival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (district_code, date) covered by a festival of the district (matched by district name)."""
    days = festival_dates(spark, data_dir)
    districts = read_table(spark, data_dir, "districts", ["district_code", "district_name"])
    return days.join(districts, "district_name").select("district_code", F.col("festival_date").alias("date")).distinct()


def district_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district x span day with weekday, day type, holiday, rally, outlier and festival flags."""
    districts = read_table(spark, data_dir, "districts", ["district_code"])
    days = districts.select("district_code", F.explode(C.span_dates()).alias("date"))
    flagged = C.with_calendar(days, C.calendar_flags(spark, data_dir))
    fest = district_festival_days(spark, data_dir).withColumn("is_festival", F.lit(True))
    j = flagged.join(fest, ["district_code", "date"], "left").fillna(False, subset=["is_festival"])
    weekend = F.weekday("date") >= 5
    day_class = F.concat(
        F.when(F.col("is_festival"), F.lit("festival_")).otherwise(F.lit("")),
        F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday")),
    )
    return j.select(
        "district_code", "date", F.weekday("date").alias("weekday_num"),
        rest_or_work(F.col("date"), F.col("is_holiday")).alias("day_type"),
        "is_holiday", "is_rally", "is_outlier", "is_festival", day_class.alias("day_class"),
    )


# Reference SQL (DuckDB dialect).
FESTIVAL_DAYS_CTE = """p AS (
  SELECT festival_id, district_name, year,
         unnest(regexp_split_to_array(regexp_replace(regexp_replace(period_text, '\\([^)]*\\)', '', 'g'),
                                                     '[\\s\\p{Z}]+', '', 'g'), '[/,]')) AS piece
  FROM festivals
), g AS (
  SELECT festival_id, district_name, year,
         regexp_extract(piece, '^(\\d{1,2})\\.(\\d{1,2})\\.*(~(\\d{1,2})\\.(\\d{1,2})\\.*)?$', ['m1', 'd1', 'r', 'm2', 'd2']) AS x
  FROM p WHERE regexp_full_match(piece, '(\\d{1,2})\\.(\\d{1,2})\\.*(~(\\d{1,2})\\.(\\d{1,2})\\.*)?')
), d AS (
  SELECT festival_id, district_name,
         make_date(year, CAST(x.m1 AS INTEGER), CAST(x.d1 AS INTEGER)) AS s,
         make_date(year, CAST(coalesce(nullif(x.m2, ''), x.m1) AS INTEGER), CAST(coalesce(nullif(x.d2, ''), x.d1) AS INTEGER)) AS e
  FROM g
), fd AS (
  SELECT DISTINCT festival_id, district_name, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS festival_date
  FROM d WHERE s <= e
)"""

FESTIVAL_DATES_SQL = f"WITH {FESTIVAL_DAYS_CTE} SELECT * FROM fd"

DISTRICT_CALENDAR_SQL = f"""
WITH {FESTIVAL_DAYS_CTE},
span AS (SELECT district_code, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
         FROM districts),
k AS (SELECT day, bool_or(kind = 'holiday') AS h, bool_or(kind = 'rally') AS r, bool_or(kind = 'outlier') AS o
      FROM calendar_days GROUP BY day),
f AS (SELECT DISTINCT district_code, festival_date FROM fd JOIN districts USING (district_name))
SELECT span.district_code, span.date, CAST(isodow(span.date) - 1 AS INTEGER) AS weekday_num,
       CASE WHEN isodow(span.date) >= 6 OR coalesce(k.h, false) THEN 'rest' ELSE 'work' END AS day_type,
       coalesce(k.h, false) AS is_holiday, coalesce(k.r, false) AS is_rally, coalesce(k.o, false) AS is_outlier,
       f.festival_date IS NOT NULL AS is_festival,
       CASE WHEN f.festival_date IS NOT NULL THEN 'festival_' ELSE '' END
         || CASE WHEN isodow(span.date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_class
FROM span
LEFT JOIN k ON k.day = span.date
LEFT JOIN f ON f.district_code = span.district_code AND f.festival_date = span.date
"""
