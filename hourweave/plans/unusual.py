"""Days that stand out from similar days of their month: festivals and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.plans import common as C
from hourweave.plans.calendar import FESTIVAL_DAYS_CTE, district_festival_days, festival_dates
from hourweave.plans.daily import DAILY_MOBILITY_CTE, MEASURES, district_daily_mobility
from hourweave.plans.reference_sql import HOLIDAYS
from hourweave.sources.tables import read_table


def daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district_code, date, measure, value) of the daily mobility table, without NULLs."""
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    return district_daily_mobility(spark, data_dir).select("district_code", "date", F.inline(values)).where("value is not null")


def _similar(date: Column) -> list[Column]:
    """Days alike: same year, month, and Saturday or Sunday or not."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), (F.weekday(date) >= 5).alias("weekend")]


def festival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each festival's mean daily measures in its district beside those of similar days without a festival.

    Every festival day is set against the mean of the district's days of the
    same month and class that no festival covers; days without a value or
    without similar days are left out.
    """
    covered = district_festival_days(spark, data_dir).withColumn("festive", F.lit(True))
    values = daily_measures(spark, data_dir).join(covered, ["district_code", "date"], "left").select("*", *_similar(F.col("date")))
    usual = values.where("festive is null").groupBy("district_code", "measure", "year", "month", "weekend").agg(F.avg("value").alias("usual"))
    days = values.where("festive").join(usual, ["district_code", "measure", "year", "month", "weekend"])
    festivals = festival_dates(spark, data_dir).join(read_table(spark, data_dir, "districts", ["district_code", "district_name"]), "district_name").select(
        "festival_id", "district_code", F.col("festival_date").alias("date"))
    impact = festivals.join(days, ["district_code", "date"]).groupBy("festival_id", "district_code", "measure").agg(
        F.count("*").alias("days"), F.avg("value").alias("festival_mean"), F.avg("usual").alias("usual_mean"))
    change = 100 * (F.col("festival_mean") - F.col("usual_mean")) / F.col("usual_mean")
    return impact.withColumn("change_pct", F.when(F.col("usual_mean") != 0, change))


def unusual_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` days per district and measure that deviate most from the median of their month and day type.

    ``listed`` tells whether the calendar already excludes the day.
    """
    cal = C.calendar_flags(spark, data_dir)
    values = C.with_rest_work(daily_measures(spark, data_dir), cal).withColumn("month", F.trunc("date", "month"))
    usual = values.groupBy("district_code", "measure", "month", "day_type").agg(F.median("value").alias("usual")).where("usual <> 0")
    days = values.join(usual, ["district_code", "measure", "month", "day_type"]).withColumn("deviation", F.abs(F.col("value") - F.col("usual")) / F.col("usual"))
    place = F.row_number().over(Window.partitionBy("district_code", "measure").orderBy(F.desc("deviation"), "date"))
    top = C.with_calendar(days.withColumn("rank", place.cast("int")).where(F.col("rank") <= k), cal)
    return top.select("district_code", "measure", "rank", "date", "value", "usual", "deviation", F.col("is_outlier").alias("listed"))


# Reference SQL (DuckDB dialect).
_MEASURES_CTE = f"""{DAILY_MOBILITY_CTE},
"values" AS (
  {" UNION ALL ".join(f"SELECT district_code, date, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM mobility WHERE {m} IS NOT NULL" for m in MEASURES)}
)"""

FESTIVAL_IMPACT_SQL = f"""
WITH {FESTIVAL_DAYS_CTE}, {_MEASURES_CTE},
covered AS (SELECT DISTINCT district_code, festival_date FROM fd JOIN districts USING (district_name)),
plain AS (SELECT * FROM "values" v WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.district_code = v.district_code AND c.festival_date = v.date)),
days AS (
  SELECT festival_id, v.district_code, v.measure, v.date, any_value(v.value) AS value, avg(p.value) AS usual
  FROM fd JOIN districts USING (district_name) JOIN "values" v ON v.district_code = districts.district_code AND v.date = festival_date
  JOIN plain p ON p.district_code = v.district_code AND p.measure = v.measure AND date_trunc('month', p.date) = date_trunc('month', v.date)
    AND (isodow(p.date) >= 6) = (isodow(v.date) >= 6)
  GROUP BY ALL
)
SELECT festival_id, district_code, measure, count(*) AS days, avg(value) AS festival_mean, avg(usual) AS usual_mean,
       CASE WHEN avg(usual) <> 0 THEN 100 * (avg(value) - avg(usual)) / avg(usual) END AS change_pct
FROM days GROUP BY ALL
"""

UNUSUAL_DAYS_SQL = f"""
WITH {_MEASURES_CTE}, {HOLIDAYS},
typed AS (SELECT v.*, isodow(date) >= 6 OR hol.day IS NOT NULL AS rest FROM "values" v LEFT JOIN hol ON v.date = hol.day),
usual AS (SELECT *, median(value) OVER (PARTITION BY district_code, measure, date_trunc('month', date), rest) AS usual FROM typed),
ranked AS (
  SELECT *, abs(value - usual) / usual AS deviation,
         row_number() OVER (PARTITION BY district_code, measure ORDER BY abs(value - usual) / usual DESC, date) AS rank
  FROM usual WHERE usual <> 0
)
SELECT district_code, measure, CAST(rank AS INTEGER) AS rank, date, value, usual, deviation,
       date IN (SELECT day FROM calendar_days WHERE kind = 'outlier') AS listed
FROM ranked WHERE rank <= 10
"""
