"""Flows of whole cities, whose stations and road sites are found by the city's name in theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.dates import packed_date
from hourweave.operators.keywords import is_label, names_with_keyword, resolve_labels
from hourweave.plans.reference_sql import PACKED_DATE, TRIM
from hourweave.sources.tables import read_table

CITY_SUFFIX = "시"
#: Words in the labels of each direction, the best first.
SUBWAY_WORDS = {"inflow": ["승차", "입"], "outflow": ["하차", "출"]}
TRAFFIC_WORDS = {"inflow": ["유입", "입"], "outflow": ["유출", "출"]}
HOURS = range(6, 24)


def city_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct cities that hold festivals, without the suffix that makes a name a city."""
    city = F.regexp_replace("city", f"{CITY_SUFFIX}$", "")
    return read_table(spark, data_dir, "festivals", ["city"]).select(city.alias("keyword")).distinct()


def _flows(rows: DataFrame, source: str, words: dict[str, list[str]], columns: list[str], keywords: DataFrame) -> DataFrame:
    """Hourly flows per keyword and date from wide rows (name, date, direction, one column per hour).

    Rows are added up per site and date before they meet the keywords, so a
    site in many cities is read once.
    """
    labels = resolve_labels(rows.select(F.col("direction").alias("label")), source, words)
    sums = [
        F.sum(F.when(is_label("direction", label), F.coalesce(F.col(c), F.lit(0)).cast("double")).otherwise(0.0)).alias(f"{meaning}_{h}")
        for meaning, label in labels.items() for h, c in zip(HOURS, columns)
    ]
    known = is_label("direction", labels["inflow"]) | is_label("direction", labels["outflow"])
    sites = rows.where(known & F.col("date").isNotNull()).groupBy("name", "date").agg(*sums)
    names = [f"{meaning}_{h}" for meaning in labels for h in HOURS]
    cities = sites.join(names_with_keyword(rows.select("name"), keywords), "name").groupBy("keyword", "date").agg(*(F.sum(n).alias(n) for n in names))
    hours = F.array(*(
        F.struct(F.lit(h).alias("hour"), F.col(f"inflow_{h}").alias("inflow"), F.col(f"outflow_{h}").alias("outflow")) for h in HOURS
    ))
    return cities.select("keyword", F.lit(source).alias("source"), "date", F.inline(hours))


def city_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow per city, source, date and hour 6-23, over all stations and road sites that carry the city's name.

    No registry is needed: sites and directions are found by keyword.  A source
    without a label for a direction fails the job.
    """
    keywords = city_keywords(spark, data_dir)
    slots = [f"slot_{h:02d}" for h in HOURS]
    subway = read_table(spark, data_dir, "subway_counts").dropDuplicates(["ride_date", "line", "station", "direction"]).select(
        F.col("station").alias("name"), F.col("ride_date").alias("date"), "direction", *slots)
    hours = [f"h{h:02d}" for h in HOURS]
    traffic = read_table(spark, data_dir, "road_traffic").dropDuplicates(["count_date", "site", "direction"]).select(
        F.col("site").alias("name"), packed_date(F.col("count_date")).alias("date"), "direction", *hours)
    return _flows(subway, "subway", SUBWAY_WORDS, slots, keywords).unionByName(_flows(traffic, "traffic", TRAFFIC_WORDS, hours, keywords))


# Reference SQL (DuckDB dialect).
def _flows_sql(source: str, table: str, name: str, date: str, keys: str, column: str, words: dict[str, list[str]]) -> str:
    def label(meaning: str) -> str:
        return "coalesce(" + ", ".join(
            f"(SELECT min({TRIM.format(c='direction')}) FROM {table} WHERE contains({TRIM.format(c='direction')}, '{word}'))" for word in words[meaning]
        ) + ")"

    def flow(meaning: str) -> str:
        return f"CASE WHEN label = {meaning}_label THEN coalesce(value, 0) ELSE 0 END"

    hours = " UNION ALL ".join(
        f"SELECT {name} AS name, {date} AS date, {TRIM.format(c='direction')} AS label, {h} AS hour, {column}{h:02d} AS value "
        f"FROM (SELECT DISTINCT ON ({keys}) * FROM {table})" for h in HOURS)
    return f"""
SELECT keyword, '{source}' AS source, date, hour, CAST(sum({flow('inflow')}) AS DOUBLE) AS inflow, CAST(sum({flow('outflow')}) AS DOUBLE) AS outflow
FROM ({hours}) AS cells, (SELECT {label('inflow')} AS inflow_label, {label('outflow')} AS outflow_label) AS labels, keywords
WHERE date IS NOT NULL AND label IN (inflow_label, outflow_label)
  AND contains(regexp_replace(name, '[\\s\\p{{Z}}]', '', 'g'), regexp_replace(keyword, '[\\s\\p{{Z}}]', '', 'g'))
GROUP BY ALL"""


CITY_HOURLY_FLOWS_SQL = f"""
WITH keywords AS (SELECT DISTINCT regexp_replace(city, '{CITY_SUFFIX}$', '') AS keyword FROM festivals
                  WHERE regexp_replace(regexp_replace(city, '{CITY_SUFFIX}$', ''), '[\\s\\p{{Z}}]', '', 'g') <> '')
{_flows_sql('subway', 'subway_counts', 'station', 'ride_date', 'ride_date, line, station, direction', 'slot_', SUBWAY_WORDS)}
UNION ALL
{_flows_sql('traffic', 'road_traffic', 'site', PACKED_DATE.format(c='count_date'), 'count_date, site, direction', 'h', TRAFFIC_WORDS)}
"""
