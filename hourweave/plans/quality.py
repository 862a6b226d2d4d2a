"""Data-quality reports run before profiles are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.text import trim_unicode
from hourweave.plans import common as C
from hourweave.plans.reference_sql import SLOT_TS, TRIM
from hourweave.sources.tables import read_table


def _labels(c: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(trim_unicode(c))), "|")


def _hours_with_values(cols: list[tuple[str, int]]) -> Column:
    """Aggregate: the distinct hours whose column has at least one non-NULL value."""
    return F.array_distinct(F.array_compact(F.array(*[F.when(F.count(c) > 0, F.lit(h)) for c, h in cols])))


def _row(source: str, df: DataFrame, labels: Column, hours: Column) -> DataFrame:
    one = df.agg(labels.alias("labels"), hours.alias("hs"))
    return one.select(
        F.lit(source).alias("source"), "labels", F.array_min("hs").cast("int").alias("min_hour"),
        F.array_max("hs").cast("int").alias("max_hour"), F.size("hs").cast("bigint").alias("hours"))


def flow_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow source: the direction labels seen (trimmed, code-point order, '|'-joined) and the hours covered.

    Each source is one aggregation over its table (labels and per-hour
    presence flags together), so the report is four single-pass scans.
    """
    subway = read_table(spark, data_dir, "subway_counts")
    traffic = read_table(spark, data_dir, "road_traffic")
    bus = read_table(spark, data_dir, "bus_monthly")
    gates = C.parse_gate_rows(read_table(spark, data_dir, "parking_hourly")).where(F.col("date").isNotNull())
    bus_cols = [(f"board_{h:02d}", h) for h in range(24)] + [(f"alight_{h:02d}", h) for h in range(24)]
    has_count = F.col("cars_in").isNotNull() | F.col("cars_out").isNotNull()
    rows = [
        _row("subway", subway, _labels(F.col("direction")), _hours_with_values(C.SUBWAY_SLOTS)),
        _row("traffic", traffic, _labels(F.col("direction")), _hours_with_values(C.TRAFFIC_HOURS)),
        _row("bus", bus, F.lit("alight|board"), _hours_with_values(bus_cols)),
        _row("parking_hourly", gates, F.lit("in|out"), F.array_sort(F.collect_set(F.when(has_count, F.col("hour"))))),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB dialect).
FLOW_DOMAIN_REPORT_SQL = f"""
WITH sh AS (
  SELECT DISTINCT CASE col WHEN 'slot_before_06' THEN 5 WHEN 'slot_after_24' THEN 24 ELSE CAST(substr(col, 6) AS INTEGER) END AS h
  FROM (SELECT * FROM subway_counts UNPIVOT (v FOR col IN (COLUMNS('^slot_'))))
), th AS (
  SELECT DISTINCT CAST(substr(col, 2) AS INTEGER) AS h FROM (SELECT * FROM road_traffic UNPIVOT (v FOR col IN (COLUMNS('^h\\d\\d$'))))
), bh AS (
  SELECT DISTINCT CAST(right(col, 2) AS INTEGER) AS h FROM (SELECT * FROM bus_monthly UNPIVOT (v FOR col IN (COLUMNS('^(board|alight)_'))))
), ph AS (
  SELECT DISTINCT hour({SLOT_TS.format(c='slot_text')}) AS h FROM parking_hourly
  WHERE {SLOT_TS.format(c='slot_text')} IS NOT NULL AND (cars_in IS NOT NULL OR cars_out IS NOT NULL)
), labels AS (
  SELECT 'subway' AS source, string_agg(DISTINCT l, '|' ORDER BY l) AS labels
  FROM (SELECT {TRIM.format(c='direction')} AS l FROM subway_counts)
  UNION ALL
  SELECT 'traffic', string_agg(DISTINCT l, '|' ORDER BY l) FROM (SELECT {TRIM.format(c='direction')} AS l FROM road_traffic)
  UNION ALL SELECT 'bus', 'alight|board'
  UNION ALL SELECT 'parking_hourly', 'in|out'
), hours AS (
  SELECT 'subway' AS source, h FROM sh UNION ALL SELECT 'traffic', h FROM th
  UNION ALL SELECT 'bus', h FROM bh UNION ALL SELECT 'parking_hourly', h FROM ph
)
SELECT labels.source, labels, CAST(min(h) AS INTEGER) AS min_hour, CAST(max(h) AS INTEGER) AS max_hour,
       count(h) AS hours
FROM labels LEFT JOIN hours ON labels.source = hours.source GROUP BY labels.source, labels
"""
