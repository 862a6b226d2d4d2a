"""Everything that the mobility tables hold on a district, found by place, id or name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.text import station_key, trim_unicode
from hourweave.plans import common as C
from hourweave.plans.bikes import docks_in_district
from hourweave.sources.scratch import run_dir
from hourweave.sources.sinks import save
from hourweave.sources.tables import read_table

RULES = ("by_place", "by_id", "by_name")


def rows_of_areas(rows: DataFrame, rules: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``rows`` with every area that a rule finds for them: ``area`` and a flag per rule.

    A rule is (flag, column, lookup), the lookup having the columns value and
    area; NULL matches nothing.  Lookups are small beside the rows: each is
    joined with one row per value, so the rows stay where they are.
    """
    tagged, found = rows, {flag: F.array().cast("array<bigint>") for flag in RULES}
    for i, (flag, column, lookup) in enumerate(rules):
        places = lookup.groupBy(F.col("value").alias(f"value_{i}")).agg(F.collect_set("area").alias(f"areas_{i}"))
        tagged = tagged.join(places, F.col(column) == F.col(f"value_{i}"), "left")
        found[flag] = F.array_union(found[flag], F.coalesce(f"areas_{i}", F.array().cast("array<bigint>")))
    areas = tagged.select(*rows.columns, *(places.alias(f"found_{flag}") for flag, places in found.items()))
    every = reduce(F.array_union, (F.col(f"found_{flag}") for flag in RULES))
    return areas.select("*", F.explode(every).alias("area")).select(
        *rows.columns, "area", *(F.array_contains(f"found_{flag}", F.col("area")).alias(flag) for flag in RULES))


def area_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows that concern each district, by table."""

    def lookup(df: DataFrame, value: str) -> DataFrame:
        return df.select(F.col(value).alias("value"), F.col("district_code").alias("area"))

    def named(source: str) -> DataFrame:
        return lookup(C.registry_lots(spark, data_dir, source), "lot")

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    # Written first: the size of a stored table is known when the joins with the trips are planned.
    docks = save(table("bike_docks").select("dock_id", "dock_name").join(docks_in_district(spark, data_dir), "dock_id"), run_dir(spark, "dock-districts"))
    inside, dock_names = lookup(docks, "dock_id"), lookup(docks, "dock_name")
    codes = lookup(table("districts").select("district_code", F.col("district_code").alias("code")), "code")
    stations = lookup(C.registry_stations(spark, data_dir), "station_key")
    sites = lookup(C.registry_traffic_sites(spark, data_dir), "site")
    return {
        "bike_docks": rows_of_areas(table("bike_docks"), [("by_place", "dock_id", inside)]),
        "bike_trips": rows_of_areas(table("bike_trips"), [
            ("by_id", "start_dock_id", inside), ("by_id", "end_dock_id", inside),
            ("by_name", "start_dock_name", dock_names), ("by_name", "end_dock_name", dock_names)]),
        "subway_counts": rows_of_areas(table("subway_counts").withColumn("station_key", station_key(F.col("station"))), [("by_name", "station_key", stations)]),
        "road_traffic": rows_of_areas(table("road_traffic").withColumn("site_key", trim_unicode(F.col("site"))), [("by_name", "site_key", sites)]),
        "bus_monthly": rows_of_areas(table("bus_monthly"), [("by_name", "stop_name", named("bus"))]),
        "parking_hourly": rows_of_areas(table("parking_hourly"), [("by_name", "lot", named("parking_hourly"))]),
        "parking_daily": rows_of_areas(table("parking_daily"), [("by_id", "district_code", codes), ("by_name", "lot", named("parking_daily"))]),
    }


def area_data_extract(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rows per district and table that concern the district, in all and by rule; the rows go to a folder per table and district.

    Repeated rows all count, and a row counts once per district and rule.
    """
    folder = folder or run_dir(spark, "area-data")
    counts, tables = [], area_rows(spark, data_dir)
    for name, rows in tables.items():
        kept = save(rows, f"{folder}/{name}", district=F.col("area"))
        counts.append(kept.groupBy(F.col("area").alias("district_code")).agg(
            F.lit(name).alias("table_name"), *(F.count_if(flag).alias(flag) for flag in RULES), F.count("*").alias("matched")))
    names = F.array(*(F.lit(name) for name in tables))
    every = read_table(spark, data_dir, "districts", ["district_code"]).select("district_code", F.explode(names).alias("table_name"))
    return every.join(reduce(DataFrame.unionByName, counts), ["district_code", "table_name"], "left").fillna(0, [*RULES, "matched"])
