"""Jobs over files kept in tables: raw car-park exports, monthly traffic workbooks and extracts without dates."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourweave.functions.dates import loose_date
from hourweave.functions.numbers import loose_number
from hourweave.functions.text import trim_unicode
from hourweave.plans.common import registry_traffic_sites
from hourweave.sources.tables import read_table
from hourweave.sources.workbooks import decoded_cells, workbook_site_totals

#: Headers of car-park exports by what they hold, without white space.
EXPORT_HEADERS = {
    "date": ("날짜", "일자", "기준일자", "이용일자", "date"),
    "lot": ("주차장명", "주차장", "parking_lot_name"),
    "cars": ("이용건수", "주차대수", "주차대수(대)", "입차대수", "usage"),
    "usage_time": ("이용시간", "이용시간(분)", "주차시간"),
}
#: Charsets in the order in which they are tried; the first that decodes the whole file counts.
CHARSETS = ("utf-8-sig", "cp949")
TOTAL_LINE = "합계"


def _export_rows(path: str, content: bytes) -> list[tuple]:
    """(file_path, charset, date, lot, cars, usage_time) texts of one file; none if it isn't a usage table.

    A file that no charset decodes is an error: its rows would be lost without a word.
    """
    for charset in CHARSETS:
        try:
            text = content.decode(charset)
            break
        except UnicodeDecodeError:
            continue
    else:
        raise ValueError(f"none of {', '.join(CHARSETS)} decodes {path}")
    lines = csv.reader(io.StringIO(text, newline=""))
    header = ["".join(name.split()) for name in next(lines, [])]
    places = {role: [i for i, name in enumerate(header) if name in names] for role, names in EXPORT_HEADERS.items()}
    if any(len(found) > 1 for found in places.values()) or not all(places[role] for role in ("date", "lot", "cars")):
        return []
    at = [found[0] if found else None for found in places.values()]
    return [
        (path, charset, *(line[i] if i is not None and i < len(line) else None for i in at))
        for line in lines if line and TOTAL_LINE not in (cell.strip() for cell in line)
    ]


def car_park_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage rows of all raw export files, with fixed columns whatever a file's charset and headers.

    Files without a date, car park or count column, or with two columns for
    one of them, hold no usage table and are left out; so are total lines.
    Unreadable dates, counts and times are NULL.
    """

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                yield pd.DataFrame(_export_rows(path, bytes(content)), columns=["file_path", "charset", *EXPORT_HEADERS], dtype=object)

    files = read_table(spark, data_dir, "parking_exports", ["file_path", "content"])
    rows = files.mapInPandas(decode, "file_path string, charset string, date string, lot string, cars string, usage_time string")
    return rows.select(
        "file_path", "charset", loose_date(F.col("date")).alias("date"), trim_unicode(F.col("lot")).alias("lot"),
        loose_number(F.col("cars")).cast("bigint").alias("cars"), loose_number(F.col("usage_time")).alias("usage_time"),
    )


def workbook_month_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Traffic workbooks per region, year and month, and the one that counts; only their paths are read.

    A name begins with its month.  Of several for one month, those that repeat
    the folder's year go first, since provisional files leave it out, then the
    first by name.  In strict mode a month without a workbook is an error that
    names region, year and months.
    """
    path = F.col("file_path")
    part = [F.regexp_extract(path, r"^traffic/([^/]+)/(\d{4})/([^/]+)\.xlsx$", i) for i in (1, 2, 3)]
    files = read_table(spark, data_dir, "traffic_workbooks", ["file_path"]).select(
        "file_path", part[0].alias("region"), part[1].alias("folder_year"), part[2].alias("name")).where("name <> ''")
    month = F.regexp_extract("name", r"^(0[1-9]|1[0-2])", 1)
    dated = files.where(month != "").withColumn("month", month.cast("int"))
    other = ~F.contains(F.substring("name", 3, 1 << 30), F.col("folder_year"))
    chosen = dated.groupBy("region", "folder_year", "month").agg(
        F.count("*").alias("files"), F.min(F.struct(other.alias("other"), "name", "file_path")).alias("first"))
    months = files.select("region", "folder_year").distinct().select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    audit = months.join(chosen, ["region", "folder_year", "month"], "left").select(
        "region", F.col("folder_year").cast("int").alias("year"), "month", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "first.file_path")
    if strict:
        gaps = audit.where("files = 0").groupBy("region", "year").agg(F.array_sort(F.collect_list("month")).alias("months")).orderBy("region", "year").limit(20)
        if missing := [f"{r.region} {r.year}: months {', '.join(map(str, r.months))}" for r in gaps.collect()]:
            raise ValueError(f"no traffic workbook for {'; '.join(missing)}")
    return audit


def traffic_workbook_totals(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Vehicles per month and hour (06-23) of every registered road site in each folder's monthly workbooks.

    In strict mode a year with a month that has no workbook is an error.
    """
    if strict:
        workbook_month_audit(spark, data_dir, strict=True)
    files = read_table(spark, data_dir, "traffic_workbooks").select(F.col("file_path").alias("path"), "content")
    sites = registry_traffic_sites(spark, data_dir).select("site").distinct()
    return workbook_site_totals(decoded_cells(files), sites)


def ledger_dates_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every undated extract with the date of the ledger row at the same place.

    An extract names a zone and a year, and lists the ledger's rows of both in
    their order.  Only if it has as many rows, and car park and cars agree at
    every place (NULL with NULL), are its dates restored; otherwise the date is
    NULL and ``aligned`` false.
    """
    group = ["zone_code", "year"]

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("position")))

    ledger = read_table(spark, data_dir, "parking_ledger").dropDuplicates(["zone_code", "position"]).withColumn("year", F.year("usage_date").cast("bigint"))
    extract = read_table(spark, data_dir, "parking_undated").dropDuplicates([*group, "position"])
    known = numbered(ledger).select(*group, "place", "usage_date", F.struct("lot", "cars").alias("known"))
    own = numbered(extract).select(*group, "place", "position", "lot", "cars", F.struct("lot", "cars").alias("own"))
    both = own.join(known, [*group, "place"], "full")
    agree = F.col("own").eqNullSafe(F.col("known"))
    checked = both.withColumn("aligned", F.min(agree).over(Window.partitionBy(*group)))
    return checked.where("position is not null").select(
        *group, "position", "lot", "cars", F.when(F.col("aligned"), F.col("usage_date")).alias("date"), "aligned"
    )


# Reference SQL (DuckDB dialect).
WORKBOOK_MONTH_AUDIT_SQL = """
WITH f AS (
  SELECT file_path, x.region AS region, x.year AS folder_year, x.name AS name
  FROM (SELECT file_path, regexp_extract(file_path, '^traffic/([^/]+)/(\\d{4})/([^/]+)\\.xlsx$', ['region', 'year', 'name']) AS x FROM traffic_workbooks)
  WHERE x.name <> ''
), months AS (SELECT region, folder_year, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT region, folder_year FROM f))
SELECT months.region, CAST(months.folder_year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(file_path) AS files,
       first(file_path ORDER BY NOT contains(substr(name, 3), f.folder_year), name) AS file_path
FROM months LEFT JOIN f ON f.region = months.region AND f.folder_year = months.folder_year AND left(name, 2) = printf('%02d', month)
GROUP BY ALL
"""
