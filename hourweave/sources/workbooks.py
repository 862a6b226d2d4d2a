"""Monthly road-traffic workbooks (.xlsx): locate the hour table and extract month-by-hour totals.

Each monthly workbook holds one or more sheets; the hourly table sits on some
sheet under a few title rows, and its site column is not named the same way
from month to month.  The job finds, per workbook and wanted site, the first
sheet and header row whose cells carry
every hour 06-23 and below which some column holds the site, then adds that
site's rows per hour.

Decoding is the only per-file step: ``binaryFile`` hands each workbook to an
Arrow-batched task that unzips it and emits its non-empty cells as rows
``(path, sheet, sheet_name, row_pos, col, text)``.  Header detection, site
matching and the totals are Spark joins and aggregations over those cells, so
work spreads over files and rows rather than funnelling through one task.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.functions.text import strip_whitespace
from hourweave.sources.scratch import materialize

# Hours the hourly table must carry, as written in the header row ("06시" or "6시").
WORKBOOK_HOURS = list(range(6, 24))

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

CELL_SCHEMA = "path string, sheet int, sheet_name string, row_pos int, col int, text string"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def xlsx_cells(path: str, content: bytes):
    """Yield ``(path, sheet, sheet_name, row_pos, col, text)`` for every non-empty cell of a workbook.

    ``row_pos`` counts non-empty rows from 0, the way a header row is chosen;
    numbers keep their stored text, shared and inline strings are resolved.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        for sheet_no, sheet in enumerate(book.find("m:sheets", _NS)):
            target = targets[sheet.get(_REL_ID)].lstrip("/")
            member = target if target.startswith("xl/") else f"xl/{target}"
            data = ET.fromstring(zf.read(member)).find("m:sheetData", _NS)
            row_pos = 0
            for row in data.findall("m:row", _NS):
                emitted = False
                for cell in row.findall("m:c", _NS):
                    kind = cell.get("t")
                    if kind == "inlineStr":
                        value = _text(cell)
                    else:
                        v = cell.find("m:v", _NS)
                        if v is None or v.text is None:
                            continue
                        value = shared[int(v.text)] if kind == "s" else v.text
                    if value == "":
                        continue
                    yield path, sheet_no, sheet.get("name"), row_pos, _col_index(_CELL_REF.match(cell.get("r")).group(1)), value
                    emitted = True
                if emitted:
                    row_pos += 1


def workbook_cells(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Long cell table of every workbook under ``paths``, decoded in parallel, one workbook per task slot."""
    return decoded_cells(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths).select("path", "content"))


def decoded_cells(files: DataFrame) -> DataFrame:
    """Long cell table of workbooks given as rows ``(path, content)``."""

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(xlsx_cells(path, bytes(content)), columns=["path", "sheet", "sheet_name", "row_pos", "col", "text"])

    return files.mapInPandas(decode, CELL_SCHEMA)


def dated_workbooks(cells: DataFrame) -> DataFrame:
    """``(path, folder, year, month)`` of every workbook.

    The month leads the file name; the year stands in the name, or else names
    the folder.  Either is NULL where it can't be read.
    """
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    month = F.regexp_extract(name, r"^(\d{1,2})(?!\d)", 1).try_cast("int")
    years = (F.regexp_extract(name, r"(?<!\d)(\d{4})(?!\d)", 1), F.regexp_extract("path", r"(?:^|/)(\d{4})/[^/]+$", 1))
    return cells.select("path").distinct().select(
        "path", F.regexp_extract("path", r"^(.*?)/?[^/]+$", 1).alias("folder"),
        F.coalesce(*(year.try_cast("int") for year in years)).alias("year"), F.when(month.between(1, 12), month).alias("month"),
    )


def workbook_months(cells: DataFrame) -> DataFrame:
    """``(path, folder, year, month)``, one workbook per folder and month.

    Of several the one with the shortest name counts, since old and provisional
    versions add a remark to theirs, then the first by path.
    """
    files = dated_workbooks(cells).where("year is not null and month is not null")
    return files.groupBy("folder", "year", "month").agg(F.min(F.struct(F.length("path"), "path")).alias("pick")).select(
        "pick.path", "folder", "year", "month")


def scan_workbooks(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Choose per (path, site) the sheet, header row and site column of the hour table.

    A header row qualifies when, after whitespace is removed, its cells name
    every hour 06-23 (``06시`` or ``6시``); the site column is the leftmost
    column holding the site in some row below that header.  Returns
    ``(path, site, sheet, header_pos, site_col)``; pairs without a match are
    absent.
    """
    hour = F.regexp_extract(strip_whitespace(F.col("text")), r"^(\d{1,2})시$", 1)
    header_cells = cells.select(
        "path", "sheet", F.col("row_pos").alias("header_pos"), "col",
        F.when(hour != "", hour.cast("int")).alias("hour"),
    ).where(F.col("hour").between(WORKBOOK_HOURS[0], WORKBOOK_HOURS[-1]))
    headers = header_cells.groupBy("path", "sheet", "header_pos").agg(
        F.count_distinct("hour").alias("hours")
    ).where(F.col("hours") == len(WORKBOOK_HOURS)).drop("hours")

    wanted = sites.select(F.col("site"), strip_whitespace(F.col("site")).alias("site_key"))
    # The site list grows with the registry, so adaptive execution decides whether to broadcast it.
    site_cells = cells.select("path", "sheet", "row_pos", "col", strip_whitespace(F.col("text")).alias("site_key")).join(
        wanted, "site_key"
    )
    found = site_cells.join(headers, ["path", "sheet"]).where(F.col("row_pos") > F.col("header_pos"))
    best = found.groupBy("path", "site").agg(
        F.min(F.struct("sheet", "header_pos", "col")).alias("pick")
    )
    return best.select("path", "site", "pick.sheet", "pick.header_pos", F.col("pick.col").alias("site_col"))


def workbook_site_totals(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Month by hour totals ``(folder, year, month, site, hour, total)`` for each wanted site found in each monthly workbook.

    Hour cells that are empty or not numbers count as 0, as do hours the
    site's rows leave blank; every found site gets all 18 hours.  The cell
    table is read five times, so it is decoded once and kept in the shared
    checkpoint folder.
    """
    cells = materialize(cells)
    months = workbook_months(cells)
    picks = scan_workbooks(cells.join(months.select("path"), "path"), sites)

    hour = F.regexp_extract(strip_whitespace(F.col("text")), r"^(\d{1,2})시$", 1)
    hour_cols = cells.join(picks.select("path", "sheet", "header_pos").distinct(), ["path", "sheet"]).where(
        F.col("row_pos") == F.col("header_pos")
    ).select("path", "sheet", "header_pos", "col", F.when(hour != "", hour.cast("int")).alias("hour")).where(
        F.col("hour").between(WORKBOOK_HOURS[0], WORKBOOK_HOURS[-1])
    ).groupBy("path", "sheet", "header_pos", "hour").agg(F.min("col").alias("col"))

    site_rows = cells.select("path", "sheet", "row_pos", F.col("col").alias("site_col"),
                             strip_whitespace(F.col("text")).alias("site_key")).join(
        picks.withColumn("site_key", strip_whitespace(F.col("site"))), ["path", "sheet", "site_col", "site_key"]
    ).where(F.col("row_pos") > F.col("header_pos")).select("path", "sheet", "header_pos", "row_pos", "site")

    values = cells.select(
        "path", "sheet", "row_pos", "col",
        F.coalesce(F.expr("try_cast(regexp_replace(text, ',', '') as double)"), F.lit(0.0)).alias("value"),
    )
    summed = site_rows.join(hour_cols, ["path", "sheet", "header_pos"]).join(
        values, ["path", "sheet", "row_pos", "col"], "left"
    ).groupBy("path", "site", "hour").agg(F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total"))
    return summed.join(months, "path").select("folder", "year", "month", "site", "hour", "total")


def workbook_gaps(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """What the monthly extract lacks: ``(folder, year, month, problem, found, wanted, found_sites, path)``, empty when whole.

    ``no workbook`` marks a month of a year with workbooks that has no file;
    ``site not found`` marks a month whose workbook holds fewer wanted sites
    in a qualifying table than were asked for (``found_sites`` lists the ones
    it does hold); ``no date in name`` marks a workbook (``path``) that belongs
    to no month.  Either way totals would be missing, so a pipeline fails on
    a non-empty report instead of writing a short year.
    """
    cells = materialize(cells)
    months = workbook_months(cells)
    keys = ["folder", "year", "month"]
    calendar = months.select("folder", "year").distinct().select("folder", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    absent = calendar.join(months, keys, "left_anti").select(*keys, F.lit("no workbook").alias("problem"))
    undated = dated_workbooks(cells).where("year is null or month is null").select(*keys, F.lit("no date in name").alias("problem"), "path")
    picks = scan_workbooks(cells.join(months.select("path"), "path"), sites)
    found = picks.groupBy("path").agg(F.sort_array(F.collect_set("site")).alias("found_sites"))
    short = months.join(found, "path", "left").select(*keys, F.lit("site not found").alias("problem"), "found_sites")
    wanted = F.broadcast(sites.agg(F.count_distinct("site").alias("wanted")))  # one row
    report = short.unionByName(absent, allowMissingColumns=True).unionByName(undated, allowMissingColumns=True)
    report = report.withColumn("found_sites", F.coalesce("found_sites", F.array().cast("array<string>"))).withColumn(
        "found", F.size("found_sites").cast("long"))
    return report.crossJoin(wanted).where((F.col("problem") != "site not found") | (F.col("found") < F.col("wanted"))).select(
        *keys, "problem", "found", "wanted", "found_sites", "path")


def first_sheet_table(cells: DataFrame) -> DataFrame:
    """Each workbook's first sheet as a table: its first non-empty row names the columns, all values text.

    One output row per later non-empty row, with ``source_file``.  The header
    names come from the data, so the pivot lists them first (one small
    aggregation); cells under an unnamed column are dropped.
    """
    first = cells.where(F.col("sheet") == 0)
    names = first.where(F.col("row_pos") == 0).select("path", "col", F.trim("text").alias("name"))
    body = first.where(F.col("row_pos") > 0).join(names, ["path", "col"])
    return body.groupBy(F.col("path").alias("source_file"), "row_pos").pivot("name").agg(F.first("text")).drop("row_pos")
