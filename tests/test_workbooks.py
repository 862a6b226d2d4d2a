"""Monthly workbook scan: header detection, site column choice and totals against a brute-force count."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from xlsx_builder import workbook

from hourweave.sources.workbooks import scan_workbooks, workbook_cells, workbook_gaps, workbook_site_totals, xlsx_cells

HOURS = [f"{h:02d}시" for h in range(6, 24)]

# Made-up monthly layouts.  January: a summary sheet naming the site without
# hours, then the table under two title rows with a blank row between, the
# site in column C, one junk cell and one empty cell among the hours.
JANUARY = [
    ("summary", {1: ["site", "total"], 2: ["Bridge A", 1000]}),
    ("hourly", {
        1: ["January traffic"],
        3: ["(vehicles)"],
        4: ["date", "dir", "site"] + HOURS,
        5: ["20240101", "in", "Bridge A"] + list(range(1, 19)),
        6: ["20240101", "out", "Bridge  A "] + [10] * 17 + ["n/a"],
        7: ["20240101", "in", "Bridge B"] + [100] * 18,
        8: ["20240102", "in", "Bridge A"] + [None] * 18,
    }),
]
# February: hours spelled without the leading zero, the site first, a second
# "06시" column to the right that must be ignored, Bridge B absent.
FEBRUARY = [
    ("data", {
        1: ["site"] + [f"{h} 시" for h in range(6, 24)] + ["06시"],
        2: ["Bridge A"] + [2] * 18 + [999],
        3: ["Bridge A"] + [3] * 18 + [999],
    }),
]


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
            .config("spark.ui.enabled", "false").getOrCreate())


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="workbooks-")
    for name, sheets in [("01_2024_traffic.xlsx", JANUARY), ("02_2024_traffic.xlsx", FEBRUARY)]:
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(workbook(sheets))
    return d


def test_cells_skip_blank_rows_and_resolve_strings():
    cells = list(xlsx_cells("f", workbook(JANUARY)))
    hourly = [c for c in cells if c[1] == 1]
    assert {c[3] for c in hourly} == set(range(7))
    assert ("f", 1, "hourly", 2, 2, "site") in hourly


def test_scan_picks_table_sheet_and_site_column(spark, folder):
    sites = spark.createDataFrame([("Bridge A",), ("Bridge B",)], "site string")
    picks = {(os.path.basename(r.path), r.site): (r.sheet, r.header_pos, r.site_col)
             for r in scan_workbooks(workbook_cells(spark, folder), sites).collect()}
    assert picks == {
        ("01_2024_traffic.xlsx", "Bridge A"): (1, 2, 2),
        ("01_2024_traffic.xlsx", "Bridge B"): (1, 2, 2),
        ("02_2024_traffic.xlsx", "Bridge A"): (0, 0, 0),
    }


def test_totals_match_brute_force(spark, folder):
    sites = spark.createDataFrame([("Bridge A",), ("Bridge B",)], "site string")
    got = {(r.month, r.site, r.hour): r.total for r in workbook_site_totals(workbook_cells(spark, folder), sites).collect()}
    want = {}
    for i, h in enumerate(range(6, 24)):
        want[(1, "Bridge A", h)] = float((i + 1) + (10 if h < 23 else 0))
        want[(1, "Bridge B", h)] = 100.0
        want[(2, "Bridge A", h)] = 5.0
    assert got == want


def test_gaps_report_missing_months_and_sites(spark, folder):
    sites = spark.createDataFrame([("Bridge A",), ("Bridge B",)], "site string")
    rows = {(r.month, r.problem, r.found, r.wanted, tuple(r.found_sites))
            for r in workbook_gaps(workbook_cells(spark, folder), sites).collect()}
    assert (2, "site not found", 1, 2, ("Bridge A",)) in rows
    assert {m for m, p, *_ in rows if p == "no workbook"} == set(range(3, 13))
    assert len(rows) == 11
