"""Files, responses and streams that hold something unexpected; all content is made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hourweave.functions.numbers import number_or_zero
from hourweave.plans import common as C
from hourweave.plans import exports
from hourweave.sources.sinks import write_csv
from hourweave.sources.workbooks import scan_workbooks
from hourweave.streaming.jobs import stream_lot_hourly_rollup


def test_file_that_no_charset_decodes_is_an_error(spark, tmp_path):
    files = [("good.csv", "날짜,주차장,이용건수\n2024-01-01,a,5\n".encode("cp949")), ("bad.csv", b"\xff\xff\xff")]
    spark.createDataFrame(files, "file_path string, content binary").write.parquet(f"{tmp_path}/parking_exports.parquet")
    with pytest.raises(Exception, match="decodes bad.csv"):
        exports.car_park_exports(spark, str(tmp_path)).collect()


def test_later_entry_of_a_repeated_hour_counts(spark, tmp_path):
    body = {"hourly": {"time": ["2024-01-01T07:00"] * 3, "temperature_2m": [3.0, 9.0, 5.0]}}
    row = (1, "가동", "hourly", dt.datetime(2024, 2, 1), json.dumps(body))
    spark.createDataFrame([row], "response_id long, location string, granularity string, fetched_at timestamp, body string").write.parquet(
        f"{tmp_path}/weather_responses.parquet")
    assert [r.temperature_c for r in C.hourly_weather_latest(spark, str(tmp_path)).collect()] == [5.0]


def test_sites_with_wide_spaces_are_found(spark):
    cells = [("f", 0, "s", 0, i, f"{h:02d}　시") for i, h in enumerate(range(6, 24), 1)] + [("f", 0, "s", 1, 0, "가 나　대교")]
    cells = spark.createDataFrame(cells, "path string, sheet int, sheet_name string, row_pos int, col int, text string")
    assert scan_workbooks(cells, spark.createDataFrame([("가나대교",)], "site string")).count() == 1


def test_stream_of_unreadable_rows_gives_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([("a", "no time", 5, 3, 0)], "lot string, slot_text string, capacity long, cars_in long, cars_out long")
    rows.write.parquet(f"{tmp_path}/gates")
    out = stream_lot_hourly_rollup(spark, f"{tmp_path}/gates", f"{tmp_path}/work")
    assert out.collect() == [] and "gate_rows" in out.columns


def test_csv_with_and_without_a_mark(spark, tmp_path):
    rows = spark.createDataFrame([(dt.date(2024, 1, 5), "강남, 역", None)], "date date, name string, n int").coalesce(1)
    for bom in (False, True):
        folder = tmp_path / str(bom)
        write_csv(rows, str(folder), bom=bom)
        text = next(folder.glob("*.csv")).read_text(encoding="utf-8")
        assert text == "﻿" * bom + 'date,name,n\n2024-01-05,"강남, 역",\n'


def test_numbers_that_count_as_nothing(spark):
    texts = ["5", " 2.5 ", "1,234", "", None, "NaN", "x"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(number_or_zero(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == [5.0, 2.5, 0, 0, 0, 0, 0]
