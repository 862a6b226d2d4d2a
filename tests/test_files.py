"""Charset detection and header conforming on files the tests write."""

import os
import re
import tempfile

import pytest

from hourweave.sources.files import conform_subway_export, detect_charsets, subway_exports_long, subway_header_meanings


def test_hour_headers():
    known = subway_header_meanings()
    cases = {"06시이전": 5, "24시이후": 24, "06-07시간대": 6, "06시-07시": 6, "6시": 6, "06시": 6, "역명": "station", "합계": None}
    assert {name: known[name] for name in cases} == cases


@pytest.mark.parametrize("columns, fault", [
    ("날짜, 역명, 구분, 06시, 비고", "unknown columns ['비고']"),
    ("날짜, 구분, 06시", "missing ['station']"),
    ("날짜, 수송일자, 역명, 구분, 06시", "not a subway export"),
    ("날짜, 역명, 구분, 06시, 6시", "not a subway export"),
])
def test_doubtful_headers_are_refused(spark, columns, fault):
    names = columns.split(", ")
    rows = spark.createDataFrame([("",) * len(names)], names)
    with pytest.raises(ValueError, match=re.escape(fault)):
        conform_subway_export(rows)


def test_only_files_with_broken_cells_are_read_whole(spark, tmp_path):
    # Made-up exports, the second with a line break inside a quoted station name.
    (tmp_path / "a.csv").write_text('날짜,역명,구분,06시\n2024-01-02,"가,역",승차,1\n', "utf-8")
    (tmp_path / "b.csv").write_text('날짜,역명,구분,06시\n2024-01-03,"가\n역",승차,2\n', "utf-8")
    broken = {os.path.basename(r.path): r.broken for r in detect_charsets(spark, f"{tmp_path}/*.csv").collect()}
    assert broken == {"a.csv": False, "b.csv": True}
    rows = subway_exports_long(spark, f"{tmp_path}/*.csv").orderBy("ride_date").collect()
    assert [(r.raw_station, r.hour, r.value) for r in rows] == [("가,역", 6, 1.0), ("가\n역", 6, 2.0)]


def test_cp949_file_keeps_extended_hangul(spark):
    folder = tempfile.mkdtemp(prefix="hourweave-csv-")
    # Made-up exports: one CP949 file with an extended-Hangul name, one UTF-8 file with the newer header.
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write("수송일자,호선,역명,승하차구분,06시이전,06-07시간대\n2023-01-02,2호선,똠방역,승차,1,2\n".encode("cp949"))
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write("날짜,호선,역명,구분,06시 이전,06시-07시\n2024-01-02,2호선,똠방 역,하차,\"1,000\",\n".encode("utf-8"))
    labels = {os.path.basename(r.path): r.charset for r in detect_charsets(spark, f"{folder}/*.csv").collect()}
    assert labels == {"a.csv": "cp949", "b.csv": "utf-8"}
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    rows = subway_exports_long(spark, f"{folder}/*.csv").orderBy("ride_date", "hour").collect()
    assert [(r.raw_station, r.station_key, r.hour, r.value) for r in rows] == [
        ("똠방역", "똠방", 5, 1.0), ("똠방역", "똠방", 6, 2.0), ("똠방 역", "똠방", 5, 1000.0), ("똠방 역", "똠방", 6, None)]
