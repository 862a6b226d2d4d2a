"""Column functions on small hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from hourweave.functions.dates import loose_date, packed_date, slot_timestamp
from hourweave.functions.numbers import loose_number
from hourweave.functions.text import station_key, trim_unicode


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_station_key(spark):
    got = one_col(spark, ["역삼역 (2번)", "가라가서 역", "가라가서역(2호선)", " 가라가서　", "가 라 가 서", None], station_key)
    assert got == ["삼", "가라가서", "가라가서", "가라가서", "가라가서", None]


def test_trim_unicode_keeps_inner_spaces(spark):
    assert one_col(spark, ["  가라 대교　", "다리 "], trim_unicode) == ["가라 대교", "다리"]


def test_loose_date(spark):
    got = one_col(spark, ["on 2024.1.5 (Fri)", "n/a", "2024/01/05 (금)", "20240105", "2024-02-30", "", None], loose_date)
    assert got == [dt.date(2024, 1, 5), None, dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_packed_date(spark):
    got = one_col(spark, [20230101, 20231301, 2023011, None], packed_date, "bigint")
    assert got == [dt.date(2023, 1, 1), None, None, None]


def test_loose_number(spark):
    got = one_col(spark, ["1,234대", "1234", "-", "", None, "12.5"], loose_number)
    assert got == [1234.0, 1234.0, None, None, None, 12.5]


def test_slot_timestamp_formats(spark):
    got = one_col(spark, ["2023-01-01 07:30:00", "2023-01-01 07", "2023.01.01T07:15", "24:00 집계오류", "", None],
                  lambda c: F.hour(slot_timestamp(c)))
    assert got == [7, 7, 7, None, None, None]
