"""Mixed-format reading: Parquet, CSV in two charsets and a workbook united by column name."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from hourweave.sources.files import read_any
from xlsx_builder import workbook


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
            .config("spark.ui.enabled", "false").getOrCreate())


@pytest.fixture(scope="module")
def files():
    d = tempfile.mkdtemp(prefix="read-any-")
    pd.DataFrame({"lot": ["가라주차장"], "cars": [5]}).to_parquet(os.path.join(d, "a.parquet"))
    with open(os.path.join(d, "b.csv"), "wb") as fh:
        fh.write("lot,cars,note\n나라주차장,7,비고\n".encode("cp949"))
    with open(os.path.join(d, "c.csv"), "wb") as fh:
        fh.write("﻿lot,cars\n다라주차장,9\n".encode("utf-8"))
    with open(os.path.join(d, "d.xlsx"), "wb") as fh:
        fh.write(workbook([("s1", {1: ["lot", "cars"], 2: ["라라주차장", 11], 4: ["마라주차장", None]}),
                           ("s2", {1: ["lot"], 2: ["ignored"]})]))
    return d


def test_formats_meet_by_name(spark, files):
    paths = [os.path.join(files, n) for n in ["a.parquet", "b.csv", "c.csv", "d.xlsx"]]
    rows = sorted((r.lot, r.cars, r.note) for r in read_any(spark, paths).collect())
    assert rows == [("가라주차장", "5", None), ("나라주차장", "7", "비고"), ("다라주차장", "9", None),
                    ("라라주차장", "11", None), ("마라주차장", None, None)]


def test_other_extensions_refused(spark, files):
    with pytest.raises(ValueError):
        read_any(spark, [os.path.join(files, "a.parquet"), os.path.join(files, "x.json")])
