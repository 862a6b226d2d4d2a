"""Raw table access.

Each raw table is one Parquet dataset under a data folder, named after the
table.  Readers select only the columns a job needs so the scan prunes the
rest; filters written against the stored columns push down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
