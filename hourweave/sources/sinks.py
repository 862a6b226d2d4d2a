"""Writers.  Running a job again with the same folder replaces what it wrote and never appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def save(df: DataFrame, path: str, gathered: bool = False, **parts: Column) -> DataFrame:
    """Replace the table at ``path`` by ``df``, laid out in a folder per value of ``parts``, and read it back.

    The layout columns are named ``part_...`` and stand beside the table's own:
    a folder's name cannot tell an empty text from NULL, nor a code from a number.
    Rows are brought together by folder first, unless they are ``gathered`` already.
    """
    names = [f"part_{name}" for name in parts]
    rows = df.select("*", *(value.alias(name) for name, value in zip(names, parts.values())))
    if names and not gathered:
        rows = rows.hint("rebalance", *names)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*names).parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path).select(*df.columns)


def save_documents(docs: DataFrame, path: str, keys: list[str]) -> None:
    """Write the text column ``document`` of every row to a folder of its own, named by ``keys``."""
    docs.select(*keys, "document").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy(*keys).text(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly those partitions of the table at ``path`` that occur in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, bom: bool = False) -> str:
    """Header CSV with ISO dates, UTF-8; with ``bom`` the header starts with U+FEFF."""
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "﻿" + first)
    w = out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)
    return path
