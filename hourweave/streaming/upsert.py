"""Idempotent upsert of date-partitioned results.

Rows can arrive late (a gate row logged days after its hour, a bike trip
after later days, a weather month fetched again), so results cannot be
finalised by a watermark.  Instead every batch

1. adds its distinct rows to a *store* partitioned by period (month or day),
   skipping rows the store already holds (a null-safe anti join), so
   replaying a batch after a stop never doubles a row;
2. rebuilds the result for every period the batch touched from the store
   (partition pruning through a semi join on the partition column); and
3. replaces exactly those periods of the result (dynamic partition overwrite).

A period's rows are spread over as many tasks as their size asks for.  Months
keep the number of files low; with days a late row only rebuilds its own day,
which pays once a day fills files of its own.

Step 2 and 3 are pure functions of the store, so the final table equals the
batch job over all rows, whatever the order and size of the batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.sources.scratch import materialize
from hourweave.sources.sinks import replace_partitions


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no store yet, or one without files
            raise
        return None


#: Partition column: the first day of the period.
PART = "part_from"


def _with_part(df: DataFrame, period: str) -> DataFrame:
    return df.withColumn(PART, F.date_trunc(period, "date").cast("date"))


def upsert_by_date(
    spark: SparkSession,
    new_rows: DataFrame,
    store_path: str,
    table_path: str,
    compute: Callable[[DataFrame], DataFrame],
    period: str = "month",
) -> DataFrame:
    """Add ``new_rows`` (which carry a ``date`` column) to the store and rebuild the touched periods; return the whole result."""
    cols = new_rows.columns
    new_rows = materialize(_with_part(new_rows, period))  # parsed once, read for the periods and for the rows
    touched = new_rows.select(PART).distinct()
    existing = _read_if_exists(spark, store_path)
    if existing is not None:
        ex = existing.join(touched, PART, "left_semi").select(*cols)
        same = reduce(lambda a, b: a & b, [new_rows[c].eqNullSafe(ex[c]) for c in cols])
        fresh = new_rows.join(ex, same, "left_anti")
    else:
        fresh = new_rows
    fresh.hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(store_path)
    store = spark.read.schema(fresh.schema).parquet(store_path).join(touched, PART, "left_semi").select(*cols)
    result = _with_part(compute(store), period)
    replace_partitions(result.hint("rebalance", PART), table_path, [PART])
    return spark.read.schema(result.schema).parquet(table_path).drop(PART)


def read_result(spark: SparkSession, table_path: str, empty: DataFrame) -> DataFrame:
    """The whole result; ``empty`` has its columns and stands in for a table that no row has reached."""
    found = _read_if_exists(spark, table_path)
    return empty if found is None else found.drop(PART)
