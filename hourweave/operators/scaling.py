"""Min-max scaling and share weights.

Profiles (one row per key and hour) are scaled with a window partitioned by
the profile keys, a few dozen rows per partition.  Fact-level rows are scaled
by a grouped min/max joined back, so no window ever holds a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scaled(x: Column, lo: Column, hi: Column, constant: Column) -> Column:
    return F.when(hi.isNull() | (hi == lo), constant).otherwise((x - lo) / (hi - lo))


def minmax_over(df: DataFrame, keys: list[str], col: str, out: str, constant: float | None = 0.0) -> DataFrame:
    """(x - min)/(max - min) within ``keys``; a constant or all-NULL group gives ``constant``."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    return df.withColumn(out, _scaled(F.col(col), lo, hi, F.lit(constant).cast("double")))


def minmax_by_group(df: DataFrame, keys: list[str], col: str, out: str, constant: float | None = 0.0) -> DataFrame:
    """The same scaling for large fact tables: a grouped min/max joined back on ``keys``."""
    rng = df.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = df.join(rng, keys, "left")
    return j.withColumn(out, _scaled(F.col(col), F.col("_lo"), F.col("_hi"), F.lit(constant).cast("double"))).drop(
        "_lo", "_hi"
    )


def shares_over(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Min-max within ``keys`` then divide by the sum, so shares total 1; a constant curve gives equal shares."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    x = F.when(hi == lo, F.lit(1.0)).otherwise((F.col(col) - lo) / (hi - lo))
    tmp = df.withColumn("_x", x)
    return tmp.withColumn(out, F.col("_x") / F.sum("_x").over(w)).drop("_x")
