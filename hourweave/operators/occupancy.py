"""Free-space models for car parks from hourly inflow and outflow.

Two models are kept because they answer different questions:

* cumulative: capacity plus the day's running (out - in) from the first row,
  clipped to [0, capacity] only afterwards - a window sum per lot and day;
* bounded: full at 07:00, then each hour's (out - in) applied and clipped at
  every step.  Clipping inside the recurrence cannot be written as a window
  sum, so each lot-day (at most 17 hours) is folded with ``aggregate`` over
  its sorted hours, a bounded array per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lot_capacity(cells: DataFrame) -> DataFrame:
    """Capacity of a lot: that of its earliest (date, hour) row with a capacity."""
    return cells.where(F.col("capacity").isNotNull()).groupBy("lot").agg(
        F.min_by("capacity", F.struct("date", "hour")).alias("lot_capacity")
    )


def free_cumulative(cells: DataFrame) -> DataFrame:
    """(lot, date, hour, free) with free = min(C, max(0, C + running(out - in)))."""
    cap = lot_capacity(cells)
    w = Window.partitionBy("lot", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.sum(F.col("cars_out") - F.col("cars_in")).over(w)
    c = F.col("lot_capacity")
    return cells.join(cap, "lot", "left").withColumn(
        "free", F.least(c, F.greatest(F.lit(0), c + run)).cast("bigint")
    )


_FOLD = """
aggregate(
  rows,
  CAST(array() AS ARRAY<BIGINT>),
  (free, r) -> array_append(free,
    CASE WHEN capacity IS NULL THEN NULL
         WHEN size(free) = 0 AND r.hour = {reset} THEN capacity
         ELSE least(capacity, greatest(0, coalesce(try_element_at(free, -1), capacity) + r.cars_out - r.cars_in)) END)
)
"""


def bounded_days(cells: DataFrame, reset_hour: int = 7, last_hour: int = 23, beside: tuple[str, ...] = ()) -> DataFrame:
    """(lot, date, capacity, hour, free), full at ``reset_hour`` and clipped at every step.

    The capacity is that of the day's earliest row from ``reset_hour`` on; where
    it is NULL, so are the free spaces of that day.  ``beside`` names hourly
    columns (cars_in, cars_out) to keep.
    """
    day = cells.where(F.col("hour").between(reset_hour, last_hour)).groupBy("lot", "date").agg(
        F.array_sort(F.collect_list(F.struct("hour", "capacity", "cars_in", "cars_out"))).alias("rows")
    )
    day = day.withColumn("capacity", F.element_at("rows", 1).capacity)
    day = day.withColumn("free", F.expr(_FOLD.format(reset=reset_hour)))
    hours = F.arrays_zip(*(F.col(f"rows.{name}").alias(name) for name in ("hour", *beside)), F.col("free"))
    return day.select("lot", "date", "capacity", F.inline(hours)).withColumn("free", F.col("free").cast("bigint"))


def free_bounded(cells: DataFrame, reset_hour: int = 7, last_hour: int = 23) -> DataFrame:
    """(lot, date, hour, free, free_share) of ``bounded_days``; the share is free / capacity, 0 when that is 0 or NULL."""
    capacity = F.col("capacity")
    share = F.when(capacity.isNull() | (capacity == 0), F.lit(0.0)).otherwise(F.col("free") / capacity)
    return bounded_days(cells, reset_hour, last_hour).select("lot", "date", "hour", "free", share.alias("free_share"))


def full_periods(days: DataFrame) -> DataFrame:
    """Longest runs of consecutive full hours per lot and date: start_hour, end_hour, hours and the cars that still entered.

    Within a run the hour and its rank among the full hours grow alike, so
    their difference names the run.  Days without a capacity are never full.
    """
    full = days.where((F.col("capacity") > 0) & (F.col("free") == 0))
    rank = F.row_number().over(Window.partitionBy("lot", "date").orderBy("hour"))
    return full.withColumn("run", F.col("hour") - rank).groupBy("lot", "date", "run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").cast("int").alias("hours"), F.sum("cars_in").alias("cars_in"),
    ).drop("run")
