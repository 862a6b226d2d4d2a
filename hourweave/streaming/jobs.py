"""Streaming jobs over tables that keep receiving rows.

Each job reads its source as a file stream, and every micro-batch is merged
into a date-partitioned result by ``upsert_by_date``: late rows (a gate row
logged days later, a trip after later days, a month of weather fetched
again) update the days they belong to instead of being dropped, replayed
batches change nothing, and the final table equals the batch job over all
rows.  Results are rebuilt by month, or by day with ``period="day"``.  Stream offsets live in ``<work_dir>/checkpoint``; running a job again
with the same ``work_dir`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourweave.operators.occupancy import free_bounded
from hourweave.plans import common as C
from hourweave.sources.scratch import run_dir
from hourweave.sources.tables import table_path
from hourweave.sources.weather import HOURLY_MEASURES, hourly_observations, latest_per_key
from hourweave.streaming.upsert import read_result, upsert_by_date


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table (a folder of files, or one file), schema taken from the table."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file stream watches folders; a single-file table is matched by a glob on its name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def run_upsert_stream(
    spark: SparkSession,
    stream: DataFrame,
    work_dir: str,
    prepare: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    quarantine: Callable[[DataFrame], DataFrame] | None = None,
    period: str = "month",
) -> DataFrame:
    """Run ``stream`` to the end of its input, merging every batch; return the result table."""
    store, table = f"{work_dir}/store", f"{work_dir}/table"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.dropDuplicates()
        if quarantine is not None:
            bad = quarantine(batch)
            bad.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={epoch_id}")
        upsert_by_date(spark, prepare(batch), store, table, compute, period)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_result(spark, table, compute(prepare(spark.createDataFrame([], stream.schema))))


# ---------------------------------------------------------------- car-park gate log


def _gate_prepare(batch: DataFrame) -> DataFrame:
    return C.parse_gate_rows(batch).where(F.col("date").isNotNull())


def _gate_quarantine(batch: DataFrame) -> DataFrame:
    return C.parse_gate_rows(batch).where(F.col("date").isNull()).drop("date", "hour")


def _rollup(store: DataFrame) -> DataFrame:
    return C.rollup_gate_rows(store)


def _free_share(store: DataFrame) -> DataFrame:
    return free_bounded(C.rollup_gate_rows(store))


def stream_lot_hourly_rollup(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None, period: str = "month") -> DataFrame:
    out = run_upsert_stream(spark, source_stream(spark, source, max_files), work_dir, _gate_prepare, _rollup, _gate_quarantine, period=period)
    return out.select("lot", "date", "hour", "capacity", "cars_in", "cars_out", "gate_rows")


def stream_free_share(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None, period: str = "month") -> DataFrame:
    out = run_upsert_stream(spark, source_stream(spark, source, max_files), work_dir, _gate_prepare, _free_share, _gate_quarantine, period=period)
    return out.select("lot", "date", "hour", "free", "free_share")


def streaming_lot_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate log read as a stream, kept as one row per lot, date and hour (added counts, largest capacity)."""
    return stream_lot_hourly_rollup(spark, table_path(data_dir, "parking_hourly"), run_dir(spark, "lot-hourly-rollup"))


def streaming_free_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate log read as a stream, kept as the bounded free share per lot, date and hour 7-23."""
    return stream_free_share(spark, table_path(data_dir, "parking_hourly"), run_dir(spark, "free-share"))


# ---------------------------------------------------------------- bikes


def _bike_prepare(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("basis") == C.BIKE_DEPARTURE).withColumn("date", C.packed_date(F.col("trip_date")))
    return rows.where(F.col("date").isNotNull())


def _dock_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("start_dock_id", "date", C.hour_of_slot(F.col("slot_hhmm")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("trip_count").alias("trips"))


def stream_dock_hourly_counts(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None, period: str = "month") -> DataFrame:
    out = run_upsert_stream(spark, source_stream(spark, source, max_files), work_dir, _bike_prepare, _dock_counts, period=period)
    return out.select("start_dock_id", "date", "hour", "rows", "trips")


def streaming_dock_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike trips read as a stream, kept as departures and trips per start dock, date and hour."""
    return stream_dock_hourly_counts(spark, table_path(data_dir, "bike_trips"), run_dir(spark, "dock-hourly"))


# ---------------------------------------------------------------- subway


def _subway_prepare(batch: DataFrame) -> DataFrame:
    return batch.withColumn("date", F.col("ride_date"))


def _subway_totals(store: DataFrame) -> DataFrame:
    keyed = store.withColumn("station_key", C.station_key(F.col("station")))
    return keyed.groupBy("station_key", "date", "direction").agg(F.sum(C.subway_total()).alias("riders"))


def stream_subway_daily_totals(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None, period: str = "month") -> DataFrame:
    out = run_upsert_stream(spark, source_stream(spark, source, max_files), work_dir, _subway_prepare, _subway_totals, period=period)
    return out.select("station_key", F.col("date").alias("ride_date"), "direction", "riders")


def streaming_subway_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subway rows read as a stream, kept as daily riders per station key and direction label."""
    return stream_subway_daily_totals(spark, table_path(data_dir, "subway_counts"), run_dir(spark, "subway-daily"))


# ---------------------------------------------------------------- weather


def _weather_prepare(batch: DataFrame) -> DataFrame:
    return hourly_observations(batch).withColumn("date", F.to_date("ts"))


def _weather_latest(store: DataFrame) -> DataFrame:
    return latest_per_key(store, ["location", "ts"], HOURLY_MEASURES).withColumn("date", F.to_date("ts"))


def stream_weather_latest(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None, period: str = "month") -> DataFrame:
    out = run_upsert_stream(spark, source_stream(spark, source, max_files), work_dir, _weather_prepare, _weather_latest, period=period)
    return out.select("location", "ts", *HOURLY_MEASURES, "response_id")


def streaming_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather responses read as a stream, kept as the latest-fetch observation per location and hour."""
    return stream_weather_latest(spark, table_path(data_dir, "weather_responses"), run_dir(spark, "weather-latest"))
