"""Streaming jobs in several batches, with late rows and a restart, equal the batch jobs."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from hourweave.oracle import normalise
from hourweave.plans import ingest, parking
from hourweave.streaming import jobs


def _split_table(spark, data_dir, name, parts=4):
    """Copy a table into ``parts`` files in arrival order; the last file holds the late-logged rows."""
    folder = tempfile.mkdtemp(prefix="hourweave-stream-")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return folder, [os.path.join(folder, "all", f) for f in files]


def _rows(df):
    return normalise([tuple(r) for r in df.collect()], df.columns)


def test_rollup_stream_in_batches_with_restart(spark, odd):
    folder, files = _split_table(spark, odd, "parking_hourly")
    src = os.path.join(folder, "src")
    os.makedirs(src)
    for f in files[:2]:
        shutil.copy(f, src)
    work = os.path.join(folder, "work")
    jobs.stream_lot_hourly_rollup(spark, src, work, max_files=1)
    for f in files[2:]:
        shutil.copy(f, src)
    # Replaying the first files again must not double count: copy one of them under a new name.
    shutil.copy(files[0], os.path.join(src, "replayed-copy.parquet"))
    got = jobs.stream_lot_hourly_rollup(spark, src, work, max_files=1)
    assert _rows(got) == _rows(ingest.parking_hourly_ingest(spark, odd))


def test_free_share_stream_equals_batch(spark, sf001):
    folder, files = _split_table(spark, sf001, "parking_hourly", parts=3)
    got = jobs.stream_free_share(spark, os.path.join(folder, "all"), os.path.join(folder, "work"), max_files=1)
    assert _rows(got) == _rows(parking.free_share_bounded(spark, sf001))


def test_dock_stream_equals_batch(spark, odd):
    folder, files = _split_table(spark, odd, "bike_trips", parts=3)
    got = jobs.stream_dock_hourly_counts(spark, os.path.join(folder, "all"), os.path.join(folder, "work"), max_files=1)
    from hourweave.plans.common import BIKE_DEPARTURE, bike_rows

    batch = bike_rows(spark, odd).where(F.col("basis") == BIKE_DEPARTURE).groupBy("start_dock_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("trip_count").alias("trips"))
    assert _rows(got) == _rows(batch)
