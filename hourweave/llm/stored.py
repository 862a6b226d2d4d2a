"""Intermediate tables written to the cluster's shared folder, which cuts lineage and survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourweave.sources.scratch import run_dir


class Stored:
    """A table written under the shared checkpoint folder, which can be removed once nothing reads it."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.spark: SparkSession = df.sparkSession
        self.path = run_dir(self.spark, name)
        df.write.parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet under the shared checkpoint folder and read them back."""
    return Stored(df, name).table
