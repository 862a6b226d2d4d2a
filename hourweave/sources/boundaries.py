"""District boundaries from GeoJSON files, as map services deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_boundaries(
    spark: SparkSession, path: str, wanted: list[str] | None = None, name: str = "district_name", code: str = "district_code"
) -> DataFrame:
    """(district_name, district_code, ring, points) of every district name in a file of polygon features.

    ``name`` and ``code`` are the features' properties that hold a district's
    name and code.  Names are compared exactly; of several features with one
    name the first counts, and of a polygon its outer ring.  ``wanted`` names
    districts that the file must have: a missing one is an error.
    """
    feature = (
        f"struct<properties: struct<`{name}`: string, `{code}`: bigint>, geometry: struct<coordinates: array<array<array<double>>>>>"
    )
    files = spark.read.schema(f"features array<{feature}>").option("multiLine", True).option("mode", "FAILFAST").json(path)
    features = files.select(F.col("_metadata.file_path").alias("file"), F.posexplode("features").alias("place", "f"))
    rings = features.select(
        F.struct("file", "place").alias("order"), F.col("f.properties")[name].alias("district_name"),
        F.col("f.properties")[code].alias("district_code"), F.get("f.geometry.coordinates", F.lit(0)).alias("ring"),
    ).where("district_name is not null")
    first = rings.groupBy("district_name").agg(F.min_by(F.struct("district_code", "ring"), "order").alias("first"))
    found = first.select("district_name", "first.*").withColumn("points", F.size("ring"))
    if wanted:
        present = {r.district_name for r in found.where(F.col("district_name").isin(wanted)).select("district_name").collect()}
        if missing := sorted(set(wanted) - present):
            raise ValueError(f"no boundary for {', '.join(missing)} in {path}")
    return found
