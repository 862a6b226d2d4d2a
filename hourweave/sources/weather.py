"""Flatten stored weather archive responses.

Responses hold parallel JSON arrays under ``hourly`` or ``daily``.  Entries
pair with the ``time`` array by position: a missing or short array gives NULL,
extra entries are ignored.  ``posexplode`` over ``time`` plus ``get`` by
position does exactly that (``arrays_zip`` would null a whole row when one
array is missing).  When a location is fetched again, the latest fetch wins
per timestamp, ties going to the larger response id; the choice is a single
``max_by`` aggregate, so it combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourweave.functions.dates import wall_clock
from pyspark.sql import types as T

_D = T.ArrayType(T.DoubleType())

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("weather_code", _D),
                    T.StructField("temperature_2m", _D),
                    T.StructField("wind_speed_10m", _D),
                    T.StructField("precipitation", _D),
                    T.StructField("rain", _D),
                    T.StructField("snowfall", _D),
                ]
            ),
        )
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField(
            "daily",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("weather_code", _D),
                    T.StructField("temperature_2m_mean", _D),
                    T.StructField("precipitation_sum", _D),
                    T.StructField("snowfall_sum", _D),
                ]
            ),
        )
    ]
)

HOURLY_MEASURES = ["weather_code", "temperature_c", "wind_speed", "precipitation", "rain", "snowfall"]
DAILY_MEASURES = ["weather_code", "temperature_c", "precipitation_sum", "snowfall_sum"]


def _hour_ts(text):
    """Archive hour stamps come as ``yyyy-MM-ddTHH:mm`` or ``yyyy-MM-ddTHH``."""
    return F.coalesce(
        wall_clock(text, r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d)$", "$1 $2:00"),
        wall_clock(text, r"^(\d{4}-\d\d-\d\d)T(\d\d)$", "$1 $2:00:00"),
    )


def hourly_observations(responses: DataFrame) -> DataFrame:
    """One row per (response, time entry) of every hourly response, measures by position."""
    parsed = responses.where(F.col("granularity") == "hourly").select(
        "response_id", "location", "fetched_at", F.from_json("body", HOURLY_SCHEMA).hourly.alias("h")
    )
    exploded = parsed.select(
        "response_id", "location", "fetched_at", "h", F.posexplode("h.time").alias("pos", "time_text")
    )

    def at(name):
        return F.get(F.col(f"h.{name}"), F.col("pos"))

    return exploded.select(
        "location",
        _hour_ts(F.col("time_text")).alias("ts"),
        at("weather_code").cast("int").alias("weather_code"),
        at("temperature_2m").alias("temperature_c"),
        at("wind_speed_10m").alias("wind_speed"),
        at("precipitation").alias("precipitation"),
        at("rain").alias("rain"),
        at("snowfall").alias("snowfall"),
        "fetched_at",
        "response_id",
        F.col("pos").alias("position"),
    ).where(F.col("ts").isNotNull())


def daily_observations(responses: DataFrame) -> DataFrame:
    parsed = responses.where(F.col("granularity") == "daily").select(
        "response_id", "location", "fetched_at", F.from_json("body", DAILY_SCHEMA).daily.alias("d")
    )
    exploded = parsed.select(
        "response_id", "location", "fetched_at", "d", F.posexplode("d.time").alias("pos", "time_text")
    )

    def at(name):
        return F.get(F.col(f"d.{name}"), F.col("pos"))

    return exploded.select(
        "location",
        F.try_to_date(F.col("time_text"), "yyyy-MM-dd").alias("date"),
        at("weather_code").cast("int").alias("weather_code"),
        at("temperature_2m_mean").alias("temperature_c"),
        at("precipitation_sum").alias("precipitation_sum"),
        at("snowfall_sum").alias("snowfall_sum"),
        "fetched_at",
        "response_id",
        F.col("pos").alias("position"),
    ).where(F.col("date").isNotNull())


def latest_per_key(obs: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Keep, per key, every measure of the observation from the latest fetch (ties: larger response id, then the later entry)."""
    order = F.struct("fetched_at", "response_id", "position")
    picked = F.max_by(F.struct(*measures, "response_id", "fetched_at"), order).alias("w")
    return obs.groupBy(*keys).agg(picked).select(*keys, "w.*")
