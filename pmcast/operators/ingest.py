"""Validation and key-merge of the raw measurement and weather feeds.

The measurement feed delivers records more than once, re-issues corrected
values under new record ids, and carries junk.  A PM2.5 row is kept when it
passes every rule; the curated table then holds one value per
``(station_id, sensor_id, ts)``: the version landed last (ties to the larger
record id).  Both merges are plain aggregations with map-side partial
aggregation, so repeated deliveries and hot stations collapse before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.config import LIVE_END, LIVE_START, PM25_MAX, PM25_MIN, PM25_UNITS
from pmcast.functions.ordering import rank_landed_at, rank_record_id, version_rank

READING_KEY = ["station_id", "sensor_id", "ts"]
WEATHER_KEY = ["station_id", "observed_at"]

# Outcomes of a raw measurement row, in the order the rules are applied.
READING_OUTCOMES = [
    "other_parameter",
    "null_value",
    "nan_value",
    "negative",
    "out_of_range",
    "bad_unit",
    "out_of_period",
    "superseded",
    "accepted",
]


def normalized_parameter(c: str = "parameter") -> Column:
    """Parameter name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def in_live_period(ts: str) -> Column:
    return (F.col(ts) >= F.lit(LIVE_START)) & (F.col(ts) < F.lit(LIVE_END))


def pm25_issue() -> Column:
    """The first validation rule a PM2.5 row breaks, or null when it is valid."""
    v = F.col("value")
    return (
        F.when(v.isNull(), "null_value")
        .when(F.isnan(v), "nan_value")
        .when(v < PM25_MIN, "negative")
        .when(v > PM25_MAX, "out_of_range")
        .when(F.col("unit").isNull() | ~F.col("unit").isin(PM25_UNITS), "bad_unit")
        .when(~in_live_period("ts"), "out_of_period")
    )


def pm25_is_valid() -> Column:
    """The validity rule as a plain conjunction, so each part reaches the Parquet scan."""
    v = F.col("value")
    return (
        v.isNotNull()
        & ~F.isnan(v)
        & (v >= PM25_MIN)
        & (v <= PM25_MAX)
        & F.col("unit").isin(PM25_UNITS)
        & in_live_period("ts")
    )


def is_pm25_row() -> Column:
    return normalized_parameter() == "pm25"


def classify_pm25(raw: DataFrame) -> DataFrame:
    """PM2.5 rows of the raw feed with an ``issue`` column (null when valid)."""
    return raw.where(normalized_parameter() == "pm25").withColumn("issue", pm25_issue())


def valid_pm25(raw: DataFrame) -> DataFrame:
    """Valid PM2.5 rows (copies not yet collapsed)."""
    return raw.where(is_pm25_row() & pm25_is_valid())


def quarantined_pm25(raw: DataFrame) -> DataFrame:
    """Invalid PM2.5 rows with their reason, each record id once."""
    return (
        classify_pm25(raw)
        .where(F.col("issue").isNotNull())
        .withColumnRenamed("issue", "reason")
        .dropDuplicates(["reading_id"])
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Collapse valid versions to one row per key: latest ``fetched_at``, then larger id.

    ``versions`` needs ``station_id, sensor_id, ts, value, reading_id,
    fetched_at``.  ``n_versions`` counts distinct record ids of the key, so
    repeated deliveries count once.
    """
    rank = version_rank("fetched_at", "reading_id")
    merged = versions.groupBy(*READING_KEY).agg(
        F.max_by("value", rank).alias("pm25"),
        F.max(rank).alias("_rank"),
        F.count_distinct("reading_id").cast("int").alias("n_versions"),
    )
    return merged.select(
        *READING_KEY,
        "pm25",
        rank_record_id(F.col("_rank")).alias("reading_id"),
        rank_landed_at(F.col("_rank")).alias("fetched_at"),
        "n_versions",
    )


def curated_pm25(raw: DataFrame) -> DataFrame:
    """The curated PM2.5 table: one merged value per station, sensor and time."""
    return merge_versions(valid_pm25(raw))


def weather_winners(raw: DataFrame) -> DataFrame:
    """One weather observation per ``(station_id, observed_at)`` in the live period.

    The row landed last wins, ties to the larger ``obs_id``; measures are
    copied as doubles with their nulls.  ``fetched_at`` of the winner is kept
    so that later landings can be merged against it.
    """
    rank = version_rank("fetched_at", "obs_id")
    measures = ["temp", "humidity", "wind_speed", "wind_deg"]
    merged = (
        raw.where(in_live_period("observed_at"))
        .groupBy(*WEATHER_KEY)
        .agg(*[F.max_by(F.col(m).cast("double"), rank).alias(m) for m in measures], F.max(rank).alias("_rank"))
    )
    return merged.select(
        *WEATHER_KEY,
        *measures,
        rank_record_id(F.col("_rank")).alias("obs_id"),
        rank_landed_at(F.col("_rank")).alias("fetched_at"),
    )


def curated_weather(raw: DataFrame) -> DataFrame:
    """The curated weather table (see :func:`weather_winners`), without ``fetched_at``."""
    return weather_winners(raw).drop("fetched_at")
