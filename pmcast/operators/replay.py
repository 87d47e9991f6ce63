"""Features as they were known at an earlier time.

Two times matter: when a value was measured, and when it landed.  Each request names a bucket and the
moment from which nothing later counts.  It is sent to the few buckets its features come from, meets the
versions of their readings there, and keeps those that had landed.  Work is keyed by station and bucket,
so no table is rebuilt per request and no station's history meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.config import SPEC_15M, WEATHER_MEASURES, WEATHER_TOLERANCE_S, SeriesSpec
from pmcast.functions.ordering import version_rank
from pmcast.functions.stats import mean_and_std
from pmcast.functions.timecols import MICROS_PER_SECOND, bucket_start, calendar_columns, shift_seconds
from pmcast.operators.ingest import in_live_period, valid_pm25

HOUR = 3600


def _series_as_known(asked: DataFrame, readings: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Per request: the value of its bucket, the lags and the trailing statistics."""
    offsets = sorted({*range(spec.window_steps), *(k for k, _ in spec.lags)})
    needed = asked.select("request", "station_id", "ts", "known_at", F.explode(F.array(*map(F.lit, offsets))).alias("back"))
    needed = needed.select("request", "station_id", "known_at", "back", shift_seconds("ts", -F.col("back") * spec.step_s).alias("bucket"))
    versions = valid_pm25(readings).select(
        "station_id",
        bucket_start("ts", spec.step_s).alias("bucket"),
        "sensor_id",
        F.col("ts").alias("measured_at"),
        "value",
        "fetched_at",
        version_rank("fetched_at", "reading_id").alias("rank"),
    )
    landed = needed.join(versions, ["station_id", "bucket"]).where(F.col("fetched_at") <= F.col("known_at"))
    values = landed.groupBy("request", "back", "sensor_id", "measured_at").agg(F.max_by("value", "rank").alias("value"))
    buckets = values.groupBy("request").agg(*[F.avg(F.when(F.col("back") == k, F.col("value"))).alias(f"at_{k}") for k in offsets])
    mean, std = mean_and_std([F.col(f"at_{k}") for k in range(spec.window_steps)])
    return buckets.where("at_0 is not null").select(
        "request",
        F.col("at_0").alias("pm25"),
        *[F.col(f"at_{k}").alias(name) for k, name in spec.lags],
        mean.alias(spec.mean_name),
        *([std.alias(spec.std_name)] if spec.std_name else []),
    )


def _weather_as_known(asked: DataFrame, weather: DataFrame, tolerance_s: int) -> DataFrame:
    """Per request: the measures of the latest observation at or before its bucket that had landed."""
    hour = HOUR * MICROS_PER_SECOND
    micros = F.unix_micros("ts")
    hours = F.sequence(F.floor((micros - tolerance_s * MICROS_PER_SECOND) / F.lit(hour)), F.floor(micros / F.lit(hour)))
    needed = asked.select("request", "station_id", "ts", "known_at", F.explode(hours).alias("hour"))
    observed = weather.where(in_live_period("observed_at")).select(
        "station_id",
        F.floor(F.unix_micros("observed_at") / F.lit(hour)).alias("hour"),
        "observed_at",
        "fetched_at",
        version_rank("fetched_at", "obs_id").alias("rank"),
        *[F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES],
    )
    age = F.unix_micros("ts") - F.unix_micros("observed_at")
    landed = needed.join(observed, ["station_id", "hour"]).where(
        (F.col("fetched_at") <= F.col("known_at")) & (age >= 0) & (age <= tolerance_s * MICROS_PER_SECOND)
    )
    winners = landed.groupBy("request", "observed_at").agg(*[F.max_by(m, "rank").alias(m) for m in WEATHER_MEASURES])
    return winners.groupBy("request").agg(*[F.max_by(m, "observed_at").alias(m) for m in WEATHER_MEASURES])


def features_as_known(
    asked: DataFrame, readings: DataFrame, weather: DataFrame, spec: SeriesSpec = SPEC_15M, tolerance_s: int = WEATHER_TOLERANCE_S
) -> DataFrame:
    """The features a bucket had when only rows landed by ``known_at`` existed.

    ``asked`` has one row per ``request`` (its key) with station_id, ts (a bucket's start) and known_at;
    ``readings`` and ``weather`` are the raw feeds.  Returns every request with ``spec.features``.  Where the
    bucket held no reading yet, all measured features are null; the calendar always comes from ``ts``.
    """
    series = _series_as_known(asked, readings, spec)
    with_weather = series.join(_weather_as_known(asked, weather, tolerance_s), "request", "left")
    found = asked.select("request", "station_id", "ts").join(with_weather, "request", "left")
    return found.select("*", *calendar_columns("ts")).select("request", "station_id", "ts", *spec.features)
