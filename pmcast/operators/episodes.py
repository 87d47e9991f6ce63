"""Pollution episodes of a station, and the forecasts that warned of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.functions.quality import is_finite

THRESHOLD = 55.4
LONGEST_PAUSE_S = 3600
HOUR_MICROS = 3_600_000_000


def pollution_episodes(series: DataFrame, threshold: float = THRESHOLD, pause_s: int = LONGEST_PAUSE_S) -> DataFrame:
    """Runs of high buckets of a regular series, each starting at most ``pause_s`` after the one before.

    Returns station_id, start_ts and end_ts (starts of the first and last high bucket), n_high and peak_pm25.
    """
    high = series.where(F.round("pm25", 6) > threshold)
    # A session ends where nothing follows before its gap is over, so the gap lies just above the pause.
    episode = F.session_window("ts", f"{pause_s} seconds 1 microsecond")
    return high.groupBy("station_id", episode.alias("episode")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_high"), F.max("pm25").alias("peak_pm25")
    ).drop("episode")


def episode_warnings(episodes: DataFrame, forecasts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each episode with the earliest forecast that put a target inside it above the threshold.

    Episodes meet forecasts of their station hour by hour, so the join grows with the hours they last and
    not with a station's history.  ``lead_min`` is negative for late warnings.
    """
    hour = F.floor(F.unix_micros("target_ts") / F.lit(HOUR_MICROS))
    warnings = forecasts.where(is_finite("y_pred") & (F.col("y_pred") > threshold))
    warnings = warnings.groupBy("station_id", "target_ts").agg(F.min("scored_at").alias("scored_at")).withColumn("hour", hour)
    hours = F.sequence(*[F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS)) for c in ("start_ts", "end_ts")])
    inside = (F.col("target_ts") >= F.col("start_ts")) & (F.col("target_ts") <= F.col("end_ts"))
    first = (
        episodes.select("station_id", "start_ts", "end_ts", F.explode(hours).alias("hour"))
        .join(warnings, ["station_id", "hour"])
        .where(inside)
        .groupBy("station_id", "start_ts")
        .agg(F.min("scored_at").alias("warned_at"))
    )
    lead = (F.unix_micros("start_ts") - F.unix_micros("warned_at")) / F.lit(60e6)
    return episodes.join(first, ["station_id", "start_ts"], "left").withColumn("lead_min", lead)
