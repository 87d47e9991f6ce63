"""Regular series and the features derived from them.

``resample`` turns curated measurements into one mean per station and
epoch-aligned bucket.  ``series_features`` attaches lags, trailing window
statistics and the forward label.  Instead of a window over each station's
whole history it sends every bucket's value to the few buckets that need it
(``t + k * step`` for each offset ``k``) and aggregates by
``(station_id, ts)``.  The work is keyed by bucket, so it spreads evenly
whatever the number of stations or the length of a series, and a gap never
shifts values: a bucket that is absent simply sends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmcast.config import STEP_15M, SeriesSpec
from pmcast.functions.stats import mean_and_std
from pmcast.functions.timecols import MICROS_PER_SECOND, bucket_start, shift_seconds


def resample(curated: DataFrame, step_s: int = STEP_15M, value_col: str = "pm25") -> DataFrame:
    """Mean of all values per station and ``[t, t + step)`` bucket, labelled ``t``.

    Empty buckets stay absent.  Output: ``station_id, ts, pm25, n_values``.
    """
    return curated.groupBy("station_id", bucket_start("ts", step_s).alias("ts")).agg(
        F.avg(value_col).alias("pm25"), F.count(value_col).alias("n_values")
    )


def _shift_offsets(spec: SeriesSpec) -> list[int]:
    offsets = {0, -spec.horizon_steps}
    offsets.update(k for k, _ in spec.lags)
    offsets.update(range(spec.window_steps))
    return sorted(offsets)


def series_features(
    series: DataFrame,
    spec: SeriesSpec,
    value_col: str = "pm25",
    lags: bool = True,
    window: bool = True,
    label: bool = True,
) -> DataFrame:
    """Lags, trailing mean and deviation, and the label of a regular series.

    ``series`` holds one row per ``(station_id, ts)``.  For a bucket ``t``:
    a lag of ``k`` steps is the value of bucket ``t - k * step`` (null if
    absent); the trailing mean and sample deviation cover the present buckets
    starting in ``(t - window_steps * step, t]``; the label is the value of
    bucket ``t + horizon_steps * step``.  The window values are gathered per
    row and reduced by :func:`pmcast.functions.stats.mean_and_std`, so the
    statistics do not depend on the order in which partials were merged.
    """
    offsets = _shift_offsets(spec)
    step_us = spec.step_s * MICROS_PER_SECOND
    k = F.col("_k")
    v = F.col("_v")
    shifted = series.select(
        "station_id",
        "ts",
        F.col(value_col).alias("_v"),
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_k"),
    ).select(
        "station_id",
        F.timestamp_micros(F.unix_micros("ts") + k.cast("long") * step_us).alias("ts"),
        "_k",
        "_v",
    )
    aggs = [F.max(F.when(k == 0, v)).alias(value_col), F.count(F.when(k == 0, 1)).alias("_here")]
    if lags:
        aggs += [F.max(F.when(k == lag, v)).alias(name) for lag, name in spec.lags]
    if window:
        aggs += [F.max(F.when(k == j, v)).alias(f"_w{j}") for j in range(spec.window_steps)]
    if label:
        aggs.append(F.max(F.when(k == -spec.horizon_steps, v)).alias(spec.label))
    out = shifted.groupBy("station_id", "ts").agg(*aggs).where(F.col("_here") > 0).drop("_here")
    if window:
        mean, std = mean_and_std([F.col(f"_w{j}") for j in range(spec.window_steps)])
        stats = [mean.alias(spec.mean_name)] + ([std.alias(spec.std_name)] if spec.std_name else [])
        out = out.select("*", *stats).drop(*[f"_w{j}" for j in range(spec.window_steps)])
    return out


def series_gaps(series: DataFrame, step_s: int = STEP_15M) -> DataFrame:
    """Runs of absent buckets between consecutive present buckets of a station.

    One row per gap: ``gap_start`` (first absent bucket), ``gap_end`` (the next
    present bucket, exclusive) and ``missing_buckets``.  A station's series has
    at most one row per bucket, so the per-station window is bounded by the
    time span covered, not by the volume of raw data.
    """
    w = Window.partitionBy("station_id").orderBy("ts")
    prev = F.lag("ts").over(w)
    step_us = step_s * MICROS_PER_SECOND
    with_prev = series.select("station_id", "ts", prev.alias("prev_ts"))
    delta = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return with_prev.where(delta > step_us).select(
        "station_id",
        shift_seconds("prev_ts", step_s).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (delta / F.lit(step_us) - 1).cast("long").alias("missing_buckets"),
    )
