"""Operational reports on the feeds and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.functions.timecols import MICROS_PER_SECOND, utc_date
from pmcast.operators.ingest import in_live_period, merge_versions, normalized_parameter, pm25_issue


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Each ``reading_id`` once; copies collapse in the map-side partial aggregate."""
    return raw.dropDuplicates(["reading_id"])


def reading_outcomes(raw: DataFrame) -> DataFrame:
    """Rows per station and quality outcome, each record id counted once.

    The outcome is the first that applies: another parameter, a rule of the
    PM2.5 validation, ``superseded`` (valid but not the merged winner of its
    key) or ``accepted``.  Accepted and superseded counts come from the key
    merge: one accepted row per key, ``n_versions - 1`` superseded.
    """
    rows = distinct_readings(raw)
    outcome = F.when(
        F.coalesce(normalized_parameter() == "pm25", F.lit(False)), pm25_issue()
    ).otherwise(F.lit("other_parameter"))
    tagged = rows.withColumn("outcome", outcome)
    rejected = tagged.where(F.col("outcome").isNotNull()).groupBy("station_id", "outcome").agg(
        F.count(F.lit(1)).alias("n")
    )
    merged = merge_versions(tagged.where(F.col("outcome").isNull()))
    per_station = merged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.sum(F.col("n_versions") - 1).alias("superseded")
    )
    kept = per_station.select(
        "station_id",
        F.inline(
            F.array(
                F.struct(F.lit("accepted").alias("outcome"), F.col("accepted").cast("long").alias("n")),
                F.struct(F.lit("superseded").alias("outcome"), F.col("superseded").cast("long").alias("n")),
            )
        ),
    )
    return rejected.unionByName(kept).where(F.col("n") > 0)


def ingest_delays(raw: DataFrame) -> DataFrame:
    """Landing delay per UTC day of measurement, over distinct in-period records."""
    rows = distinct_readings(raw).where(in_live_period("ts"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("ts")) / F.lit(float(MICROS_PER_SECOND))
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > 3600, 1)).alias("n_late_1h"),
        F.count(F.when(delay > 86400, 1)).alias("n_late_1d"),
    )


def weather_coverage(joined: DataFrame) -> DataFrame:
    """Per station: buckets, buckets with weather, with all four measures, and weather age."""
    age_min = (F.unix_micros("ts") - F.unix_micros("weather_ts")) / F.lit(60.0 * MICROS_PER_SECOND)
    complete = (
        F.col("temp").isNotNull()
        & F.col("humidity").isNotNull()
        & F.col("wind_speed").isNotNull()
        & F.col("wind_deg").isNotNull()
    )
    return joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count("weather_ts").alias("n_with_weather"),
        F.count(F.when(complete, 1)).alias("n_complete_weather"),
        F.avg(age_min).alias("mean_age_min"),
        F.max(age_min).alias("max_age_min"),
    )


def daily_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p90 and p99 per station from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a station holding most rows costs no more memory
    than any other; its rank error is about ``n / accuracy``.
    """
    q = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    return (
        curated.groupBy("station_id", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "station_id",
            "day",
            "n",
            F.get("_q", 0).alias("p50"),
            F.get("_q", 1).alias("p90"),
            F.get("_q", 2).alias("p99"),
        )
    )


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing, NaN, infinite counts and finite range and mean of each column.

    One aggregate pass computes all columns; the single result row is then
    turned into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        fx = F.when(finite, x)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(x.isNull(), 1)).alias("n_null"),
                F.count(F.when(F.isnan(x), 1)).alias("n_nan"),
                F.count(F.when(F.abs(x) == F.lit(float("inf")), 1)).alias("n_inf"),
                F.min(fx).alias("min_value"),
                F.max(fx).alias("max_value"),
                F.avg(fx).alias("mean_value"),
            ).alias(f"_p{len(aggs)}")
        )
    one_row = df.agg(*aggs)
    return one_row.select(F.inline(F.array(*[F.col(f"_p{i}") for i in range(len(cols))])))
