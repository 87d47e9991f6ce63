"""Jobs on the regular PM2.5 series built from the raw measurement feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M, LABEL_15M, SPEC_1H, SPEC_15M, STEP_15M, WEATHER_TOLERANCE_S
from pmcast.functions.timecols import MICROS_PER_SECOND, bucket_start, calendar_columns, utc_date
from pmcast.operators.accuracy import persistence_errors
from pmcast.operators.features import build_feature_table as make_feature_table, latest_complete
from pmcast.operators.ingest import curated_pm25, curated_weather
from pmcast.operators.reports import daily_quantiles, weather_coverage
from pmcast.operators.series import resample, series_features, series_gaps
from pmcast.operators.weather import join_weather_asof
from pmcast.session import work_path
from pmcast.sources.tables import read_feed


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated PM2.5 rows of the measurement feed (computed, not stored)."""
    return curated_pm25(read_feed(spark, data_dir, "air_readings"))


def curated_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated weather rows of the weather feed (computed, not stored)."""
    return curated_weather(read_feed(spark, data_dir, "weather_obs"))


def pm25_series(spark: SparkSession, data_dir: str, step_s: int = STEP_15M) -> DataFrame:
    """``station_id, ts, pm25, n_values``: the station means per epoch-aligned bucket."""
    return resample(curated_readings(spark, data_dir), step_s)


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample curated PM2.5 measurements to a regular 15-minute series per station."""
    return pm25_series(spark, data_dir)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute series with the values exactly 15, 30 and 60 minutes earlier."""
    feats = series_features(pm25_series(spark, data_dir), SPEC_15M, window=False, label=False)
    return feats.select("station_id", "ts", "pm25", "pm25_lag_15m", "pm25_lag_30m", "pm25_lag_60m")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour mean of the 15-minute series over present buckets."""
    feats = series_features(pm25_series(spark, data_dir), SPEC_15M, lags=False, label=False)
    return feats.select("station_id", "ts", "pm25_roll_mean_60m")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour sample standard deviation of the 15-minute series."""
    feats = series_features(pm25_series(spark, data_dir), SPEC_15M, lags=False, label=False)
    return feats.select("station_id", "ts", "pm25_roll_std_60m")


def forecast_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training label: the station's value exactly 30 minutes later."""
    feats = series_features(pm25_series(spark, data_dir), SPEC_15M, lags=False, window=False)
    return feats.select("station_id", "ts", LABEL_15M)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday (Monday 0), weekend flag and month of each forecast issue time."""
    issued = read_feed(spark, data_dir, "forecasts").select("issued_at").distinct()
    return issued.select("issued_at", *calendar_columns("issued_at"))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 15-minute bucket with the station's latest weather within three hours."""
    series = pm25_series(spark, data_dir).select("station_id", "ts")
    return join_weather_asof(series, curated_weather_rows(spark, data_dir), STEP_15M)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute feature table built from the raw measurement and weather feeds."""
    return make_feature_table(
        curated_readings(spark, data_dir), curated_weather_rows(spark, data_dir), SPEC_15M
    )


def hourly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly variant: one-hour lag, six-hour mean and one-hour-ahead label."""
    return make_feature_table(
        curated_readings(spark, data_dir), curated_weather_rows(spark, data_dir), SPEC_1H
    )


def latest_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the newest complete 15-minute feature vector."""
    return latest_complete(feature_table(spark, data_dir), FEATURES_15M)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive present buckets of each station's 15-minute series."""
    return series_gaps(pm25_series(spark, data_dir), STEP_15M)


def weather_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how many buckets find weather within tolerance, and its age."""
    return weather_coverage(join_weather(spark, data_dir))


def station_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 percentiles per station from the curated measurements."""
    return daily_quantiles(curated_readings(spark, data_dir))


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station error of 'the same as now' as a 30-minute forecast."""
    feats = series_features(pm25_series(spark, data_dir), SPEC_15M, lags=False, window=False)
    return persistence_errors(feats, LABEL_15M)


# DuckDB statement for the curated PM2.5 rows, shared by the oracles below.
CURATED_PM25_SQL = r"""
curated AS (
  SELECT station_id, sensor_id, ts, pm25, reading_id, fetched_at, n_versions FROM (
    SELECT station_id, sensor_id, ts, value AS pm25, reading_id, fetched_at,
           count(DISTINCT reading_id) OVER (PARTITION BY station_id, sensor_id, ts) AS n_versions,
           row_number() OVER (PARTITION BY station_id, sensor_id, ts
                              ORDER BY fetched_at DESC, reading_id DESC) AS rn
    FROM air_readings
    WHERE lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) = 'pm25'
      AND value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value <= 999
      AND unit IN ('µg/m³', 'ug/m3')
      AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  ) WHERE rn = 1
)"""

# DuckDB statement for the 15-minute series on top of the curated rows.
SERIES_SQL = CURATED_PM25_SQL + r""",
series AS (
  SELECT station_id, to_timestamp((epoch_us(ts) // 900000000) * 900) AS ts,
         avg(pm25) AS pm25, count(*) AS n_values
  FROM curated GROUP BY 1, 2
)"""

RESAMPLE_READINGS_SQL = "WITH " + SERIES_SQL + "\nSELECT station_id, ts, pm25, n_values FROM series"

LAG_FEATURES_SQL = "WITH " + SERIES_SQL + r"""
SELECT s.station_id, s.ts, s.pm25, l1.pm25 AS pm25_lag_15m, l2.pm25 AS pm25_lag_30m, l4.pm25 AS pm25_lag_60m
FROM series s
LEFT JOIN series l1 ON l1.station_id = s.station_id AND l1.ts = s.ts - INTERVAL 15 MINUTE
LEFT JOIN series l2 ON l2.station_id = s.station_id AND l2.ts = s.ts - INTERVAL 30 MINUTE
LEFT JOIN series l4 ON l4.station_id = s.station_id AND l4.ts = s.ts - INTERVAL 60 MINUTE"""

_ROLLING_SQL = "WITH " + SERIES_SQL + r"""
SELECT s.station_id, s.ts, {agg}(w.pm25) AS {name}
FROM series s JOIN series w ON w.station_id = s.station_id
  AND w.ts > s.ts - INTERVAL 60 MINUTE AND w.ts <= s.ts
GROUP BY 1, 2"""

ROLLING_MEAN_SQL = _ROLLING_SQL.format(agg="avg", name="pm25_roll_mean_60m")
ROLLING_STD_SQL = _ROLLING_SQL.format(agg="stddev_samp", name="pm25_roll_std_60m")

FORECAST_TARGET_SQL = "WITH " + SERIES_SQL + r"""
SELECT s.station_id, s.ts, t.pm25 AS target_pm25_next_30m
FROM series s LEFT JOIN series t ON t.station_id = s.station_id AND t.ts = s.ts + INTERVAL 30 MINUTE"""

CALENDAR_FEATURES_SQL = r"""
SELECT issued_at,
       CAST(hour(timezone('UTC', issued_at)) AS INTEGER) AS hour,
       CAST(isodow(timezone('UTC', issued_at)) - 1 AS INTEGER) AS dow,
       CAST(CASE WHEN isodow(timezone('UTC', issued_at)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(timezone('UTC', issued_at)) AS INTEGER) AS month
FROM (SELECT DISTINCT issued_at FROM forecasts)"""

# DuckDB statement for the curated weather rows.
CURATED_WEATHER_SQL = r"""
weather AS (
  SELECT station_id, observed_at, CAST(temp AS DOUBLE) AS temp, CAST(humidity AS DOUBLE) AS humidity,
         CAST(wind_speed AS DOUBLE) AS wind_speed, CAST(wind_deg AS DOUBLE) AS wind_deg, obs_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at DESC, obs_id DESC) AS rn
    FROM weather_obs
    WHERE observed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND observed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  ) WHERE rn = 1
)"""

JOIN_WEATHER_ASOF_SQL = "WITH " + SERIES_SQL + ",\n" + CURATED_WEATHER_SQL + r"""
SELECT s.station_id, s.ts, w.observed_at AS weather_ts, w.temp, w.humidity, w.wind_speed, w.wind_deg
FROM series s ASOF LEFT JOIN weather w ON w.station_id = s.station_id AND w.observed_at <= s.ts
WHERE w.observed_at IS NULL OR s.ts - w.observed_at <= INTERVAL 3 HOUR
UNION ALL
SELECT s.station_id, s.ts, NULL, NULL, NULL, NULL, NULL
FROM series s ASOF JOIN weather w ON w.station_id = s.station_id AND w.observed_at <= s.ts
WHERE s.ts - w.observed_at > INTERVAL 3 HOUR"""

SERIES_GAP_REPORT_SQL = "WITH " + SERIES_SQL + r"""
SELECT station_id, prev_ts + INTERVAL 15 MINUTE AS gap_start, ts AS gap_end,
       CAST((epoch_us(ts) - epoch_us(prev_ts)) // 900000000 - 1 AS BIGINT) AS missing_buckets
FROM (SELECT station_id, ts, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev_ts FROM series)
WHERE epoch_us(ts) - epoch_us(prev_ts) > 900000000"""

WEATHER_COVERAGE_REPORT_SQL = "WITH j AS (" + JOIN_WEATHER_ASOF_SQL + r"""
)
SELECT station_id, count(*) AS n_buckets, count(weather_ts) AS n_with_weather,
       count(*) FILTER (WHERE temp IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL
                         AND wind_deg IS NOT NULL) AS n_complete_weather,
       avg((epoch_us(ts) - epoch_us(weather_ts)) / 60000000.0) AS mean_age_min,
       max((epoch_us(ts) - epoch_us(weather_ts)) / 60000000.0) AS max_age_min
FROM j GROUP BY station_id"""

PERSISTENCE_BASELINE_SQL = "WITH " + SERIES_SQL + r"""
SELECT s.station_id, count(*) AS n, sqrt(avg((t.pm25 - s.pm25) ^ 2)) AS rmse,
       avg(abs(t.pm25 - s.pm25) / greatest(abs(t.pm25), 2.220446049250313e-16)) AS mape
FROM series s JOIN series t ON t.station_id = s.station_id AND t.ts = s.ts + INTERVAL 30 MINUTE
GROUP BY s.station_id"""

_FEATURE_TABLE_SQL = "WITH " + SERIES_SQL + ",\n" + CURATED_WEATHER_SQL + r""",
wx AS (
  SELECT s.station_id, s.ts,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.temp END AS temp,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.humidity END AS humidity,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.wind_speed END AS wind_speed,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.wind_deg END AS wind_deg
  FROM series s ASOF LEFT JOIN weather w ON w.station_id = s.station_id AND w.observed_at <= s.ts
)
SELECT s.station_id, s.ts, s.pm25,
       l1.pm25 AS pm25_lag_15m, l2.pm25 AS pm25_lag_30m, l4.pm25 AS pm25_lag_60m,
       (SELECT avg(r.pm25) FROM series r WHERE r.station_id = s.station_id
          AND r.ts > s.ts - INTERVAL 60 MINUTE AND r.ts <= s.ts) AS pm25_roll_mean_60m,
       (SELECT stddev_samp(r.pm25) FROM series r WHERE r.station_id = s.station_id
          AND r.ts > s.ts - INTERVAL 60 MINUTE AND r.ts <= s.ts) AS pm25_roll_std_60m,
       a.temp, a.humidity, a.wind_speed, a.wind_deg,
       CAST(hour(timezone('UTC', s.ts)) AS INTEGER) AS hour,
       CAST(isodow(timezone('UTC', s.ts)) - 1 AS INTEGER) AS dow,
       CAST(CASE WHEN isodow(timezone('UTC', s.ts)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(timezone('UTC', s.ts)) AS INTEGER) AS month,
       t.pm25 AS target_pm25_next_30m
FROM series s
LEFT JOIN series l1 ON l1.station_id = s.station_id AND l1.ts = s.ts - INTERVAL 15 MINUTE
LEFT JOIN series l2 ON l2.station_id = s.station_id AND l2.ts = s.ts - INTERVAL 30 MINUTE
LEFT JOIN series l4 ON l4.station_id = s.station_id AND l4.ts = s.ts - INTERVAL 60 MINUTE
LEFT JOIN series t ON t.station_id = s.station_id AND t.ts = s.ts + INTERVAL 30 MINUTE
LEFT JOIN wx a ON a.station_id = s.station_id AND a.ts = s.ts"""

BUILD_FEATURE_TABLE_SQL = _FEATURE_TABLE_SQL

LATEST_STATION_FEATURES_SQL = "WITH ft AS (" + _FEATURE_TABLE_SQL + r"""
)
SELECT station_id, ts, pm25, pm25_lag_15m, pm25_lag_30m, pm25_lag_60m, pm25_roll_mean_60m,
       pm25_roll_std_60m, temp, humidity, wind_speed, wind_deg, hour, dow, is_weekend, month
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rn FROM ft
  WHERE """ + " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in FEATURES_15M) + r"""
) WHERE rn = 1"""


FEATURE_TABLE_COLUMNS = ["station_id", "ts", *FEATURES_15M, LABEL_15M]


def write_feature_table(table: DataFrame, path: str) -> None:
    """Write a feature table partitioned by UTC date, replacing only the dates it holds.

    Each date is gathered first, so it makes one file, or a few if it is very large, and not one from every task.
    """
    (
        table.withColumn("date", utc_date("ts"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def written_feature_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the 15-minute feature table from the raw feeds, write it to ``path`` and read it back."""
    write_feature_table(feature_table(spark, data_dir), path)
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 15-minute feature table (partitioned by date) from the raw feeds."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return written_feature_table(spark, data_dir, work_path(spark, "feature_tables", tag))


HOURLY_FEATURE_TABLE_SQL = "WITH " + CURATED_PM25_SQL + ",\n" + CURATED_WEATHER_SQL + r""",
hourly AS (
  SELECT station_id, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS ts, avg(pm25) AS pm25
  FROM curated GROUP BY 1, 2
),
wx AS (
  SELECT s.station_id, s.ts,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.temp END AS temp,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.humidity END AS humidity,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.wind_speed END AS wind_speed,
         CASE WHEN s.ts - w.observed_at <= INTERVAL 3 HOUR THEN w.wind_deg END AS wind_deg
  FROM hourly s ASOF LEFT JOIN weather w ON w.station_id = s.station_id AND w.observed_at <= s.ts
)
SELECT s.station_id, s.ts, s.pm25, l.pm25 AS pm25_lag_1h,
       (SELECT avg(r.pm25) FROM hourly r WHERE r.station_id = s.station_id
          AND r.ts > s.ts - INTERVAL 6 HOUR AND r.ts <= s.ts) AS pm25_roll_mean_6h,
       a.temp, a.humidity, a.wind_speed, a.wind_deg,
       CAST(hour(timezone('UTC', s.ts)) AS INTEGER) AS hour,
       CAST(isodow(timezone('UTC', s.ts)) - 1 AS INTEGER) AS dow,
       CAST(CASE WHEN isodow(timezone('UTC', s.ts)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(timezone('UTC', s.ts)) AS INTEGER) AS month,
       t.pm25 AS target_pm25_next_1h
FROM hourly s
LEFT JOIN hourly l ON l.station_id = s.station_id AND l.ts = s.ts - INTERVAL 1 HOUR
LEFT JOIN hourly t ON t.station_id = s.station_id AND t.ts = s.ts + INTERVAL 1 HOUR
LEFT JOIN wx a ON a.station_id = s.station_id AND a.ts = s.ts"""

# Exact daily order statistics per station, to check the approximate quantiles against.
DAILY_SORTED_VALUES_SQL = "WITH " + CURATED_PM25_SQL + r"""
SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, list(pm25 ORDER BY pm25) AS sorted_values
FROM curated GROUP BY 1, 2"""


def station_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed station: span, coverage and gaps of its 15-minute PM2.5 series.

    Every station of ``stations`` appears, so stations that sent nothing
    usable show up with zero buckets.  ``coverage`` is the share of buckets
    present between the first and last present bucket.
    """
    series = pm25_series(spark, data_dir)
    spans = series.groupBy("station_id").agg(
        F.min("ts").alias("first_bucket"), F.max("ts").alias("last_bucket"), F.count(F.lit(1)).alias("n_buckets")
    )
    gaps = series_gaps(series, STEP_15M).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.max("missing_buckets").alias("longest_gap_buckets")
    )
    expected = (F.unix_seconds("last_bucket") - F.unix_seconds("first_bucket")) / STEP_15M + 1
    stations = read_feed(spark, data_dir, "stations").select("station_id")
    return (
        stations.join(spans, "station_id", "left")
        .join(gaps, "station_id", "left")
        .select(
            "station_id",
            "first_bucket",
            "last_bucket",
            F.coalesce("n_buckets", F.lit(0)).alias("n_buckets"),
            (F.col("n_buckets") / expected).alias("coverage"),
            F.coalesce("n_gaps", F.lit(0)).alias("n_gaps"),
            F.coalesce("longest_gap_buckets", F.lit(0)).cast("long").alias("longest_gap_buckets"),
        )
    )


STATION_HEALTH_REPORT_SQL = "WITH " + SERIES_SQL + r""",
spans AS (SELECT station_id, min(ts) AS first_bucket, max(ts) AS last_bucket, count(*) AS n_buckets
          FROM series GROUP BY 1),
gaps AS (
  SELECT station_id, count(*) AS n_gaps, max((epoch_us(ts) - epoch_us(prev_ts)) // 900000000 - 1) AS longest
  FROM (SELECT station_id, ts, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev_ts FROM series)
  WHERE epoch_us(ts) - epoch_us(prev_ts) > 900000000 GROUP BY 1
)
SELECT st.station_id, s.first_bucket, s.last_bucket, COALESCE(s.n_buckets, 0) AS n_buckets,
       s.n_buckets / ((epoch(s.last_bucket) - epoch(s.first_bucket)) / 900 + 1) AS coverage,
       COALESCE(g.n_gaps, 0) AS n_gaps, CAST(COALESCE(g.longest, 0) AS BIGINT) AS longest_gap_buckets
FROM stations st LEFT JOIN spans s USING (station_id) LEFT JOIN gaps g USING (station_id)"""


def sensor_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily agreement of a station's PM2.5 sensors, to catch drifting or failing sensors.

    Each sensor's curated values are averaged per 15-minute bucket; for every
    bucket seen by two or more sensors the spread (largest minus smallest
    sensor mean) is taken.  Per station and UTC day: sensors reporting,
    buckets with several sensors, and the mean and largest spread.  No
    sensor pairs are formed, so a station with many sensors costs no more
    than one with two.
    """
    per_sensor = curated_readings(spark, data_dir).groupBy(
        "station_id", "sensor_id", bucket_start("ts", STEP_15M).alias("ts")
    ).agg(F.avg("pm25").alias("v"))
    per_bucket = per_sensor.groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("n_sensors"), (F.max("v") - F.min("v")).alias("spread")
    )
    multi = F.col("n_sensors") >= 2
    daily = per_bucket.groupBy("station_id", utc_date("ts").alias("day")).agg(
        F.count(F.when(multi, 1)).alias("n_shared_buckets"),
        F.avg(F.when(multi, F.col("spread"))).alias("mean_spread"),
        F.max(F.when(multi, F.col("spread"))).alias("max_spread"),
    )
    sensors = per_sensor.groupBy("station_id", utc_date("ts").alias("day")).agg(
        F.count_distinct("sensor_id").alias("n_sensors")
    )
    return sensors.join(daily, ["station_id", "day"]).select(
        "station_id", "day", "n_sensors", "n_shared_buckets", "mean_spread", "max_spread"
    )


SENSOR_AGREEMENT_REPORT_SQL = "WITH " + CURATED_PM25_SQL + r""",
ps AS (SELECT station_id, sensor_id, to_timestamp((epoch_us(ts) // 900000000) * 900) AS ts, avg(pm25) AS v
       FROM curated GROUP BY 1, 2, 3),
pb AS (SELECT station_id, ts, count(*) AS n_sensors, max(v) - min(v) AS spread FROM ps GROUP BY 1, 2)
SELECT d.station_id, d.day, d.n_sensors, b.n_shared_buckets, b.mean_spread, b.max_spread
FROM (SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT sensor_id) AS n_sensors
      FROM ps GROUP BY 1, 2) d
JOIN (SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day,
             count(*) FILTER (WHERE n_sensors >= 2) AS n_shared_buckets,
             avg(spread) FILTER (WHERE n_sensors >= 2) AS mean_spread,
             max(spread) FILTER (WHERE n_sensors >= 2) AS max_spread
      FROM pb GROUP BY 1, 2) b USING (station_id, day)"""


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each station's curated weather longer than the as-of tolerance.

    While such a gap lasts, the 15-minute buckets find no weather and their
    weather features are empty.  One row per gap: the observations before and
    after it, its length in hours, and the 15-minute buckets it blanks
    (grid points later than ``before + tolerance`` and earlier than ``after``).
    The weather of a station has one row per observation time, so the
    per-station order is bounded by the observation cadence and time span.
    """
    wx = curated_weather_rows(spark, data_dir).select("station_id", "observed_at")
    prev = F.lag("observed_at").over(Window.partitionBy("station_id").orderBy("observed_at"))
    pairs = wx.select("station_id", prev.alias("before"), F.col("observed_at").alias("after"))
    gap_us = F.unix_micros("after") - F.unix_micros("before")
    step = STEP_15M * MICROS_PER_SECOND
    covered_until = F.unix_micros("before") + F.lit(WEATHER_TOLERANCE_S * MICROS_PER_SECOND)
    first_blank = F.floor(covered_until / F.lit(step)) + 1
    last_blank = F.ceil(F.unix_micros("after") / F.lit(step)) - 1
    return pairs.where(gap_us > WEATHER_TOLERANCE_S * MICROS_PER_SECOND).select(
        "station_id",
        "before",
        "after",
        (gap_us / F.lit(3600.0 * MICROS_PER_SECOND)).alias("gap_hours"),
        F.greatest(last_blank - first_blank + 1, F.lit(0)).cast("long").alias("blank_buckets"),
    )


WEATHER_GAP_REPORT_SQL = "WITH " + CURATED_WEATHER_SQL + r"""
SELECT station_id, before, after, (epoch_us(after) - epoch_us(before)) / 3600000000.0 AS gap_hours,
       CAST(greatest((ceil(epoch_us(after) / 900000000.0) - 1)
                     - (floor((epoch_us(before) + 10800000000) / 900000000.0) + 1) + 1, 0) AS BIGINT) AS blank_buckets
FROM (SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS before,
             observed_at AS after FROM weather)
WHERE epoch_us(after) - epoch_us(before) > 10800000000"""
