"""Jobs that score served forecasts against the measurements that arrived later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.functions.metrics import squared_error
from pmcast.functions.quality import is_present
from pmcast.functions.timecols import utc_date
from pmcast.operators import accuracy as acc
from pmcast.operators.air_quality import city_index
from pmcast.operators.episodes import episode_warnings, pollution_episodes
from pmcast.operators.replay import features_as_known
from pmcast.plans.series import SERIES_SQL, pm25_series
from pmcast.sources.tables import read_feed


def forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each served forecast paired with the actual PM2.5 of its target bucket."""
    return acc.forecast_actuals(read_feed(spark, data_dir, "forecasts"), pm25_series(spark, data_dir))


def monitor_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served forecast error per station, model version and UTC day."""
    return acc.accuracy_by_station_day(forecast_actuals(spark, data_dir))


def accuracy_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served forecast error and bias per model version and horizon."""
    return acc.accuracy_by_version(forecast_actuals(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion/challenger comparison of every pair of versions on common buckets."""
    return acc.compare_versions(forecast_actuals(spark, data_dir))


def features_when_scored(spark: SparkSession, data_dir: str, forecasts: DataFrame) -> DataFrame:
    """The model features that were known when each forecast was scored; ``forecast_id`` must be unique."""
    asked = forecasts.select(
        F.col("forecast_id").alias("request"), "station_id", F.col("issued_at").alias("ts"), F.col("scored_at").alias("known_at")
    )
    found = features_as_known(asked, read_feed(spark, data_dir, "air_readings"), read_feed(spark, data_dir, "weather_obs"))
    return found.withColumnsRenamed({"request": "forecast_id", "ts": "issued_at"})


def replay_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features each served forecast could have seen when it was scored, one row per forecast."""
    return features_when_scored(spark, data_dir, acc.distinct_forecasts(read_feed(spark, data_dir, "forecasts")))


def city_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air quality index and category of every city with stations."""
    return city_index(pm25_series(spark, data_dir), read_feed(spark, data_dir, "stations"))


CITY_AIR_QUALITY_INDEX_SQL = "WITH " + SERIES_SQL + r""",
places AS (
  SELECT station_id, country_code, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city,
         CASE WHEN regexp_full_match(tz_offset, '[+-]\d\d:\d\d')
              THEN CAST(tz_offset[1] || '1' AS INT) * (CAST(tz_offset[2:3] AS INT) * 60 + CAST(tz_offset[5:6] AS INT)) ELSE 0 END AS minutes
  FROM stations),
daily AS (
  SELECT country_code, city, station_id, CAST(timezone('UTC', ts) + to_minutes(minutes) AS DATE) AS day, avg(pm25) AS pm25
  FROM series JOIN places USING (station_id) GROUP BY ALL),
cities AS (SELECT country_code, city, day, count(*) AS n_stations, round(round(avg(pm25), 10), 6) AS pm25 FROM daily GROUP BY ALL),
scale(low, high, at_low, at_high, category) AS (VALUES
  (-1, 9, -50 / 9.0, 50, 'good'), (9, 35.4, 50, 100, 'moderate'), (35.4, 55.4, 100, 150, 'sensitive'),
  (55.4, 125.4, 150, 200, 'unhealthy'), (125.4, 225.4, 200, 300, 'very_unhealthy'), (225.4, 325.4, 300, 500, 'hazardous'),
  (325.4, 1e9, 500, 500, 'hazardous'))
SELECT country_code, city, day, n_stations, pm25,
       CAST(at_low AS DOUBLE) + (pm25 - CAST(low AS DOUBLE)) * (CAST(at_high AS DOUBLE) - CAST(at_low AS DOUBLE)) / (CAST(high AS DOUBLE) - CAST(low AS DOUBLE)) AS aqi,
       category
FROM cities JOIN scale ON pm25 > CAST(low AS DOUBLE) AND pm25 <= CAST(high AS DOUBLE)"""


def pollution_episode_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's pollution episodes and how early a served forecast warned of them."""
    return episode_warnings(pollution_episodes(pm25_series(spark, data_dir)), read_feed(spark, data_dir, "forecasts"))


POLLUTION_EPISODE_WARNINGS_SQL = "WITH " + SERIES_SQL + r""",
high AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS fresh
         FROM series WHERE round(pm25, 6) > 55.4 WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY station_id ORDER BY ts) AS episode FROM high),
e AS (SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_high, max(pm25) AS peak_pm25
      FROM numbered GROUP BY station_id, episode)
SELECT e.station_id, start_ts, end_ts, n_high, peak_pm25, min(scored_at) AS warned_at,
       (epoch_us(start_ts) - epoch_us(min(scored_at))) / 60e6 AS lead_min
FROM e LEFT JOIN forecasts f ON f.station_id = e.station_id AND target_ts BETWEEN start_ts AND end_ts
  AND isfinite(y_pred) AND y_pred > 55.4
GROUP BY 1, 2, 3, 4, 5"""


FORECAST_ACTUALS_SQL = "WITH " + SERIES_SQL + r""",
f AS (SELECT DISTINCT * FROM forecasts)
SELECT f.forecast_id, f.station_id, f.model_version, f.horizon_min, f.target_ts, f.y_pred,
       s.pm25 AS y_true, f.y_pred - s.pm25 AS error
FROM f LEFT JOIN series s ON s.station_id = f.station_id AND s.ts = f.target_ts"""

_MATCHED = "y_true IS NOT NULL AND y_pred IS NOT NULL AND NOT isnan(y_pred)"
_ERRORS = f"""count(*) FILTER (WHERE {_MATCHED}) AS n,
       count(*) - count(*) FILTER (WHERE {_MATCHED}) AS n_unmatched,
       sqrt(avg((y_true - y_pred) ^ 2) FILTER (WHERE {_MATCHED})) AS rmse,
       avg(abs(y_true - y_pred) / greatest(abs(y_true), 2.220446049250313e-16)) FILTER (WHERE {_MATCHED}) AS mape"""

MONITOR_FORECAST_ACCURACY_SQL = (
    "WITH fa AS (" + FORECAST_ACTUALS_SQL + ")\n"
    + "SELECT station_id, model_version, CAST(timezone('UTC', target_ts) AS DATE) AS day,\n       "
    + _ERRORS
    + "\nFROM fa GROUP BY 1, 2, 3"
)

ACCURACY_BY_MODEL_VERSION_SQL = (
    "WITH fa AS (" + FORECAST_ACTUALS_SQL + ")\n"
    + "SELECT model_version, horizon_min,\n       "
    + _ERRORS
    + f",\n       avg(y_pred - y_true) FILTER (WHERE {_MATCHED}) AS bias\nFROM fa GROUP BY 1, 2"
)

COMPARE_MODEL_VERSIONS_SQL = (
    "WITH fa AS (" + FORECAST_ACTUALS_SQL + ")," + f"""
k AS (SELECT model_version, horizon_min, station_id, target_ts, avg(y_pred) AS p, max(y_true) AS y
      FROM fa WHERE {_MATCHED} GROUP BY 1, 2, 3, 4)
SELECT a.model_version AS version_a, b.model_version AS version_b, a.horizon_min,
       count(*) AS n_common, sqrt(avg((a.y - a.p) ^ 2)) AS rmse_a, sqrt(avg((b.y - b.p) ^ 2)) AS rmse_b,
       count(*) FILTER (WHERE abs(b.p - b.y) < abs(a.p - a.y)) AS wins_b
FROM k a JOIN k b ON a.horizon_min = b.horizon_min AND a.station_id = b.station_id
  AND a.target_ts = b.target_ts AND a.model_version < b.model_version
GROUP BY 1, 2, 3"""
)


def forecast_skill_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served forecast error next to the persistence forecast, per station, version and day.

    Persistence predicts the PM2.5 of the issue bucket for the target bucket;
    a forecast counts when its actual, its prediction and the persistence
    value are all present.  ``skill = 1 - rmse_model / rmse_persistence``.
    """
    series = pm25_series(spark, data_dir)
    now = series.select("station_id", F.col("ts").alias("issued_at"), F.col("pm25").alias("y_now"))
    actual = series.select("station_id", F.col("ts").alias("target_ts"), F.col("pm25").alias("y_true"))
    pairs = (
        acc.distinct_forecasts(read_feed(spark, data_dir, "forecasts"))
        .join(actual, ["station_id", "target_ts"])
        .join(now, ["station_id", "issued_at"])
        .where(is_present("y_pred"))
    )
    rmse_model = F.sqrt(F.avg(squared_error("y_true", "y_pred")))
    rmse_persist = F.sqrt(F.avg(squared_error("y_true", "y_now")))
    out = pairs.groupBy("station_id", "model_version", utc_date("target_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), rmse_model.alias("rmse_model"), rmse_persist.alias("rmse_persistence")
    )
    return out.withColumn(
        "skill",
        F.when(F.col("rmse_persistence") > 0, 1 - F.col("rmse_model") / F.col("rmse_persistence")),
    )


FORECAST_SKILL_BY_STATION_SQL = "WITH " + SERIES_SQL + r""",
f AS (SELECT DISTINCT * FROM forecasts)
SELECT f.station_id, f.model_version, CAST(timezone('UTC', f.target_ts) AS DATE) AS day, count(*) AS n,
       sqrt(avg((a.pm25 - f.y_pred) ^ 2)) AS rmse_model, sqrt(avg((a.pm25 - p.pm25) ^ 2)) AS rmse_persistence,
       CASE WHEN sqrt(avg((a.pm25 - p.pm25) ^ 2)) > 0
            THEN 1 - sqrt(avg((a.pm25 - f.y_pred) ^ 2)) / sqrt(avg((a.pm25 - p.pm25) ^ 2)) END AS skill
FROM f JOIN series a ON a.station_id = f.station_id AND a.ts = f.target_ts
       JOIN series p ON p.station_id = f.station_id AND p.ts = f.issued_at
WHERE f.y_pred IS NOT NULL AND NOT isnan(f.y_pred)
GROUP BY 1, 2, 3"""


def forecast_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station's 15-minute buckets that a model version issued a forecast for.

    Per station, model version and UTC day: ``n_buckets`` (present buckets of
    the PM2.5 series), ``n_forecast`` (those buckets with at least one forecast
    of the version issued at the bucket) and ``coverage``.  A drop shows a
    scoring outage or a station the model stopped serving.
    """
    series = pm25_series(spark, data_dir).select("station_id", "ts")
    per_day = series.groupBy("station_id", utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_buckets"))
    issued = (
        acc.distinct_forecasts(read_feed(spark, data_dir, "forecasts"))
        .select("station_id", "model_version", F.col("issued_at").alias("ts"))
        .distinct()
        .join(series, ["station_id", "ts"])
    )
    served = issued.groupBy("station_id", "model_version", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_forecast")
    )
    return served.join(per_day, ["station_id", "day"]).select(
        "station_id", "model_version", "day", "n_buckets", "n_forecast",
        (F.col("n_forecast") / F.col("n_buckets")).alias("coverage"),
    )


FORECAST_COVERAGE_REPORT_SQL = "WITH " + SERIES_SQL + r""",
per_day AS (SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_buckets FROM series GROUP BY 1, 2),
served AS (
  SELECT f.station_id, f.model_version, CAST(timezone('UTC', f.issued_at) AS DATE) AS day, count(*) AS n_forecast
  FROM (SELECT DISTINCT station_id, model_version, issued_at FROM forecasts) f
  JOIN series s ON s.station_id = f.station_id AND s.ts = f.issued_at
  GROUP BY 1, 2, 3
)
SELECT s.station_id, s.model_version, s.day, p.n_buckets, s.n_forecast, s.n_forecast / p.n_buckets AS coverage
FROM served s JOIN per_day p USING (station_id, day)"""
