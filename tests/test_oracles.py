"""Each job with a DuckDB statement of its result is compared with it, row for row."""

import pytest

from pmcast.plans import feeds, monitoring, series, tables
from tests.compare import assert_same

CASES = [
    ("ingest_air_readings", feeds.ingest_air_readings, feeds.INGEST_AIR_READINGS_SQL, ["station_id", "sensor_id", "ts"]),
    ("ingest_weather_obs", feeds.ingest_weather_obs, feeds.INGEST_WEATHER_OBS_SQL, ["station_id", "observed_at"]),
    ("reading_quality_report", feeds.reading_quality_report, feeds.READING_QUALITY_REPORT_SQL, ["station_id", "outcome"]),
    ("ingest_delay_report", feeds.ingest_delay_report, feeds.INGEST_DELAY_REPORT_SQL, ["day"]),
    ("resample_readings", series.resample_readings, series.RESAMPLE_READINGS_SQL, ["station_id", "ts"]),
    ("lag_features", series.lag_features, series.LAG_FEATURES_SQL, ["station_id", "ts"]),
    ("rolling_mean", series.rolling_mean, series.ROLLING_MEAN_SQL, ["station_id", "ts"]),
    ("rolling_std", series.rolling_std, series.ROLLING_STD_SQL, ["station_id", "ts"]),
    ("forecast_target", series.forecast_target, series.FORECAST_TARGET_SQL, ["station_id", "ts"]),
    ("calendar_features", series.calendar_features, series.CALENDAR_FEATURES_SQL, ["issued_at"]),
    ("join_weather_asof", series.join_weather, series.JOIN_WEATHER_ASOF_SQL, ["station_id", "ts"]),
    ("build_feature_table", series.feature_table, series.BUILD_FEATURE_TABLE_SQL, ["station_id", "ts"]),
    ("hourly_feature_table", series.hourly_feature_table, series.HOURLY_FEATURE_TABLE_SQL, ["station_id", "ts"]),
    ("sensor_agreement_report", series.sensor_agreement_report, series.SENSOR_AGREEMENT_REPORT_SQL, ["station_id", "day"]),
    ("weather_gap_report", series.weather_gap_report, series.WEATHER_GAP_REPORT_SQL, ["station_id", "after"]),
    ("forecast_coverage_report", monitoring.forecast_coverage_report, monitoring.FORECAST_COVERAGE_REPORT_SQL, ["station_id", "model_version", "day"]),
    ("station_health_report", series.station_health_report, series.STATION_HEALTH_REPORT_SQL, ["station_id"]),
    ("forecast_skill_by_station", monitoring.forecast_skill_by_station, monitoring.FORECAST_SKILL_BY_STATION_SQL, ["station_id", "model_version", "day"]),
    ("latest_station_features", series.latest_station_features, series.LATEST_STATION_FEATURES_SQL, ["station_id"]),
    ("series_gap_report", series.series_gap_report, series.SERIES_GAP_REPORT_SQL, ["station_id", "gap_start"]),
    ("weather_coverage_report", series.weather_coverage_report, series.WEATHER_COVERAGE_REPORT_SQL, ["station_id"]),
    ("persistence_baseline", series.persistence_baseline, series.PERSISTENCE_BASELINE_SQL, ["station_id"]),
    ("select_features", tables.select_features, tables.SELECT_FEATURES_SQL, None),
    ("drop_incomplete_rows", tables.drop_incomplete_rows, tables.DROP_INCOMPLETE_ROWS_SQL, None),
    ("align_labels", tables.align_labels, tables.ALIGN_LABELS_SQL, None),
    ("time_split", tables.time_split, tables.TIME_SPLIT_SQL, None),
    ("profile_feature_table", tables.profile_feature_table, tables.PROFILE_FEATURE_TABLE_SQL, ["column_name"]),
    ("monitor_feature_drift", tables.monitor_feature_drift, tables.MONITOR_FEATURE_DRIFT_SQL, ["feature"]),
    ("forecast_actuals", monitoring.forecast_actuals, monitoring.FORECAST_ACTUALS_SQL, ["forecast_id"]),
    ("monitor_forecast_accuracy", monitoring.monitor_forecast_accuracy, monitoring.MONITOR_FORECAST_ACCURACY_SQL, ["station_id", "model_version", "day"]),
    ("accuracy_by_model_version", monitoring.accuracy_by_model_version, monitoring.ACCURACY_BY_MODEL_VERSION_SQL, ["model_version", "horizon_min"]),
    ("compare_model_versions", monitoring.compare_model_versions, monitoring.COMPARE_MODEL_VERSIONS_SQL, ["version_a", "version_b", "horizon_min"]),
    ("city_air_quality_index", monitoring.city_air_quality_index, monitoring.CITY_AIR_QUALITY_INDEX_SQL, ["country_code", "city", "day"]),
    ("pollution_episode_warnings", monitoring.pollution_episode_warnings, monitoring.POLLUTION_EPISODE_WARNINGS_SQL, ["station_id", "start_ts"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, job, sql, key):
    assert_same(job(spark, mid_dir), mid_dir, sql, key=key)


# The odd tables hold nulls, repeated rows and repeated keys; every statement holds there too.
ODD_CASES = CASES


@pytest.mark.parametrize("name,job,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same(job(spark, odd_dir), odd_dir, sql, key=None)


def test_daily_quantiles_within_rank_error(spark, mid_dir):
    import math

    from tests.compare import duck

    exact = {
        (r["station_id"], r["day"]): r["sorted_values"]
        for r in duck(mid_dir, series.DAILY_SORTED_VALUES_SQL).to_pylist()
    }
    got = series.station_value_quantiles(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.station_id, r.day)]
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            rank = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ok = [j for j in range(1, n + 1) if abs(j - rank) <= tol and values[j - 1] == v]
            assert ok, (r, q)
