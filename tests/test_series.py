"""Lags, trailing statistics and labels on a series with a gap."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pmcast.config import SPEC_15M
from pmcast.operators.series import resample, series_features, series_gaps
from pmcast.plans.series import write_feature_table

# One station on 2024-01-01 without the 01:15 bucket; values are made up for the test.
GAP_SERIES = [
    ("00:00", 10.0),
    ("00:15", 20.0),
    ("00:30", 30.0),
    ("00:45", 40.0),
    ("01:00", 50.0),
    ("01:30", 70.0),
    ("01:45", 80.0),
]

# ts: lag15, lag30, lag60, mean60, std60, next30
EXPECTED = {
    "00:00": (None, None, None, 10.0, None, 30.0),
    "00:15": (10.0, None, None, 15.0, 7.071068, 40.0),
    "00:30": (20.0, 10.0, None, 20.0, 10.0, 50.0),
    "00:45": (30.0, 20.0, None, 25.0, 12.909944, None),
    "01:00": (40.0, 30.0, 10.0, 35.0, 12.909944, 70.0),
    "01:30": (None, 50.0, 30.0, 53.333333, 15.275252, None),
    "01:45": (70.0, None, 40.0, 66.666667, 15.275252, None),
}


def _ts(hhmm):
    h, m = hhmm.split(":")
    return datetime(2024, 1, 1, int(h), int(m), tzinfo=timezone.utc)


@pytest.fixture()
def gap_series(spark):
    return spark.createDataFrame([("S1", _ts(t), v) for t, v in GAP_SERIES], "station_id string, ts timestamp, pm25 double")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-6


def test_features_on_gap_series(spark, gap_series):
    out = series_features(gap_series, SPEC_15M).collect()
    assert len(out) == len(GAP_SERIES)
    for r in out:
        key = r.ts.strftime("%H:%M")
        exp = EXPECTED[key]
        got = (r.pm25_lag_15m, r.pm25_lag_30m, r.pm25_lag_60m, r.pm25_roll_mean_60m, r.pm25_roll_std_60m, r.target_pm25_next_30m)
        assert all(_close(a, b) for a, b in zip(got, exp)), (key, got, exp)


def test_later_bucket_never_changes_earlier_rows(spark, gap_series):
    extra = spark.createDataFrame([("S1", _ts("02:00"), 999.0)], gap_series.schema)
    before = {r.ts: r for r in series_features(gap_series, SPEC_15M, label=False).collect()}
    after = {r.ts: r for r in series_features(gap_series.unionByName(extra), SPEC_15M, label=False).collect()}
    for ts, row in before.items():
        assert row == after[ts]


def test_gaps_report_missing_buckets(spark, gap_series):
    gaps = series_gaps(gap_series).collect()
    assert len(gaps) == 1
    assert gaps[0].gap_start == _ts("01:15").replace(tzinfo=None)
    assert gaps[0].gap_end == _ts("01:30").replace(tzinfo=None)
    assert gaps[0].missing_buckets == 1


def test_resample_aligns_to_epoch_and_averages_sensors(spark):
    rows = [
        ("S1", datetime(2024, 1, 1, 0, 14, 59, 999999, tzinfo=timezone.utc), 10.0),
        ("S1", datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc), 20.0),
        ("S1", datetime(2024, 1, 1, 0, 15, tzinfo=timezone.utc), 30.0),
    ]
    df = spark.createDataFrame(rows, "station_id string, ts timestamp, pm25 double")
    out = {r.ts.strftime("%H:%M"): (r.pm25, r.n_values) for r in resample(df).collect()}
    assert out == {"00:00": (15.0, 2), "00:15": (30.0, 1)}


def test_each_date_of_a_feature_table_makes_one_file(spark, tmp_path):
    ts = F.timestamp_seconds(F.lit(_ts("00:00").timestamp()) + F.col("id") * 900)
    write_feature_table(spark.range(4 * 96).select(ts.alias("ts")).repartition(6), str(tmp_path))
    assert [len(list(day.glob("*.parquet"))) for day in tmp_path.glob("date=*")] == [1] * 4
