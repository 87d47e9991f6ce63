"""Backtests by month, and features as clients send them against the table's own."""

import json
import math
import os
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pmcast.config import DEFAULT_BOOSTING, FEATURES_15M, LABEL_15M
from pmcast.operators.skew import feature_skew
from pmcast.plans import requests, series, training

SETTINGS = replace(DEFAULT_BOOSTING, max_rounds=3, max_depth=2, patience=2)


def write_months(spark, folder, last_label):
    """Rows of three months made up for the test; the last one's labels differ by ``last_label``."""
    names = ", ".join(f"{c} double" for c in FEATURES_15M[:10])
    schema = f"station_id string, ts timestamp, {names}, hour int, dow int, is_weekend int, month int, {LABEL_15M} double"
    rows = []
    for month, n in ((10, 30), (11, 20), (12, 10)):
        for i in range(n):
            ts = datetime(2023, month, 1, tzinfo=timezone.utc) + timedelta(hours=i)
            value = float(i % 7)
            rows.append(("S", ts, *[value] * 10, i % 24, 1, 0, month, value + (last_label if month == 12 else 2.0)))
    rows.append((*rows[0][:2], math.nan, *rows[0][3:]))
    spark.createDataFrame(rows[:45], schema).write.parquet(f"{folder}/train_rows.parquet")
    spark.createDataFrame(rows[45:], schema).write.parquet(f"{folder}/val_rows.parquet")
    return {r.month: r for r in training.backtest_by_month(spark, str(folder), SETTINGS).collect()}


def test_months_are_tested_by_models_of_the_past(spark, tmp_path):
    first, second = write_months(spark, tmp_path / "a", 2.0), write_months(spark, tmp_path / "b", 50.0)
    november, december = date(2023, 11, 1), date(2023, 12, 1)
    assert {m: (r.n_train, r.n_test) for m, r in first.items()} == {november: (30, 20), december: (50, 10)}
    assert first[november] == second[november]
    assert first[december].rmse_persistence == pytest.approx(2) and second[december].rmse_persistence == pytest.approx(50)
    # The model of December is the same, so its error moves with the labels alone.
    assert 45 < second[december].rmse < 51 and first[december].rmse < 4


def test_requests_that_repeat_the_table_show_no_skew(spark, tmp_path, small_dir):
    for table in ("air_readings", "weather_obs"):
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    rows = series.feature_table(spark, str(tmp_path)).orderBy("ts", "station_id").limit(40).collect()

    def record(row, **changes):
        values = {f: None if row[f] is None or math.isnan(row[f]) else row[f] for f in FEATURES_15M}
        return {"station_id": row.station_id, "note": "x", **values, "ts": int(row.ts.timestamp())} | changes

    bodies = [json.dumps(record(r)) for r in rows[:20]] + [json.dumps([record(r) for r in rows[20:]])]
    left_out = [record(rows[0], station_id=7), record(rows[0], ts="1"), record(rows[0], ts=1e300), record(rows[0], ts=5), record(rows[0], pm25="x")]
    bodies += map(json.dumps, left_out)
    now = datetime(2024, 1, 5, tzinfo=timezone.utc)
    log = [(i, now, "application/json", b) for i, b in enumerate(bodies)]
    log.append(log[0])
    spark.createDataFrame(log, "request_id long, received_at timestamp, content_type string, body string").write.parquet(
        str(tmp_path / "score_requests.parquet")
    )
    found = {r.feature: r for r in requests.serving_skew_report(spark, str(tmp_path)).collect()}
    assert list(found) == FEATURES_15M
    for f, r in found.items():
        held = sum(x[f] is not None and not math.isnan(x[f]) for x in rows)
        assert (r.n_both, r.n_only_request, r.n_only_table) == (held, 0, 0)
        assert (r.mean_abs_diff, r.max_abs_diff) == ((0, 0) if held else (None, None))


def test_skew_counts_and_differences(spark):
    nan = math.nan
    sent = spark.createDataFrame([(1, 5.0, None), (2, 1.0, 3.0), (3, nan, 3.0), (9, 1.0, 1.0)], "k int, a double, b double")
    table = spark.createDataFrame([(1, 4.0, 1.0), (2, 4.0, math.inf), (3, 4.0, 3.0)], "k int, a double, b double")
    found = [tuple(r) for r in feature_skew(sent, table, ["k"], ["a", "b"]).collect()]
    assert found == [("a", 2, 0, 1, 2.0, 3.0), ("b", 1, 1, 1, 0.0, 0.0)]
    none = feature_skew(sent, table.where(F.lit(False)), ["k"], ["a"]).collect()
    assert [tuple(r) for r in none] == [("a", 0, 0, 0, None, None)]
