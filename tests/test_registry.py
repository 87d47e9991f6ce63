"""Registry, trainer settings and the index scale."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pmcast.config import DEFAULT_BOOSTING, FEATURES_15M, LABEL_15M
from pmcast.operators.air_quality import category_of, city_index, index_of
from pmcast.plans import model as mdl
from pmcast.plans import registry as reg
from pmcast.plans import training
from pmcast.plans.registry import ModelRegistry


def test_newest_entry_serves(spark, tmp_path):
    held = ModelRegistry(spark, str(tmp_path / "registry"))
    assert held.served() is None
    held.register("a", "/models/a", {"rmse": 2.0})
    held.register("b", "/models/b", {"rmse": 1.0})
    assert held.served() == {"version": "b", "folder": "/models/b", "metrics": {"rmse": 1.0}}


@pytest.mark.parametrize("change,name", [({"depth": 3}, "depth"), ({"max_depth": 99}, "max_depth"), ({"loss": "huber"}, "loss"), ({"subsample": 0}, "subsample"), ({"max_depth": "4"}, "max_depth")])
def test_settings_fail_by_name_before_any_fit(spark, small_dir, monkeypatch, change, name):
    monkeypatch.setattr(mdl, "fit", lambda *_: pytest.fail("fitted"))
    with pytest.raises(ValueError, match=name):
        training.tune_trainer_settings(spark, small_dir, ({}, change))
    assert mdl.changed_settings(DEFAULT_BOOSTING, {"max_depth": 4}).max_depth == 4


def test_best_settings_are_chosen(spark, small_dir):
    changes = ({"max_rounds": 2, "max_depth": 1}, {"max_rounds": 4, "loss": "absolute_error"}, {"max_rounds": 4})
    rows = training.tune_trainer_settings(spark, small_dir, changes).collect()
    assert [(r.run, r.max_depth, r.loss, r.rounds) for r in rows] == [(1, 1, "squared", 2), (2, 6, "absolute", 4), (3, 6, "squared", 4)]
    assert [r.run for r in rows if r.chosen] == [min(rows, key=lambda r: (r.rmse, r.run)).run]
    assert len({r.rmse for r in rows}) == 3


def test_index_scale_and_local_days(spark):
    points = [(0.0, 0.0, "good"), (4.5, 25.0, "good"), (9.0, 50.0, "good"), (9.1, None, "moderate"), (45.4, 125.0, "sensitive"), (325.4, 500.0, "hazardous"), (900.0, 500.0, "hazardous"), (225.5, None, "hazardous")]
    got = spark.createDataFrame(points, "x double, aqi double, c string").select("*", index_of(F.col("x")).alias("a"), category_of(F.col("x")).alias("k"))
    for r in got.collect():
        assert r.k == r.c and (r.aqi is None or abs(r.a - r.aqi) < 1e-9)
    ts = datetime(2024, 1, 5, 17, 0, tzinfo=timezone.utc)
    series = spark.createDataFrame([("A", ts, 10.0), ("A", ts - timedelta(minutes=15), 30.0), ("B", ts, 20.0), ("C", ts, 5.0)], "station_id string, ts timestamp, pm25 double")
    stations = spark.createDataFrame([("A", " Hanoi", "VN", "+07:00"), ("B", "HANOI ", "VN", "local"), ("C", "x", "US", "-17:01")], "station_id string, city string, country_code string, tz_offset string")
    rows = {(r.city, str(r.day)): (r.n_stations, r.pm25) for r in city_index(series, stations).collect()}
    assert rows == {("hanoi", "2024-01-06"): (1, 10.0), ("hanoi", "2024-01-05"): (2, 25.0), ("x", "2024-01-04"): (1, 5.0)}
