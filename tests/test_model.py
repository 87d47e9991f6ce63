"""Boosted-tree forecaster: planted signal, early stopping, persistence and scoring laws."""

import math

import pytest
from pyspark.sql import functions as F

from pmcast.config import BoostingSettings
from pmcast.operators.features import UnfitFeatures
from pmcast.plans import model as mdl
from pmcast.sources import requests as req

SMALL = BoostingSettings(max_rounds=60, patience=5, first_budget=10, max_depth=4, max_bins=32)


def test_patience_rule_example():
    assert mdl.patience_rule([5, 4, 4, 3.5, 3.5, 3.6, 1], 2, 500) == (3, 5)
    assert mdl.patience_rule([3, 2, 1], 2, 500) == (2, None)
    assert mdl.patience_rule([3, 2, 1], 5, 3) == (2, 2)


@pytest.fixture(scope="module")
def planted(spark):
    ids = spark.range(2000).select(
        F.lit("S").alias("station_id"),
        F.col("id").alias("ts"),
        (F.col("id") % 10).cast("double").alias("x1"),
        (F.col("id") % 7).cast("double").alias("x2"),
    )
    data = ids.withColumn("y", 3 * F.col("x1") + F.when(F.col("x2") > 3, 10.0).otherwise(0.0))
    train, _ = mdl.training_frame(data.where("ts < 1600"), ["x1", "x2"], "y", ["station_id", "ts"])
    val, _ = mdl.training_frame(data.where("ts >= 1600"), ["x1", "x2"], "y", ["station_id", "ts"])
    fitted = mdl.fit_early_stopped(train, val, ["x1", "x2"], "y", SMALL)
    return train, val, fitted


def test_planted_signal_beats_mean(planted):
    train, val, fitted = planted
    mean = train.agg(F.avg("y")).first()[0]
    base = math.sqrt(val.agg(F.avg((F.col("y") - mean) ** 2)).first()[0])
    assert fitted.val_curve[fitted.best_round] < 0.2 * base


def test_refit_reproduces_searched_curve(planted):
    train, val, fitted = planted
    curve = mdl.rmse_curve(fitted.model, val)
    assert len(curve) == fitted.n_trees
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(curve, fitted.val_curve))


def test_round_trip_and_feature_list(spark, planted, tmp_path):
    train, val, fitted = planted
    folder = str(tmp_path / "model")
    mdl.save_model(fitted.model, ["x1", "x2"], folder)
    loaded, features = mdl.load_model(spark, folder)
    assert features == ["x1", "x2"]
    before = mdl.predict(fitted.model, val, "p0")
    both = mdl.predict(loaded, before, "p1")
    assert both.where(F.col("p0") != F.col("p1")).count() == 0
    with pytest.raises(UnfitFeatures, match="x2"):
        mdl.predict(loaded, val.drop("x2"))


def test_unreadable_feature_list_fails(spark, planted, tmp_path):
    train, val, fitted = planted
    folder = str(tmp_path / "broken")
    mdl.save_model(fitted.model, ["x1", "x2"], folder)
    with open(tmp_path / "broken" / "features" / "part-junk.json", "w") as fh:
        fh.write("{not json\n")
    with pytest.raises(ValueError):
        mdl.load_model(spark, folder)


def test_unknown_trainer_kind():
    assert mdl.check_trainer_kind("XGBoost") == "xgboost"
    with pytest.raises(ValueError):
        mdl.check_trainer_kind("linear")


def test_request_scoring_equals_table_scoring(spark, planted):
    train, val, fitted = planted
    # A request body made up for the test, with keys in another order and an extra key.
    log = spark.createDataFrame(
        [(1, None, "application/json", '[{"x2": 5, "x1": 3, "note": "hi"}, {"x1": 3}]')],
        "request_id long, received_at timestamp, content_type string, body string",
    )
    records = req.explode_records(req.parse_requests(log, ["x1", "x2"]), ["x1", "x2"])
    via_request = {r.pos: r.y_pred for r in mdl.predict(fitted.model, records).collect()}
    table = spark.createDataFrame([(3.0, 5.0), (3.0, None)], "x1 double, x2 double")
    via_table = [r.y_pred for r in mdl.predict(fitted.model, table).collect()]
    assert via_request[0] == via_table[0]
    assert via_request[1] == via_table[1] and math.isfinite(via_table[1])


def test_next_budget_guesses_then_doubles():
    # Flat for 7 of 40 rounds with patience 30: stop exactly where the rule would fire.
    assert mdl.next_budget(40, 32, 30, allow_exact=True) == (63, True)
    # Still improving at the end: double.
    assert mdl.next_budget(40, 38, 30, allow_exact=True) == (80, False)
    # Right after a failed guess: double even when flat.
    assert mdl.next_budget(63, 40, 30, allow_exact=False) == (126, False)


def test_missing_values_are_learned_and_null_equals_nan(spark, tmp_path):
    missing = F.col("id") % 3 == 0
    rows = spark.range(1500).select(
        F.lit("S").alias("station_id"),
        F.col("id").alias("ts"),
        F.when(missing, F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit(float("nan")))).otherwise(F.rand(3) * 200 - 100).alias("x1"),
        F.rand(4).alias("x2"),
        F.when(missing, 50.0).otherwise(10.0).alias("y"),
    ).checkpoint()
    frame, n = mdl.training_frame(rows.union(rows.limit(1).withColumn("x2", F.lit(float("inf")))), ["x1", "x2"], "y", ["station_id", "ts"], True)
    assert n == 1500
    fitted = mdl.fit_early_stopped(frame, frame, ["x1", "x2"], "y", SMALL, keep_missing=True)
    assert fitted.val_curve[fitted.best_round] < 0.5
    mdl.save_model(fitted.model, ["x1", "x2"], str(tmp_path / "m"))
    loaded, _ = mdl.load_model(spark, str(tmp_path / "m"))
    scored = mdl.predict(loaded, rows)
    assert scored.columns == [*rows.columns, "y_pred"]
    assert scored.where("abs(y_pred - y) > 1").count() == 0
    other = mdl.predict(loaded, rows.withColumn("x1", F.coalesce("x1", F.lit(float("nan")))), "p")
    assert other.join(scored, "ts").where("p <> y_pred").count() == 0
