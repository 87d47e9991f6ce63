"""Laws of the training jobs on the smallest tables: early stopping, curves, scoring."""

import math

import pytest
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M, LABEL_15M
from pmcast.functions.quality import all_finite
from pmcast.operators.features import UnfitFeatures
from pmcast.plans import training
from pmcast.sources.tables import read_feed


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return training.trained_forecaster(spark, small_dir)


def test_train_and_evaluate_beats_mean(spark, small_dir, run):
    s = training.train_and_evaluate(spark, small_dir).first()
    train = read_feed(spark, small_dir, "train_rows").where(all_finite(FEATURES_15M + [LABEL_15M]))
    val = read_feed(spark, small_dir, "val_rows").where(all_finite(FEATURES_15M + [LABEL_15M]))
    mean = train.agg(F.avg(LABEL_15M)).first()[0]
    base = math.sqrt(val.agg(F.avg((F.col(LABEL_15M) - mean) ** 2)).first()[0])
    assert s.rmse < base
    assert s.n_train == train.count() and s.n_val == val.count()
    assert s.n_train + s.n_train_dropped == read_feed(spark, small_dir, "train_rows").count()
    assert 1 <= s.rounds <= 500


def test_early_stopping_laws(spark, small_dir, run):
    e = training.early_stopping_fit(spark, small_dir).first()
    curve = [r.val_rmse for r in training.learning_curve(spark, small_dir).orderBy("round").collect()]
    assert e.stop_round == e.best_round + 30 or e.stop_round == 499
    assert e.n_trees == e.stop_round + 1 == len(curve)
    assert math.isclose(e.best_val_rmse, min(curve))
    assert curve.index(min(curve)) == e.best_round


def test_learning_curve_laws(spark, small_dir, run):
    rows = training.learning_curve(spark, small_dir).orderBy("round").collect()
    assert [r.round for r in rows] == list(range(len(rows)))
    assert rows[-1].train_rmse < rows[0].train_rmse


def test_best_round_scoring_reproduces_curve(spark, small_dir, run):
    preds = training.score_with_best_round(spark, small_dir)
    val = read_feed(spark, small_dir, "val_rows").where(all_finite(FEATURES_15M + [LABEL_15M]))
    joined = val.join(preds, ["station_id", "ts"])
    rmse = math.sqrt(joined.agg(F.avg((F.col(LABEL_15M) - F.col("y_pred")) ** 2)).first()[0])
    e = training.early_stopping_fit(spark, small_dir).first()
    assert math.isclose(rmse, e.best_val_rmse, rel_tol=1e-9)
    assert rmse <= run.summary.rmse + 1e-12


def _mean_rmse(train, val, label):
    mean = train.agg(F.avg(label)).first()[0]
    return math.sqrt(val.agg(F.avg((F.col(label) - mean) ** 2)).first()[0])


def test_retrain_from_raw_splits_by_time_and_beats_mean(spark, small_dir):
    from pmcast.plans.series import feature_table

    out = training.retrain_from_raw(spark, small_dir).first()
    usable = feature_table(spark, small_dir).where(all_finite(FEATURES_15M + [LABEL_15M]))
    n = usable.count()
    assert out.n_train == math.floor(n * 0.8) and out.n_train + out.n_val == n
    ordered = usable.orderBy("ts", "station_id").collect()
    train, val = ordered[: out.n_train], ordered[out.n_train :]
    assert max(r.ts for r in train) == out.split_ts <= min(r.ts for r in val)
    mean = sum(r[LABEL_15M] for r in train) / len(train)
    base = math.sqrt(sum((r[LABEL_15M] - mean) ** 2 for r in val) / len(val))
    assert out.rmse < base


def test_fixed_round_fit_beats_label_spread(spark, small_dir):
    out = training.fit_boosted_trees(spark, small_dir, rounds=40).first()
    assert out.n_trees == 40 and out.train_rmse < out.label_std


def test_bad_trainer_kind_and_missing_features_fail_before_fitting(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        training.train_and_evaluate(spark, small_dir, trainer="random_forest")
    rows = read_feed(spark, small_dir, "train_rows").drop("wind_deg", "hour")
    with pytest.raises(UnfitFeatures, match="absent: wind_deg, hour"):
        training.run_training(spark, rows, rows, FEATURES_15M, LABEL_15M, str(tmp_path / "never"))
    typed = read_feed(spark, small_dir, "train_rows").withColumn("temp", F.col("temp").cast("string"))
    with pytest.raises(UnfitFeatures, match="string: temp"):
        training.run_training(spark, typed, typed, FEATURES_15M, LABEL_15M, str(tmp_path / "never2"))
