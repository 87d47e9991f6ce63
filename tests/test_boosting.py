"""Boosted trees: each tree is grown once, in few tasks, and splits are the best there are."""

import gc

import numpy as np
from pyspark.sql import functions as F

from pmcast.config import BoostingSettings
from pmcast.operators.boosting import Booster, best_splits
from pmcast.plans import model as mdl


def test_early_stopping_grows_each_tree_once(spark, monkeypatch):
    rows = spark.range(600).select(
        F.lit("S").alias("station_id"), F.col("id").alias("ts"), (F.col("id") % 10).alias("x"), (F.col("id") % 10 * 2.0 + F.col("id") % 3).alias("y")
    )
    frame, _ = mdl.training_frame(rows, ["x"], "y", ["station_id", "ts"])
    grown, grow = [], Booster._grow
    monkeypatch.setattr(Booster, "_grow", lambda self: grown.append(1) or grow(self))
    settings = BoostingSettings(max_rounds=40, patience=4, max_depth=2, max_bins=16)
    fitted = mdl.fit_early_stopped(frame, frame, ["x"], "y", settings)
    assert len(grown) == fitted.n_trees == len(fitted.model.trees)
    cut = fitted.model.first(2)
    assert mdl.rmse_curve(cut, frame) == fitted.val_curve[:2]


def test_one_partition_grows_all_trees_in_one_pass(spark, monkeypatch):
    rows = spark.range(300).select((F.col("id") % 30).cast("double").alias("x"), (F.col("id") % 30 * F.col("id") % 7).cast("double").alias("y"))
    passes, run = [], Booster._pass
    monkeypatch.setattr(Booster, "_pass", lambda self, work: passes.append(1) or run(self, work))
    settings = BoostingSettings(max_depth=3, max_bins=16)
    booster = Booster(rows.coalesce(1), ["x"], "y", settings)
    whole = booster.grow_to(8)
    booster.close()
    assert len(whole.trees) == 8 and len(passes) == 1
    # Going on from where a fit stopped gives the same trees.
    booster = Booster(rows.coalesce(1), ["x"], "y", settings)
    booster.grow_to(3)
    parts = booster.grow_to(8)
    booster.close()
    assert [t.value.tolist() for t in parts.trees] == [t.value.tolist() for t in whole.trees]


def test_partitions_grow_the_trees_of_all_their_rows(spark):
    rows = spark.range(400).select(
        F.when(F.col("id") % 9 > 0, F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 * 3 + F.col("id") % 9).cast("double").alias("y")
    )
    fitted = []
    for parts in (1, 3):
        booster = Booster(rows.repartition(parts, "x", "y"), ["x"], "y", BoostingSettings(max_depth=4, max_bins=16, subsample=1.0))
        fitted.append(booster.grow_to(4))
        booster.close()
    for one, several in zip(fitted[0].trees, fitted[1].trees, strict=True):
        assert (one.left.tolist(), one.bin.tolist()) == (several.left.tolist(), several.bin.tolist())
        assert np.allclose(one.value, several.value)


def test_best_split_of_a_node():
    # Bins 0 to 3 and one for missing values: count and sum.
    sums = np.array([[[[2, 2.0], [2, 2.0], [2, 20.0], [0, 0.0], [2, 20.0]]]])
    feature, cut, missing_left, left, right = best_splits(sums, np.array([[True]]))[0]
    assert (feature, cut, missing_left) == (0, 1, False)
    assert left.tolist() == [4, 4] and right.tolist() == [4, 40]
    assert best_splits(np.ones((1, 1, 5, 2)), np.array([[True]])) == [None]


def test_rows_are_split_only_where_that_is_faster(spark):
    rows = spark.range(550_000).select(F.lit("S").alias("station_id"), F.col("id").alias("ts"), F.col("id").alias("x"), F.col("id").alias("y"))
    for usable, parts in ((250_000, 1), (550_000, 2)):
        frame, n = mdl.training_frame(rows.where(F.col("id") < usable), ["x"], "y", ["station_id", "ts"])
        assert (n, frame.rdd.getNumPartitions()) == (usable, parts)


def test_workers_need_not_search_their_imports_for_garbage(spark):
    booster = Booster(spark.range(20).selectExpr("id AS x", "id AS y").coalesce(2), ["x"], "y", BoostingSettings(max_bins=4))
    assert all(booster._pass(lambda part, blocks: [gc.get_freeze_count()]))
    booster.close()
