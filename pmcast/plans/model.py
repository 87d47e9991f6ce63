"""Boosted-tree forecaster: training rows, settings, early stopping, and models on disk.

A model knows its ordered features and trees (:mod:`pmcast.operators.boosting`).  Rows with missing
values still get a finite prediction.  The ordered feature list is saved next to the trees and checked on load.

Boosting with patience: trees are added up to a round budget, which grows until the rule fires on the
validation RMSE curve; the model is then cut back to the stopping round.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pmcast.config import DEFAULT_BOOSTING, BoostingSettings
from pmcast.functions.quality import all_finite, none_infinite
from pmcast.operators.boosting import BoostedTrees, Booster, Tree
from pmcast.operators.features import check_features

TRAINER_KINDS = {"boosted_trees", "gbt", "xgboost"}

# Up to this many rows, one task grows a tree sooner than several that wait for each other at every level.
ROWS_PER_PARTITION = 500_000
ENOUGH_PARTITIONS = 12
MOST_ROWS_PER_PARTITION = 2_000_000


def check_trainer_kind(kind: str) -> str:
    """Accept a known trainer kind, compared case-insensitively."""
    if kind.lower() not in TRAINER_KINDS:
        raise ValueError(f"unknown trainer kind: {kind!r}")
    return kind.lower()


def training_frame(
    df: DataFrame, features: list[str], label: str, keys: list[str], keep_missing: bool = False
) -> tuple[DataFrame, int]:
    """Usable rows as ``keys, features, label``, laid out deterministically and checkpointed.

    With ``keep_missing`` null and NaN features stay; infinite ones never do.

    Row sampling in boosting draws per partition, so the same rows must land
    in the same partitions in the same order on every run: rows are
    hash-partitioned by key and scan position into a count that depends only
    on the row count, sorted within partitions, and checkpointed to shared
    storage.
    """
    check_features(df, features)
    usable = all_finite([label]) & none_infinite(features) if keep_missing else all_finite(features + [label])
    rows = df.where(usable).select(
        *keys, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias(label)
    )
    n = rows.count()
    parts = min(math.ceil(n / ROWS_PER_PARTITION), ENOUGH_PARTITIONS)
    parts = max(1, parts, math.ceil(n / MOST_ROWS_PER_PARTITION))
    # The row position joins the key in the hash, so a large group of repeated rows
    # spreads over partitions; the scan order is fixed, and so is the layout.
    salted = rows.withColumn("_salt", F.xxhash64(*keys, F.monotonically_increasing_id()))
    laid_out = salted.repartition(parts, "_salt").sortWithinPartitions(*keys, *features, label).drop("_salt")
    return laid_out.checkpoint(eager=True), n


LOSSES = {"squared_error": "squared", "absolute_error": "absolute"}


# What each setting may be, in words and as a test.
_LIMITS = {
    "learning_rate": ("above 0 and at most 1", lambda v: 0 < v <= 1),
    "max_depth": ("a whole number from 1 to 30", lambda v: v == int(v) and 1 <= v <= 30),
    "subsample": ("above 0 and at most 1", lambda v: 0 < v <= 1),
    "colsample": ("above 0 and at most 1", lambda v: 0 < v <= 1),
    "max_rounds": ("a whole number above 0", lambda v: v == int(v) and v > 0),
    "patience": ("a whole number above 0", lambda v: v == int(v) and v > 0),
    "max_bins": ("a whole number above 1", lambda v: v == int(v) and v > 1),
    "seed": ("a whole number", lambda v: v == int(v)),
    "loss": ("one of " + ", ".join(LOSSES), lambda v: v in LOSSES),
}


def changed_settings(settings: BoostingSettings, change: dict) -> BoostingSettings:
    """The settings with some changed; fails naming what the trainer doesn't know or can't honour."""
    unknown = sorted(set(change) - set(_LIMITS))
    if unknown:
        raise ValueError(f"unknown trainer settings: {', '.join(unknown)}")
    for name, value in change.items():
        wanted, fits = _LIMITS[name]
        if isinstance(value, str) != (name == "loss") or not fits(value):
            raise ValueError(f"{name} is {value!r}, but must be {wanted}")
    return replace(settings, **change)


def _booster(train: DataFrame, features: list[str], label: str, s: BoostingSettings, keep_missing: bool) -> Booster:
    if s.loss not in LOSSES:
        raise ValueError(f"unknown loss {s.loss!r}; known: {', '.join(LOSSES)}")
    return Booster(train if keep_missing else train.where(all_finite(features)), features, label, s)


def fit(
    train: DataFrame,
    features: list[str],
    label: str,
    rounds: int,
    s: BoostingSettings = DEFAULT_BOOSTING,
    keep_missing: bool = False,
) -> BoostedTrees:
    """Fit ``rounds`` trees on a prepared training frame; with ``keep_missing`` they learn from missing values."""
    booster = _booster(train, features, label, s, keep_missing)
    try:
        return booster.grow_to(rounds)
    finally:
        booster.close()


def rmse_curve(model: BoostedTrees, df: DataFrame) -> list[float]:
    """RMSE of the model made of trees ``0..r`` for every round ``r``, in one pass."""
    return [math.sqrt(x) for x in model.squared_errors(df)]


def patience_rule(curve: list[float], patience: int, cap: int) -> tuple[int, int | None]:
    """``(best_round, stop_round)`` of a validation curve, ``stop_round`` None if the rule has not fired.

    ``best`` is the first round holding the strict running minimum; training
    stops at the first round ``patience`` rounds after ``best`` without a
    strictly lower value, or at round ``cap - 1``.
    """
    best, best_val = 0, math.inf
    for r, v in enumerate(curve):
        if v < best_val:
            best, best_val = r, v
        if r - best >= patience:
            return best, r
        if r == cap - 1:
            return best, r
    return best, None


def next_budget(budget: int, best: int, patience: int, allow_exact: bool) -> tuple[int, bool]:
    """Number of trees to go on to when the patience rule has not fired.

    If the curve has already been flat for a quarter of the patience, the rule
    will probably fire ``patience`` rounds after the current best, so no tree
    beyond that is grown.  Otherwise, or right after such a guess failed, the
    budget doubles, which bounds the number of looks at the validation rows.
    Returns the budget and whether it is such an exact guess.
    """
    if allow_exact and (budget - 1) - best >= max(1, patience // 4):
        return max(best + patience + 1, budget + 1), True
    return max(2 * budget, best + patience + 1), False


@dataclass
class EarlyStopped:
    model: BoostedTrees
    best_round: int
    stop_round: int
    val_curve: list[float]

    @property
    def n_trees(self) -> int:
        return self.stop_round + 1


def fit_early_stopped(
    train: DataFrame,
    val: DataFrame,
    features: list[str],
    label: str,
    s: BoostingSettings = DEFAULT_BOOSTING,
    keep_missing: bool = False,
) -> EarlyStopped:
    """Fit with patience on the validation RMSE, growing the budget until the rule fires."""
    budget = min(s.first_budget, s.patience + 1, s.max_rounds)
    booster = _booster(train, features, label, s, keep_missing)
    try:
        while True:
            model = booster.grow_to(budget)
            curve = rmse_curve(model, val)
            best, stop = patience_rule(curve, s.patience, s.max_rounds)
            if stop is not None:
                return EarlyStopped(model.first(stop + 1), best, stop, curve[: stop + 1])
            # The rule can't fire sooner, and growing on from there costs no refit.
            budget = min(best + s.patience + 1, s.max_rounds)
    finally:
        booster.close()


def predict(model: BoostedTrees, df: DataFrame, out: str = "y_pred") -> DataFrame:
    """``df`` with the model's prediction as ``out``; feature columns are found by name.

    Fails with ``UnfitFeatures`` naming every listed feature the table lacks.
    """
    check_features(df, model.features)
    return df.withColumn(out, model.prediction())


# One row per tree; the arrays have an entry per node.
TREES_SCHEMA = (
    "round int, features array<string>, label string, depth int, feature array<int>, bin array<int>, cut array<double>, "
    "missing_left array<boolean>, left array<int>, value array<double>"
)


def save_model(model: BoostedTrees, features: list[str], folder: str) -> None:
    """Write the trees and their ordered feature list below ``folder``."""
    spark = SparkSession.getActiveSession()
    rows = [
        (i, model.features, model.label, t.depth, *(a.tolist() for a in (t.feature, t.bin, t.cut, t.missing_left, t.left, t.value)))
        for i, t in enumerate(model.trees)
    ]
    spark.createDataFrame(rows, TREES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "model"))
    listing = spark.createDataFrame(list(enumerate(features)), "position int, feature string")
    listing.coalesce(1).write.mode("overwrite").json(posixpath.join(folder, "features"))


FEATURE_LIST_SCHEMA = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())]
)


def load_feature_list(spark: SparkSession, folder: str) -> list[str]:
    """The ordered feature list saved with a model; fails when it is missing or unreadable."""
    try:
        rows = (
            spark.read.schema(FEATURE_LIST_SCHEMA)
            .option("mode", "FAILFAST")
            .json(posixpath.join(folder, "features"))
            .collect()
        )
    except AnalysisException:
        raise ValueError(f"no feature list in {folder}") from None
    except Exception as exc:
        raise ValueError(f"unreadable feature list in {folder}: {exc}") from exc
    rows = sorted(rows, key=lambda r: (r.position is None, r.position))
    names = [r.feature for r in rows]
    if not names or any(n is None for n in names) or [r.position for r in rows] != list(range(len(rows))):
        raise ValueError(f"unreadable feature list in {folder}")
    return names


def load_model(spark: SparkSession, folder: str) -> tuple[BoostedTrees, list[str]]:
    """Load saved trees and their feature list, checking that they agree."""
    features = load_feature_list(spark, folder)
    rows = spark.read.schema(TREES_SCHEMA).parquet(posixpath.join(folder, "model")).orderBy("round").collect()
    if not rows or rows[0].features != features:
        raise ValueError(f"feature list in {folder} does not match the saved model")
    trees = [Tree(*map(np.array, (r.feature, r.bin, r.cut, r.missing_left, r.left, r.value)), r.depth) for r in rows]
    return BoostedTrees(features, rows[0].label, trees), features
