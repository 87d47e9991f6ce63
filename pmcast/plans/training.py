"""Training jobs: fit, early stopping, learning curve, and the artifacts they write.

A training run writes below one folder:

* ``model/`` and ``features/`` -- the trees and their ordered feature list,
* ``val_predictions/``         -- CSV ``y_true,y_pred`` with a header,
* ``metrics/`` and ``run_record/`` -- JSON records of the run,
* ``curve/``                   -- train and validation RMSE per round,
* ``summary/``                 -- counts, rounds and validation metrics.

Training jobs always fit, each run in a folder of its own below the session's
work folder.  Jobs that score with "the trained model" load the newest run made
from the same files and settings, and fit one only if there is none.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pmcast.config import DEFAULT_BOOSTING, FEATURES_1H, FEATURES_15M, LABEL_1H, LABEL_15M, BoostingSettings
from pmcast.functions.metrics import error_metrics
from pmcast.functions.quality import all_finite, any_missing, none_infinite
from pmcast.functions.timecols import utc_date
from pmcast.operators.boosting import BoostedTrees
from pmcast.operators.features import check_features
from pmcast.operators.split import time_split as split_rows
from pmcast.plans import model as mdl
from pmcast.session import run_path, table_path, work_path
from pmcast.sources.files import states_of_files
from pmcast.sources.tables import read_feed

KEYS = ["station_id", "ts"]
RAW_FEEDS = ["air_readings", "weather_obs"]
EXPERIMENT = "pm25_gbt_baseline"
TRAINER = "boosted_trees"
FITS_AT_ONCE = 6  # independent fits share the cluster, as each alone waits for its many short passes

RUNS_SCHEMA = "run string, finished_at double"
SUMMARY_SCHEMA = (
    "n_train long, n_val long, n_train_dropped long, n_val_dropped long, rounds int, rmse double, "
    "mape double, best_round int, stop_round int, best_val_rmse double, split_ts timestamp"
)


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def runs_folder(
    spark: SparkSession, variant: str, data_dir: str, tables: list[str], settings: BoostingSettings = DEFAULT_BOOSTING
) -> str:
    """Folder of all runs of ``variant`` made with ``settings`` from the files that ``tables`` consist of now.

    Files are told apart by name, size and time, so no row is read to find a model.
    """
    files = [f"{t}:{states_of_files(spark, table_path(data_dir, t))}" for t in tables]
    return work_path(spark, "trees", variant, _tag(repr(settings), *files))


@dataclass
class TrainingRun:
    folder: str
    model: BoostedTrees
    features: list[str]
    label: str
    summary: Row


def write_predictions_csv(preds: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV of ``y_true,y_pred``."""
    preds.select("y_true", "y_pred").write.mode("overwrite").option("header", True).csv(path)


def write_run_record(
    spark: SparkSession,
    folder: str,
    experiment: str,
    seed: int,
    trainer: str,
    params: dict[str, str],
    rmse: float,
    mape: float,
    time_start: float,
    time_end: float,
) -> DataFrame:
    """Write the run record and, separately, the metrics alone, as JSON below ``folder``."""
    record = spark.createDataFrame(
        [(experiment, int(seed), trainer, dict(params), (float(rmse), float(mape)), float(time_start), float(time_end))],
        "experiment string, seed long, trainer string, params map<string,string>, "
        "metrics struct<rmse:double,mape:double>, time_start double, time_end double",
    )
    record.coalesce(1).write.mode("overwrite").json(posixpath.join(folder, "run_record"))
    record.select("metrics.*").coalesce(1).write.mode("overwrite").json(posixpath.join(folder, "metrics"))
    return record


def run_training(
    spark: SparkSession,
    train_df: DataFrame,
    val_df: DataFrame,
    features: list[str],
    label: str,
    folder: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    trainer: str = TRAINER,
    experiment: str = EXPERIMENT,
    split_ts=None,
    keep_missing: bool = False,
) -> TrainingRun:
    """Fit with early stopping, measure on the validation rows and write every artifact.

    With ``keep_missing`` rows that lack features train and count too.
    """
    trainer_kind = mdl.check_trainer_kind(trainer)
    check_features(train_df, features)
    check_features(val_df, features)
    t0 = time.time()
    train, n_train = mdl.training_frame(train_df, features, label, KEYS, keep_missing)
    val, n_val = mdl.training_frame(val_df, features, label, KEYS, keep_missing)
    n_train_all = train_df.count()
    n_val_all = val_df.count()
    stopped = mdl.fit_early_stopped(train, val, features, label, settings, keep_missing)
    mdl.save_model(stopped.model, features, folder)
    preds = mdl.predict(stopped.model, val).select(F.col(label).alias("y_true"), "y_pred")
    write_predictions_csv(preds, posixpath.join(folder, "val_predictions"))
    metrics = preds.agg(*error_metrics("y_true", "y_pred")).first()
    train_curve = mdl.rmse_curve(stopped.model, train)
    curve = spark.createDataFrame(
        [(r, float(a), float(b)) for r, (a, b) in enumerate(zip(train_curve, stopped.val_curve))],
        "round int, train_rmse double, val_rmse double",
    )
    curve.coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "curve"))
    summary = spark.createDataFrame(
        [
            (
                n_train,
                n_val,
                n_train_all - n_train,
                n_val_all - n_val,
                stopped.n_trees,
                metrics.rmse,
                metrics.mape,
                stopped.best_round,
                stopped.stop_round,
                float(min(stopped.val_curve)),
                split_ts,
            )
        ],
        SUMMARY_SCHEMA,
    )
    write_run_record(
        spark, folder, experiment, settings.seed, trainer_kind, settings.as_params(),
        metrics.rmse, metrics.mape, t0, time.time(),
    )
    summary.coalesce(1).write.mode("overwrite").json(posixpath.join(folder, "summary"))
    return TrainingRun(folder, stopped.model, features, label, summary.first())


def load_run(spark: SparkSession, folder: str, label: str) -> TrainingRun | None:
    """A finished run saved in ``folder``, or None."""
    try:
        summary = spark.read.schema(SUMMARY_SCHEMA).json(posixpath.join(folder, "summary")).first()
    except AnalysisException:
        return None
    if summary is None:
        return None
    model, features = mdl.load_model(spark, folder)
    return TrainingRun(folder, model, features, label, summary)


def newest_run(spark: SparkSession, runs: str, label: str) -> TrainingRun | None:
    """The run below ``runs`` that finished last, or None."""
    try:
        newest = spark.read.schema(RUNS_SCHEMA).json(posixpath.join(runs, "finished")).orderBy(F.desc("finished_at")).first()
    except AnalysisException:
        return None
    return load_run(spark, posixpath.join(runs, newest.run), label) if newest else None


def train_in(spark: SparkSession, runs: str, *args, **kwargs) -> TrainingRun:
    """``run_training`` into a new folder below ``runs``, listed there once it has finished."""
    name = uuid.uuid4().hex
    run = run_training(spark, *args, folder=posixpath.join(runs, name), **kwargs)
    finished = spark.createDataFrame([(name, time.time())], RUNS_SCHEMA)
    finished.coalesce(1).write.mode("append").json(posixpath.join(runs, "finished"))
    return run


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    trainer: str = TRAINER,
    runs: str | None = None,
) -> TrainingRun:
    """Fit the 30-minute forecaster on ``train_rows``, stopped on ``val_rows``."""
    mdl.check_trainer_kind(trainer)
    return train_in(
        spark, runs or runs_folder(spark, "15m", data_dir, ["train_rows", "val_rows"], settings),
        read_feed(spark, data_dir, "train_rows"), read_feed(spark, data_dir, "val_rows"),
        FEATURES_15M, LABEL_15M, settings=settings, trainer=trainer,
    )


def trained_forecaster(spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING) -> TrainingRun:
    """The newest 30-minute forecaster made from the present rows; fitted now if there is none."""
    runs = runs_folder(spark, "15m", data_dir, ["train_rows", "val_rows"], settings)
    return newest_run(spark, runs, LABEL_15M) or train_forecaster(spark, data_dir, settings, runs=runs)


def _split_usable(features_df: DataFrame, features: list[str], label: str, ratio: float = 0.8):
    usable = features_df.where(all_finite(features + [label]))
    split = split_rows(usable, ratio)
    train = split.where(F.col("split") == "train").drop("split", "row_index")
    val = split.where(F.col("split") == "validation").drop("split", "row_index")
    split_ts = train.agg(F.max("ts")).first()[0]
    return train, val, split_ts


def train_hourly_forecaster(spark: SparkSession, data_dir: str, runs: str | None = None) -> TrainingRun:
    """Fit the one-hour forecaster on hourly features built from the raw feeds."""
    from pmcast.plans.series import hourly_feature_table

    train, val, split_ts = _split_usable(hourly_feature_table(spark, data_dir), FEATURES_1H, LABEL_1H)
    return train_in(
        spark, runs or runs_folder(spark, "1h", data_dir, RAW_FEEDS), train, val, FEATURES_1H, LABEL_1H,
        split_ts=split_ts, experiment="pm25_gbt_hourly",
    )


def trained_hourly_forecaster(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The newest one-hour forecaster made from the present raw feeds; fitted now if there is none."""
    runs = runs_folder(spark, "1h", data_dir, RAW_FEEDS)
    return newest_run(spark, runs, LABEL_1H) or train_hourly_forecaster(spark, data_dir, runs)


def retrain_forecaster(spark: SparkSession, data_dir: str) -> TrainingRun:
    """Fit the 30-minute forecaster on the feature table built from the raw feeds."""
    from pmcast.plans.series import written_feature_table

    table = written_feature_table(spark, data_dir, run_path(spark, "training_features"))
    train, val, split_ts = _split_usable(table, FEATURES_15M, LABEL_15M)
    return train_in(
        spark, runs_folder(spark, "raw15m", data_dir, RAW_FEEDS), train, val, FEATURES_15M, LABEL_15M,
        split_ts=split_ts, experiment="pm25_gbt_from_raw",
    )


def train_challenger(spark: SparkSession, data_dir: str) -> tuple[TrainingRun, DataFrame]:
    """A forecaster fitted on the raw feeds' training part alone, and the validation rows it hasn't seen.

    The last fifth of the training part decides when to stop.
    """
    from pmcast.plans.series import written_feature_table

    table = written_feature_table(spark, data_dir, run_path(spark, "training_features"))
    train, validation, _ = _split_usable(table, FEATURES_15M, LABEL_15M)
    first, second, split_ts = _split_usable(train, FEATURES_15M, LABEL_15M)
    run = train_in(
        spark, runs_folder(spark, "challenger", data_dir, RAW_FEEDS), first, second, FEATURES_15M, LABEL_15M,
        split_ts=split_ts, experiment="pm25_gbt_challenger",
    )
    return run, validation


#: Changes to the usual settings that are compared by default.
COMPARED = ({}, {"max_depth": 4}, {"learning_rate": 0.3}, {"loss": "absolute_error"})


def tune_trainer_settings(spark: SparkSession, data_dir: str, changes: tuple[dict, ...] = COMPARED) -> DataFrame:
    """Fit the forecaster under each change of the usual settings and keep the one with the least validation error.

    Settings that the trainer doesn't know or can't honour fail by name before anything is fitted.  One row per
    run; the chosen model is stored with its features, settings and measures, like that of any training run.
    """
    tried = [mdl.changed_settings(DEFAULT_BOOSTING, change) for change in changes]
    train, val = (
        mdl.training_frame(read_feed(spark, data_dir, t), FEATURES_15M, LABEL_15M, KEYS)[0] for t in ("train_rows", "val_rows")
    )
    with ThreadPool(FITS_AT_ONCE) as pool:
        fits = pool.map(inheritable_thread_target(spark)(lambda s: mdl.fit_early_stopped(train, val, FEATURES_15M, LABEL_15M, s)), tried)
    rows, best = [], None
    for number, (settings, fitted) in enumerate(zip(tried, fits, strict=True), 1):
        found = mdl.predict(fitted.model, val).agg(*error_metrics(LABEL_15M, "y_pred")).first()
        rows.append((number, settings.learning_rate, settings.max_depth, mdl.LOSSES[settings.loss], fitted.n_trees, found.rmse, found.mape))
        if best is None or found.rmse < best[0]:
            best = (found.rmse, number, fitted.model, settings)
    rmse, chosen, model, settings = best
    folder = run_path(spark, "models", "tuned")
    mdl.save_model(model, FEATURES_15M, folder)
    mape = rows[chosen - 1][-1]
    write_run_record(spark, folder, "pm25_gbt_tuned", settings.seed, TRAINER, settings.as_params(), rmse, mape, time.time(), time.time())
    return spark.createDataFrame(
        [(*row, row[0] == chosen) for row in rows],
        "run int, learning_rate double, max_depth int, loss string, rounds int, rmse double, mape double, chosen boolean",
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    trainer: str = TRAINER,
) -> DataFrame:
    """Train the 30-minute forecaster, measure it on the validation table, write its artifacts.

    Fails before any fitting on an unknown trainer kind, a missing feature or
    a non-numeric feature.
    """
    s = train_forecaster(spark, data_dir, settings, trainer).summary
    return spark.createDataFrame(
        [(s.n_train, s.n_val, s.n_train_dropped, s.n_val_dropped, s.rounds, s.rmse, s.mape)],
        "n_train long, n_val long, n_train_dropped long, n_val_dropped long, rounds int, rmse double, mape double",
    )


def train_with_missing_values(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Train and measure the forecaster with incomplete rows kept, as patchy stations send them.

    One row: usable rows, those among them that lack a feature, dropped rows, trees, and the error over all
    usable validation rows and over the incomplete ones.
    """
    train, val = (read_feed(spark, data_dir, t) for t in ("train_rows", "val_rows"))
    runs = runs_folder(spark, "15m_missing", data_dir, ["train_rows", "val_rows"], settings)
    run = train_in(
        spark, runs, train, val, FEATURES_15M, LABEL_15M,
        settings=settings, experiment="pm25_gbt_missing_values", keep_missing=True,
    )
    incomplete = any_missing(FEATURES_15M)
    usable = all_finite([LABEL_15M]) & none_infinite(FEATURES_15M)
    model, _ = mdl.load_model(spark, run.folder)
    scored = mdl.predict(model, val.where(usable & incomplete))
    missed = scored.agg(F.count(F.lit(1)).alias("n"), *error_metrics(LABEL_15M, "y_pred")).first()
    n_train_missing = train.where(usable & incomplete).count()
    s = run.summary
    return spark.createDataFrame(
        [(s.n_train, s.n_val, n_train_missing, missed.n, s.n_train_dropped, s.n_val_dropped, s.rounds, s.rmse, s.mape, missed.rmse)],
        "n_train long, n_val long, n_train_missing long, n_val_missing long, n_train_dropped long, n_val_dropped long, "
        "rounds int, rmse double, mape double, rmse_missing double",
    )


def backtest_by_month(spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING) -> DataFrame:
    """Test the forecaster on each calendar month, trained on all earlier months alone.

    The last fifth of the earlier rows decides when to stop.  ``rmse_persistence`` is the error of
    predicting that nothing changes.  Months with fewer than two earlier rows aren't tested.
    """
    feeds = [read_feed(spark, data_dir, t).select(*KEYS, *FEATURES_15M, LABEL_15M) for t in ("train_rows", "val_rows")]
    usable = feeds[0].unionByName(feeds[1]).where(all_finite(FEATURES_15M + [LABEL_15M]))
    month = F.trunc(utc_date("ts"), "month")  # the feature of that name has no year
    months, n_before = [], 0
    for first_day, n in sorted(usable.groupBy(month.alias("first_day")).count().collect()):
        if n_before >= 2:
            months.append((first_day, n_before, n))
        n_before += n

    def test(tested_month: tuple) -> tuple:
        first_day, n_before, n = tested_month
        parts = _split_usable(usable.where(month < first_day), FEATURES_15M, LABEL_15M)[:2]
        train, val = (mdl.training_frame(part, FEATURES_15M, LABEL_15M, KEYS)[0] for part in parts)
        model = mdl.fit_early_stopped(train, val, FEATURES_15M, LABEL_15M, settings).model
        tested = mdl.predict(model, usable.where(month == first_day))
        found = tested.agg(*error_metrics(LABEL_15M, "y_pred"), error_metrics(LABEL_15M, "pm25")[0].alias("rmse_persistence")).first()
        return first_day, n_before, n, found.rmse, found.mape, found.rmse_persistence

    with ThreadPool(FITS_AT_ONCE) as pool:
        results = pool.map(inheritable_thread_target(spark)(test), months, chunksize=1)
    return spark.createDataFrame(
        results, "month date, n_train long, n_test long, rmse double, mape double, rmse_persistence double"
    )


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and stopping round of the patience rule, and the refit's tree count."""
    s = trained_forecaster(spark, data_dir).summary
    return spark.createDataFrame(
        [(s.best_round, s.stop_round, s.best_val_rmse, s.stop_round + 1)],
        "best_round int, stop_round int, best_val_rmse double, n_trees int",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation RMSE after each boosting round of the training run."""
    run = trained_forecaster(spark, data_dir)
    return spark.read.parquet(posixpath.join(run.folder, "curve")).select("round", "train_rmse", "val_rmse")


def fit_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 500) -> DataFrame:
    """Fit the full round budget without early stopping and report the fit on the training rows."""
    train, n = mdl.training_frame(read_feed(spark, data_dir, "train_rows"), FEATURES_15M, LABEL_15M, KEYS)
    model = mdl.fit(train, FEATURES_15M, LABEL_15M, rounds)
    fit_stats = mdl.predict(model, train).agg(
        *error_metrics(LABEL_15M, "y_pred")[:1], F.stddev_pop(LABEL_15M).alias("label_std")
    ).first()
    n_trees = len(model.trees)
    return spark.createDataFrame(
        [(n, n_trees, fit_stats.rmse, fit_stats.label_std)],
        "n_rows long, n_trees int, train_rmse double, label_std double",
    )


def score_with_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the model cut back to its best validation round."""
    run = trained_forecaster(spark, data_dir)
    best = run.model.first(run.summary.best_round + 1)
    val = read_feed(spark, data_dir, "val_rows").where(all_finite(FEATURES_15M + [LABEL_15M]))
    return mdl.predict(best, val.dropDuplicates(KEYS)).select("station_id", "ts", "y_pred")


def train_hourly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the hourly variant on hourly features built from the raw feeds."""
    s = train_hourly_forecaster(spark, data_dir).summary
    return spark.createDataFrame([(s.n_train, s.n_val, s.rmse, s.mape)], "n_train long, n_val long, rmse double, mape double")


def retrain_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the raw feeds, split by time, train, evaluate and write everything."""
    s = retrain_forecaster(spark, data_dir).summary
    return spark.createDataFrame(
        [(s.n_train, s.n_val, s.split_ts, s.rmse, s.mape)],
        "n_train long, n_val long, split_ts timestamp, rmse double, mape double",
    )
