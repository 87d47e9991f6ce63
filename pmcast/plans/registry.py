"""Which model serves: a registry whose newest entry counts, and the job that challenges it.

Entries are numbered files that are written whole and never changed, so readers find either the old model
or the new one, and every earlier one stays on record.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M, LABEL_15M
from pmcast.functions.metrics import error_metrics
from pmcast.functions.quality import all_finite, is_finite
from pmcast.plans import model as mdl
from pmcast.plans.monitoring import features_when_scored
from pmcast.plans.training import train_challenger
from pmcast.session import work_path
from pmcast.sources.files import list_names, read_text, write_new
from pmcast.sources.tables import read_feed


class ModelRegistry:
    """Registered models below a folder, each with its version, where it is stored, and its metrics."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _entries(self) -> list[str]:
        return [n for n in list_names(self.spark, self.root) if n.endswith(".json")]

    def served(self) -> dict | None:
        """The entry registered last, or None."""
        entries = self._entries()
        return json.loads(read_text(self.spark, posixpath.join(self.root, entries[-1]))) if entries else None

    def register(self, version: str, folder: str, metrics: dict[str, float]) -> None:
        """Let the model saved in ``folder`` serve from now on."""
        entry = {"version": version, "folder": folder, "metrics": metrics}
        write_new(self.spark, posixpath.join(self.root, f"{len(self._entries()) + 1:08d}.json"), json.dumps(entry))


def newest_served_version(forecasts: DataFrame, horizon_min: int = 30) -> str | None:
    """The model version that scored last for a horizon; of equally late ones, the larger name."""
    last = forecasts.where(F.col("horizon_min") == horizon_min).agg(F.max(F.struct("scored_at", "model_version")).alias("last"))
    return last.select("last.model_version").first()[0]


def compare_on_served(served: DataFrame, truth: DataFrame, known: DataFrame, candidate) -> DataFrame:
    """``n``, ``rmse_candidate`` and ``rmse_served`` over the forecasts that both can be judged by.

    ``served`` holds forecasts, ``truth`` labelled rows, and ``known`` the features each forecast was made from.
    """
    pairs = (
        served.select("forecast_id", "station_id", F.col("issued_at").alias("ts"), F.col("y_pred").alias("y_served"))
        .join(truth.select("station_id", "ts", F.col(LABEL_15M).alias("y_true")), ["station_id", "ts"])
        .select("forecast_id", "y_served", "y_true")
        .join(known.where(all_finite(FEATURES_15M)).select("forecast_id", *FEATURES_15M), "forecast_id")
    )
    scored = mdl.predict(candidate, pairs)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        error_metrics("y_true", "y_pred")[0].alias("rmse_candidate"),
        error_metrics("y_true", "y_served")[0].alias("rmse_served"),
    )
