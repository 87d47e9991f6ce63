"""Evaluation entry point: error measures from a stored predictions file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pmcast.functions.metrics import error_metrics

PREDICTIONS_SCHEMA = "y_true double, y_pred double"


def evaluate_predictions_file(spark: SparkSession, path: str) -> DataFrame:
    """``n, rmse, mape`` of a headed CSV of ``y_true,y_pred``; fails when the file is absent.

    One scan with a partial and a final aggregate.
    """
    try:
        preds = spark.read.option("header", True).schema(PREDICTIONS_SCHEMA).csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"predictions file not found: {path}") from exc
    return preds.agg(F.count(F.lit(1)).alias("n"), *error_metrics("y_true", "y_pred"))
