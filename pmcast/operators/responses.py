"""Gathering per-record predictions back into one response per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_predictions(scored: DataFrame, pred_col: str = "y_pred") -> DataFrame:
    """``request_id, n_records, predictions`` with predictions in record order.

    The records of a request all come from one logged body, so each group is
    bounded by the size of a single request.  When the input is still
    partitioned by ``request_id`` (as decoded requests are), the grouping
    needs no further shuffle.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", F.col(pred_col).alias("p"))))
    return scored.groupBy("request_id").agg(ordered.alias("_p")).select(
        "request_id",
        F.size("_p").cast("int").alias("n_records"),
        F.transform("_p", lambda x: x["p"]).alias("predictions"),
    )


def response_json(predictions: str = "predictions"):
    """The response body ``{"predictions": [...]}`` as JSON text."""
    return F.to_json(F.struct(F.col(predictions).alias("predictions")))


def encode_responses(scored: DataFrame, pred_col: str = "y_pred") -> DataFrame:
    """One JSON response per request of ``scored``: ``request_id, n_predictions, response``.

    ``scored`` holds the scored records of accepted requests only.
    """
    gathered = gather_predictions(scored, pred_col)
    return gathered.select(
        "request_id", F.col("n_records").alias("n_predictions"), response_json().alias("response")
    )
