"""The scoring request log as a stream: de-duplication and continuous scoring.

Re-delivered requests are identical log rows.  Each micro-batch drops those that an
earlier one has stored, however late they come: copies carry the same ``received_at``,
so only the stored days that the batch touches are looked up.  Each batch
writes into its own folder, so a batch replayed after a failure overwrites
its earlier output instead of adding to it, and its own output is never looked up.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.plans import model as mdl
from pmcast.plans.scoring import score_judged_requests
from pmcast.plans.training import trained_forecaster
from pmcast.operators.responses import response_json
from pmcast.sources import requests as req
from pmcast.sources.tables import read_feed_stream
from pmcast.streaming.common import batch_dir, drain, read_batches, stream_folder

REQUEST_COLUMNS = ["request_id", "received_at", "content_type", "body"]
STORED_SCHEMA = "request_id long, received_at timestamp, content_type string, body string, day int, batch_id long"
RESULT_SCHEMA = "request_id long, status string, n_records int, predictions array<double>"


def store_new_requests(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store the requests of a batch that no other batch has stored below ``root``; return them."""
    spark = batch.sparkSession
    day = F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")
    rows = req.distinct_requests(batch).withColumn("day", day)
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    stored = read_batches(spark, root, STORED_SCHEMA).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
    new = rows.join(stored.select("request_id"), "request_id", "left_anti")
    path = batch_dir(root, batch_id)
    new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    return read_batches(spark, path, STORED_SCHEMA).select(*REQUEST_COLUMNS)


def dedupe_stream_to(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = posixpath.join(folder, "requests")
    stream = read_feed_stream(spark, source_dir, "score_requests", max_files_per_trigger)
    drain(
        stream.writeStream.foreachBatch(lambda batch, batch_id: store_new_requests(batch, batch_id, sink)),
        posixpath.join(folder, "checkpoint"),
    )
    return read_batches(spark, sink, STORED_SCHEMA).select(*REQUEST_COLUMNS)


def stream_request_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log read as a stream, each request_id passed on exactly once."""
    return dedupe_stream_to(spark, data_dir, stream_folder(spark, "request_dedupe", data_dir))


def score_stream_to(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    model_folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score the request stream with the model saved in ``model_folder``; return all results."""
    model, features = mdl.load_model(spark, model_folder)
    results_root = posixpath.join(folder, "results")
    responses_root = posixpath.join(folder, "responses")
    rejected_root = posixpath.join(folder, "rejected")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_requests(batch, batch_id, posixpath.join(folder, "requests"))
        judged = req.judge_requests(req.parse_requests(new, features), features).persist()
        results = score_judged_requests(judged, model, features).persist()
        results.write.mode("overwrite").parquet(batch_dir(results_root, batch_id))
        results.where("status = 'ok'").select("request_id", response_json().alias("response")).write.mode(
            "overwrite"
        ).parquet(batch_dir(responses_root, batch_id))
        judged.where("NOT accepted").select(
            "request_id", "received_at", "content_type", "body", "reason", "missing"
        ).write.mode("overwrite").parquet(batch_dir(rejected_root, batch_id))
        results.unpersist()
        judged.unpersist()

    stream = read_feed_stream(spark, source_dir, "score_requests", max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(score_batch), posixpath.join(folder, "checkpoint"))
    return read_batches(spark, results_root, RESULT_SCHEMA + ", batch_id long").select(
        "request_id", "status", "n_records", "predictions"
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request log read as a stream with the saved 30-minute model."""
    run = trained_forecaster(spark, data_dir)
    return score_stream_to(spark, data_dir, stream_folder(spark, "score_requests", data_dir), run.folder)
