"""Jobs on the scoring request log: decoding, contract checks and rejection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M
from pmcast.functions.timecols import utc_date
from pmcast.operators.skew import feature_skew
from pmcast.plans.series import feature_table
from pmcast.sources import requests as req
from pmcast.sources.tables import read_feed


def parsed_requests(
    spark: SparkSession, data_dir: str, features: list[str] = FEATURES_15M, with_keys: bool = False
) -> DataFrame:
    """Distinct requests, parsed and judged against ``features``."""
    log = req.distinct_requests(read_feed(spark, data_dir, "score_requests"))
    return req.judge_requests(req.parse_requests(log, features, with_keys), features)


def _records(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    parsed = parsed_requests(spark, data_dir)
    if kind:
        parsed = req.keep_records(parsed, F.col("kind") == kind)
    return req.explode_records(parsed, FEATURES_15M)


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request body decoded into feature records, CSV or JSON by content type."""
    return _records(spark, data_dir)


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose JSON body is one object: one record each."""
    return _records(spark, data_dir, "object").select("request_id", "pos", *FEATURES_15M)


def decode_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose JSON body is an array of objects: ordered records."""
    return _records(spark, data_dir, "objects").select("request_id", "pos", *FEATURES_15M)


def decode_json_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose JSON body is an array of arrays: records bound by position."""
    return _records(spark, data_dir, "arrays").select("request_id", "pos", "n_fields", *FEATURES_15M)


def decode_csv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless multi-line CSV requests: one record per non-blank line."""
    return _records(spark, data_dir, "csv").select("request_id", "pos", "n_fields", *FEATURES_15M)


def enforce_feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each request against the model's 14 features, with the reason."""
    return parsed_requests(spark, data_dir).select("request_id", "accepted", "reason", "missing")


def request_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and accepted records per UTC day of receipt and outcome."""
    judged = parsed_requests(spark, data_dir)
    outcome = F.when(F.col("accepted"), F.lit("ok")).otherwise(F.col("reason"))
    n_rec = F.when(F.col("accepted"), F.size("records")).otherwise(F.lit(0))
    return judged.groupBy(utc_date("received_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum(n_rec).cast("long").alias("n_records")
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how the values that clients sent differ from those built from the feeds.

    Compares the records of accepted requests that name a station and a bucket of the feature table.
    """
    judged = parsed_requests(spark, data_dir, with_keys=True)
    keyed = req.keep_records(judged, F.col("accepted") & F.col("keys").isNotNull())
    sent = req.explode_records(keyed, FEATURES_15M, ["keys"]).withColumn("key", F.get("keys", F.col("pos")))
    sent = sent.select("key.station_id", "key.ts", *FEATURES_15M)
    return feature_skew(sent, feature_table(spark, data_dir), ["station_id", "ts"], FEATURES_15M)
