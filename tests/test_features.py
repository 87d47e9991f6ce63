"""Feature selection contract: names, types, order and missing values."""

import math

import pytest
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M
from pmcast.operators.features import (
    UnfitFeatures,
    align_labels,
    assemble_features,
    drop_incomplete_rows,
    feature_report,
    select_features,
)


def station_rows(spark, **changed):
    """Two station buckets with the model's features; ``changed`` replaces columns, None drops them."""
    rows = spark.range(2).select(F.lit("ST000000007").alias("station_id"), *[(F.col("id") + i).cast("double").alias(c) for i, c in enumerate(FEATURES_15M)])
    for name, value in changed.items():
        rows = rows.drop(name) if value is None else rows.withColumn(name, value)
    return rows


def test_every_absent_feature_is_named_before_any_type(spark):
    rows = station_rows(spark, humidity=None, wind_deg=None, temp=F.lit("warm"))
    with pytest.raises(UnfitFeatures) as error:
        select_features(rows, FEATURES_15M)
    assert "humidity" in str(error.value) and "wind_deg" in str(error.value) and "temp" not in str(error.value)


def test_every_feature_of_another_type_is_named(spark):
    rows = station_rows(spark, temp=F.lit("warm"), month=F.current_timestamp(), is_weekend=F.lit(True))
    with pytest.raises(UnfitFeatures, match="string: temp; timestamp: month"):
        select_features(rows, FEATURES_15M)


def test_report_groups_features_by_state(spark):
    report = feature_report(station_rows(spark, pm25=None).schema, ["pm25", "temp", "station_id"])
    assert report == {"absent": ["pm25"], "ready": ["temp"], "string": ["station_id"]}


def test_reorders_and_ignores_other_columns(spark):
    df = spark.createDataFrame([(3, None, 1)], "b long, c string, a long")
    out = select_features(df, ["a", "b"])
    assert out.columns == ["a", "b"]
    assert [tuple(r) for r in out.collect()] == [(1, 3)]


def test_names_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "A long, b long")
    with pytest.raises(UnfitFeatures):
        select_features(df, ["a", "b"])


def test_missing_is_checked_before_type(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(UnfitFeatures):
        select_features(df, ["a", "b"])


def test_boolean_and_decimal_count_as_numeric(spark):
    df = spark.createDataFrame([(1.0, True)], "a double, b boolean").withColumn("c", F.lit(1).cast("decimal(5,2)"))
    assert select_features(df, ["a", "b", "c"]).count() == 1


def test_drop_incomplete_rows_drops_null_and_nan_keeps_infinity(spark):
    rows = [(1.0, True), (float("nan"), True), (None, False), (float("inf"), False)]
    df = spark.createDataFrame(rows, "a double, b boolean")
    kept = sorted(r.a for r in drop_incomplete_rows(df, ["a", "b"]).collect())
    assert kept == [1.0, float("inf")]


def test_align_labels_keeps_label_as_stored(spark):
    df = spark.createDataFrame(
        [("s", 1, 1.0, None), ("s", 2, float("nan"), 5.0), ("s", 3, 2.0, float("nan"))],
        "station_id string, ts long, a double, y double",
    )
    out = align_labels(df, ["a"], "y")
    got = sorted((r.ts, r.y) for r in out.collect())
    assert got[0] == (1, None)
    assert got[1][0] == 3 and math.isnan(got[1][1])


def test_assemble_features_nulls_become_nan(spark):
    df = spark.createDataFrame(
        [("s", 1, None, 2), ("s", 1, None, 2), ("s", 2, float("inf"), 3)],
        "station_id string, ts long, a double, b int",
    )
    out = {r.ts: r.features for r in assemble_features(df, ["a", "b"]).collect()}
    assert len(out) == 2
    assert math.isnan(out[1][0]) and out[1][1] == 2.0
    assert out[2] == [float("inf"), 3.0]
