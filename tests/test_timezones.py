"""Buckets and calendar fields are taken in UTC whatever the session time zone."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pmcast.functions.timecols import bucket_start, calendar_columns, utc_date, utc_week_start
from pmcast.plans import series


@pytest.fixture()
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def use(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield use
    spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_in_utc(spark, in_zone):
    # Sunday 2024-03-31 23:50 UTC is already Monday, April, in Hanoi and Kolkata.
    instant = datetime(2024, 3, 31, 23, 50, tzinfo=timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    for zone in ["UTC", "Asia/Ho_Chi_Minh", "Asia/Kolkata", "America/New_York"]:
        in_zone(zone)
        r = df.select(
            *calendar_columns("ts"),
            F.date_format(utc_date("ts"), "yyyy-MM-dd").alias("d"),
            F.date_format(utc_week_start("ts"), "yyyy-MM-dd").alias("w"),
            F.unix_micros(bucket_start("ts", 900)).alias("b"),
        ).first()
        assert (r.hour, r.dow, r.is_weekend, r.month) == (23, 6, 1, 3), zone
        assert (r.d, r.w) == ("2024-03-31", "2024-03-25"), zone
        assert r.b == int(datetime(2024, 3, 31, 23, 45, tzinfo=timezone.utc).timestamp() * 1_000_000), zone


def test_feature_table_same_in_any_zone(spark, small_dir, in_zone):
    in_zone("UTC")
    cols = ["station_id", "ts", "pm25_lag_15m", "pm25_roll_mean_60m", "hour", "dow", "month", "target_pm25_next_30m"]
    utc_rows = sorted(tuple(r) for r in series.feature_table(spark, small_dir).select(
        "station_id", F.unix_micros("ts").alias("ts"), *cols[2:]).collect())
    in_zone("Asia/Kolkata")
    other = sorted(tuple(r) for r in series.feature_table(spark, small_dir).select(
        "station_id", F.unix_micros("ts").alias("ts"), *cols[2:]).collect())
    assert utc_rows == other
