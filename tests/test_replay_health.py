"""Features as known at an earlier time, and station health from a stream, against plain rebuilds."""

import math
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M
from pmcast.operators.features import build_feature_table
from pmcast.operators.health import station_health, summarize_days
from pmcast.operators.ingest import curated_pm25, curated_weather, valid_pm25
from pmcast.operators.replay import features_as_known
from pmcast.plans import monitoring, series
from pmcast.sources.tables import read_feed
from pmcast.streaming.health import health_stream_to


def same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_replayed_features_equal_tables_built_at_that_time(spark, small_dir):
    air, wx = (read_feed(spark, small_dir, n).cache() for n in ("air_readings", "weather_obs"))
    got = {r.forecast_id: r for r in monitoring.replay_forecast_features(spark, small_dir).collect()}
    forecasts = read_feed(spark, small_dir, "forecasts").distinct()
    assert len(got) == forecasts.count()
    # Ages between measuring and scoring differ most among the late ones.
    late = forecasts.orderBy(F.desc(F.col("scored_at").cast("double") - F.col("issued_at").cast("double")), "forecast_id").limit(3)
    early = forecasts.orderBy(F.xxhash64("forecast_id")).limit(4)
    present = 0
    for f in late.union(early).collect():
        known = [df.where((F.col("fetched_at") <= F.lit(f.scored_at)) & (F.col("station_id") == f.station_id)) for df in (air, wx)]
        table = build_feature_table(curated_pm25(known[0]), curated_weather(known[1]))
        row = table.where(F.col("ts") == F.lit(f.issued_at)).first()
        present += row is not None
        for c in FEATURES_15M[:10]:
            assert same(got[f.forecast_id][c], row and row[c]), (f, c)
        assert (got[f.forecast_id].hour, got[f.forecast_id].month) == (f.issued_at.hour, f.issued_at.month)
    assert present >= 3
    air.unpersist(), wx.unpersist()


def test_later_landings_change_nothing(spark, small_dir):
    air, wx = (read_feed(spark, small_dir, n) for n in ("air_readings", "weather_obs"))
    forecasts = read_feed(spark, small_dir, "forecasts").dropDuplicates(["forecast_id"]).where("hour(issued_at) = 3")
    asked = forecasts.selectExpr("forecast_id AS request", "station_id", "issued_at AS ts", "timestamp '2024-02-01 00:00:00' AS known_at")
    landed = [df.where("fetched_at <= timestamp '2024-02-01 00:00:00'") for df in (air, wx)]
    changed = air.where("fetched_at > timestamp '2024-02-01 00:00:00'").withColumn("value", F.lit(500.0)).withColumn("ts", F.expr("ts - interval 40 days"))
    rows = [sorted(map(str, features_as_known(asked, a, w).collect())) for a, w in (landed, (air.union(changed), wx))]
    assert rows[0] == rows[1]


def health_of(rows):
    return {r.station_id: r for r in rows}


def check_health(got, spark, data_dir):
    usable = valid_pm25(read_feed(spark, data_dir, "air_readings"))
    clock = usable.agg(F.max("ts")).first()[0]
    span = {r.station_id: r for r in usable.groupBy("station_id").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()}
    buckets = health_of(series.resample_readings(spark, data_dir).groupBy("station_id").agg(F.count("*").alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b")).collect())
    gaps = {r.station_id: r["count"] for r in series.series_gap_report(spark, data_dir).groupBy("station_id").count().collect()}
    assert set(got) == {r.station_id for r in read_feed(spark, data_dir, "stations").collect()}
    for station, r in got.items():
        if station not in span:
            assert tuple(r)[1:] == (None, None, 0, 0, None, True)
            continue
        s, b = span[station], buckets[station]
        coverage = b.n / ((b.b - b.a).total_seconds() / 900 + 1)
        assert (r.first_ts, r.last_ts, r.n_buckets, r.n_gaps) == (s.a, s.b, b.n, gaps.get(station, 0)), station
        assert math.isclose(r.coverage, coverage) and r.silent == ((clock - s.b).total_seconds() >= 3600)


def test_health_stream_in_any_file_order_with_restart(spark, small_dir, tmp_path):
    stations = read_feed(spark, small_dir, "stations")
    table = pq.read_table(os.path.join(small_dir, "air_readings.parquet"))
    step = table.num_rows // 4 + 1
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(table.slice(0, 5), landing / "air_readings_of_others.parquet")
    for turn, parts in enumerate(([2, 0], [3, 1])):
        for k, part in enumerate(parts):
            path = landing / f"air_readings-{turn}{k}.parquet"
            pq.write_table(table.slice(part * step, step), path)
            os.utime(path, (time.time() - 1000 + turn * 10 + k,) * 2)
        state = health_stream_to(spark, str(landing), str(tmp_path / "state"), stations, 1)
    got = health_of(state.health(stations).collect())
    check_health(got, spark, small_dir)
    alerts = state.alerts().collect()
    silent = {s for s, r in got.items() if r.silent}
    assert silent <= {a.station_id for a in alerts} and all(a.silent for a in alerts)


def test_bits_of_a_day(spark):
    rows = [("S", f"2024-01-0{d} {h}:00", "pm25", 1.0, "ug/m3") for d, h in ((1, "23:45"), (2, "00:00"), (2, "11:45"), (2, "12:00"), (4, "00:00"))]
    raw = spark.createDataFrame([(s, t[:16], p, v, u) for s, t, p, v, u in rows], "station_id string, t string, parameter string, value double, unit string")
    raw = raw.withColumn("ts", F.to_timestamp("t"))
    days = summarize_days(raw)
    stations = spark.createDataFrame([("S",), ("T",)], "station_id string")
    found = health_of(station_health(days.union(days), stations).collect())
    assert (found["S"].n_buckets, found["S"].n_gaps, found["S"].silent) == (5, 2, False)
    assert (found["T"].n_buckets, found["T"].silent) == (0, True)
