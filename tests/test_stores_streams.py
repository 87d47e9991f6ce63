"""Curated stores, batch logs, incremental refresh and streams against their batch versions."""

import math
import os
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pmcast.operators.ingest import curated_pm25
from pmcast.plans import feeds, series
from pmcast.plans.refresh import FeatureTableStore
from pmcast.streaming import requests as s_requests
from pmcast.sources.tables import read_feed


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def split_table(src_dir, name, out_dir, parts):
    """Copy a table into ``parts`` files in row order, with increasing modification times."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    base = time.time() - 1000
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (base + i, base + i))


@pytest.fixture()
def split_dir(small_dir, tmp_path):
    out = str(tmp_path / "landing")
    os.makedirs(out)
    for name in ["air_readings", "weather_obs", "score_requests", "forecasts"]:
        split_table(small_dir, name, out, 4)
    return out


def test_batch_log_and_rerun(spark, small_dir):
    log = feeds.merge_reading_batches(spark, small_dir)
    raw = read_feed(spark, small_dir, "air_readings")
    assert log.count() == raw.select("batch_file").distinct().count()
    assert sorted(r.batch_order for r in log.collect()) == list(range(1, log.count() + 1))
    assert log.agg(F.sum("n_rows")).first()[0] == raw.count()
    keys = curated_pm25(raw).count()
    assert log.agg(F.sum("n_inserted")).first()[0] == keys
    again = feeds.merge_reading_batches(spark, small_dir)
    assert again.count() == log.count()


def test_refresh_equals_full_rebuild(spark, small_dir, tmp_path):
    cut = F.lit(datetime(2024, 1, 5, tzinfo=timezone.utc))
    air = read_feed(spark, small_dir, "air_readings")
    wx = read_feed(spark, small_dir, "weather_obs")
    store = FeatureTableStore(spark, str(tmp_path / "ft"))
    store.rebuild(air.where(F.col("fetched_at") < cut), wx.where(F.col("fetched_at") < cut))
    changed = store.refresh(air.where(F.col("fetched_at") >= cut), wx.where(F.col("fetched_at") >= cut))
    assert changed > 0
    expected = series.feature_table(spark, small_dir)
    from pmcast.plans.refresh import changed_rows

    assert store.table().count() == expected.count()
    assert changed_rows(store.table(), expected).count() == 0


def test_stream_request_dedupe_equals_distinct(spark, small_dir, split_dir, tmp_path):
    folder = str(tmp_path / "dedupe")
    s_requests.dedupe_stream_to(spark, split_dir, folder, max_files_per_trigger=1)
    got = s_requests.dedupe_stream_to(spark, split_dir, folder, max_files_per_trigger=1)
    expected = read_feed(spark, small_dir, "score_requests").distinct()
    assert rows_of(got) == rows_of(expected)


def _land(src_dir, name, out_dir, parts, which):
    """Copy the given parts of a table split into ``parts`` files, in landing order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    base = time.time() - 1000
    for i in which:
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (base + i, base + i))


def test_quality_report_accepted_equals_curated_rows(spark, small_dir):
    report = {
        r.station_id: r.n for r in feeds.reading_quality_report(spark, small_dir).where("outcome = 'accepted'").collect()
    }
    curated = {
        r.station_id: r["count"] for r in curated_pm25(read_feed(spark, small_dir, "air_readings")).groupBy("station_id").count().collect()
    }
    assert report == curated


def _stream_exemptions(spark, small_dir, parts, lateness_s):
    """Buckets a file stream may legitimately get wrong, and the largest valid ts.

    Files are read one per micro-batch; a row is late when its ts lies more
    than ``lateness_s`` before the largest valid ts of earlier files.  Buckets
    holding a late row or a superseded version are exempt.
    """
    from datetime import timedelta

    from pmcast.operators.ingest import valid_pm25

    table = pq.read_table(os.path.join(small_dir, "air_readings.parquet"))
    step = (table.num_rows + parts - 1) // parts
    raw = read_feed(spark, small_dir, "air_readings")
    valid = {
        r.reading_id: r
        for r in valid_pm25(raw).select("reading_id", "station_id", "sensor_id", "ts").collect()
    }
    order = table.column("reading_id").to_pylist()
    seen_max, bad = None, set()
    file_max = None
    for i, rid in enumerate(order):
        if i % step == 0:
            seen_max = file_max if seen_max is None else max(seen_max, file_max or seen_max)
        row = valid.get(rid)
        if row is None:
            continue
        if seen_max is not None and row.ts < seen_max - timedelta(seconds=lateness_s):
            bad.add((row.station_id, row.ts.replace(minute=row.ts.minute // 15 * 15, second=0, microsecond=0)))
        file_max = row.ts if file_max is None else max(file_max, row.ts)
    for r in curated_pm25(raw).where("n_versions > 1").collect():
        bad.add((r.station_id, r.ts.replace(minute=r.ts.minute // 15 * 15, second=0, microsecond=0)))
    max_ts = max(r.ts for r in valid.values())
    return bad, max_ts
