"""Exact chronological split."""

from datetime import datetime, timedelta

import pytest

from pmcast.operators.split import time_split, train_count


def _rows(n):
    start = datetime(2024, 1, 1)
    return [("S%d" % (i % 3), start + timedelta(minutes=15 * ((i * 7) % n))) for i in range(n)]


@pytest.mark.parametrize("n,ratio,n_train", [(7, 0.8, 5), (1, 0.8, 0), (100, 0.29, 28), (10, 0.8, 8)])
def test_counts(spark, n, ratio, n_train):
    df = spark.createDataFrame(_rows(n), "station_id string, ts timestamp")
    out = time_split(df, ratio).collect()
    assert len(out) == n
    assert sum(r.split == "train" for r in out) == n_train
    train = [r.ts for r in out if r.split == "train"]
    val = [r.ts for r in out if r.split == "validation"]
    if train and val:
        assert max(train) <= min(val)


def test_double_arithmetic():
    assert train_count(100, 0.29) == 28


def test_ties_and_repeats_split_by_count(spark):
    ts = datetime(2024, 1, 1)
    rows = [("S1", ts)] * 4 + [("S0", ts)] * 3 + [("S2", ts + timedelta(hours=1))]
    out = time_split(spark.createDataFrame(rows, "station_id string, ts timestamp"), 0.5).collect()
    train = sorted((r.station_id, r.ts) for r in out if r.split == "train")
    assert train == [("S0", ts)] * 3 + [("S1", ts)]
