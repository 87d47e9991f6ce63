"""Episodes and warnings on hand-made series, where each rule's border matters."""

from datetime import datetime, timedelta, timezone

from pmcast.operators.episodes import episode_warnings, pollution_episodes

T0 = datetime(2024, 1, 5, tzinfo=timezone.utc)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_pauses_borders_and_first_warning(spark):
    high = [0, 15, 75, 150, 1500]  # 60 minutes join, 75 part
    rows = [("A", at(m), 60.0 + m / 1000) for m in high] + [("A", at(30), 55.4), ("A", at(45), 55.4000001), ("B", at(0), 55.4)]
    series = spark.createDataFrame(rows, "station_id string, ts timestamp, pm25 double")
    forecasts = [
        ("A", 80.0, 76, -90),  # after the end
        ("A", 80.0, 75, -20),
        ("A", 80.0, 0, -30),
        ("A", 55.4, 15, -99),  # not above the threshold
        ("A", float("inf"), 15, -99),
        ("A", None, 15, -99),
        ("B", 80.0, 0, -99),
        ("A", 90.0, 150, 160),  # late
    ]
    served = spark.createDataFrame([(s, y, at(t), at(k)) for s, y, t, k in forecasts], "station_id string, y_pred double, target_ts timestamp, scored_at timestamp")
    found = episode_warnings(pollution_episodes(series), served).orderBy("start_ts").collect()
    assert [(r.station_id, r.n_high, r.peak_pm25, r.lead_min) for r in found] == [
        ("A", 3, 60.075, 30.0),
        ("A", 1, 60.15, -10.0),
        ("A", 1, 61.5, None),
    ]
    assert (found[0].end_ts - found[0].start_ts) == timedelta(minutes=75)
