"""Series features against a brute-force computation on random gappy series."""

import math
import statistics
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pmcast.config import SPEC_1H, SPEC_15M
from pmcast.operators.series import series_features

T0 = datetime(2024, 1, 1)

series_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40), st.floats(0, 500, allow_nan=False)),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


def brute_force(rows, spec):
    values = {(s, k): v for s, k, v in rows}
    out = {}
    for (s, k), v in values.items():
        lags = {name: values.get((s, k - lag)) for lag, name in spec.lags}
        window = [values[(s, k - j)] for j in range(spec.window_steps) if (s, k - j) in values]
        std = statistics.stdev(window) if len(window) >= 2 else None
        out[(s, k)] = (v, lags, statistics.fmean(window), std, values.get((s, k + spec.horizon_steps)))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_strategy)
def test_matches_brute_force(spark, rows):
    for spec in (SPEC_15M, SPEC_1H):
        df = spark.createDataFrame(
            [(s, T0 + timedelta(seconds=spec.step_s * k), v) for s, k, v in rows],
            "station_id string, ts timestamp, pm25 double",
        )
        got = {(r.station_id, int((r.ts - T0).total_seconds()) // spec.step_s): r for r in series_features(df, spec).collect()}
        exp = brute_force(rows, spec)
        assert set(got) == set(exp)
        for key, (v, lags, mean, std, label) in exp.items():
            r = got[key]
            assert close(r.pm25, v)
            assert all(close(r[name], lags[name]) for name in lags)
            assert close(r[spec.mean_name], mean)
            if spec.std_name:
                assert close(r[spec.std_name], std)
            assert close(r[spec.label], label)


obs_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 600), st.floats(-10, 40, allow_nan=False) | st.none()),
    min_size=0,
    max_size=30,
    unique_by=lambda t: (t[0], t[1]),
)
