"""Error measures and the population stability index."""

import math


from pmcast.functions.metrics import error_metrics
from pmcast.operators.drift import population_stability


def _metrics(spark, rows):
    df = spark.createDataFrame(rows, "y double, p double")
    return df.agg(*error_metrics("y", "p")).first()


def test_rmse_and_mape(spark):
    r = _metrics(spark, [(10.0, 12.0), (20.0, 18.0), (40.0, 44.0), (50.0, 50.0)])
    assert math.isclose(r.rmse, 2.449489742783178) and math.isclose(r.mape, 0.1)


def test_zero_actual_gives_huge_finite_mape(spark):
    r = _metrics(spark, [(0.0, 1.0), (10.0, 10.0)])
    assert math.isclose(r.rmse, 0.7071067811865476)
    assert r.mape == 2251799813685248.0


def test_perfect_forecast(spark):
    r = _metrics(spark, [(0.0, 0.0)])
    assert r.rmse == 0.0 and r.mape == 0.0


def test_psi_of_shifted_shares(spark):
    # Baseline values split evenly over bins 1 and 10; current three quarters in bin 10.
    base = spark.createDataFrame([(0.0,), (1.0,)] * 2, "x double")
    cur = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (1.0,)], "x double")
    r = population_stability(base, cur, ["x"]).first()
    assert r.n_baseline == 4 and r.n_current == 4
    assert math.isclose(r.psi, 0.274653, rel_tol=1e-5)


def test_psi_identical_is_zero_and_missing_values_left_out(spark):
    base = spark.createDataFrame([(float(i),) for i in range(20)] + [(None,), (float("nan"),), (float("inf"),)], "x double")
    r = population_stability(base, base, ["x"]).first()
    assert r.n_baseline == 20 and abs(r.psi) < 1e-12


def test_psi_null_without_current_values(spark):
    base = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    cur = spark.createDataFrame([(None,)], "x double")
    r = population_stability(base, cur, ["x"]).first()
    assert r.n_current == 0 and r.psi is None
