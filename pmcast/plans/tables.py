"""Jobs on the ready-made training and validation feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.config import FEATURES_15M, LABEL_15M
from pmcast.functions.timecols import utc_week_start
from pmcast.operators import features as feat
from pmcast.operators.drift import population_stability
from pmcast.operators.reports import profile_columns
from pmcast.operators.split import time_split as split_rows
from pmcast.plans.series import feature_table
from pmcast.sources.tables import read_feed


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "train_rows")


def val_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "val_rows")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 model features of the validation table, in model order, checked first."""
    return feat.select_features(val_rows(spark, data_dir), FEATURES_15M)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose 14 features are all present (infinity counts as present)."""
    return feat.drop_incomplete_rows(train_rows(spark, data_dir), FEATURES_15M)


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, features and the stored label of the rows kept before fitting."""
    return feat.align_labels(train_rows(spark, data_dir), FEATURES_15M, LABEL_15M)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of the 14 features (null as NaN) per validation key."""
    return feat.assemble_features(val_rows(spark, data_dir), FEATURES_15M)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables split chronologically, the earliest 80% training."""
    rows = train_rows(spark, data_dir).unionByName(val_rows(spark, data_dir)).select("station_id", "ts")
    return split_rows(rows, 0.8).select("station_id", "ts", "split")


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, non-finite and range profile of each feature and the label."""
    return profile_columns(train_rows(spark, data_dir), FEATURES_15M + [LABEL_15M])


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each feature of the validation table against the training table."""
    psi = population_stability(train_rows(spark, data_dir), val_rows(spark, data_dir), FEATURES_15M)
    return psi.select("feature", "n_baseline", "n_current", "psi")


def monitor_live_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly PSI of live features built from the raw feeds against the training table."""
    live = feature_table(spark, data_dir).withColumn("week_start", utc_week_start("ts"))
    psi = population_stability(train_rows(spark, data_dir), live, FEATURES_15M, group=["week_start"])
    return psi.select("feature", "week_start", "n_current", "psi")


_FINITE = " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in FEATURES_15M)
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in FEATURES_15M)

SELECT_FEATURES_SQL = "SELECT " + ", ".join(FEATURES_15M) + " FROM val_rows"
DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM train_rows WHERE " + _PRESENT
ALIGN_LABELS_SQL = (
    "SELECT station_id, ts, " + ", ".join(FEATURES_15M) + f", {LABEL_15M} FROM train_rows WHERE " + _PRESENT
)
TIME_SPLIT_SQL = r"""
WITH r AS (SELECT station_id, ts FROM train_rows UNION ALL SELECT station_id, ts FROM val_rows),
n AS (SELECT CAST(floor(count(*) * 0.8) AS BIGINT) AS n_train FROM r)
SELECT station_id, ts, CASE WHEN rn <= n_train THEN 'train' ELSE 'validation' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY ts, station_id) AS rn FROM r), n"""

PROFILE_FEATURE_TABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS n_inf,
  min(CAST({c} AS DOUBLE)) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS min_value,
  max(CAST({c} AS DOUBLE)) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS max_value,
  avg(CAST({c} AS DOUBLE)) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS mean_value
FROM train_rows"""
    for c in FEATURES_15M + [LABEL_15M]
)


def _psi_sql() -> str:
    parts = []
    for c in FEATURES_15M:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"""SELECT '{c}' AS feature, 'b' AS side, {x} AS x FROM train_rows WHERE isfinite({x})
UNION ALL SELECT '{c}', 'c', {x} FROM val_rows WHERE isfinite({x})"""
        )
    vals = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({vals}),
bounds AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM v WHERE side = 'b' GROUP BY feature),
binned AS (
  SELECT v.feature, v.side,
    CASE WHEN b.hi = b.lo THEN 1 ELSE 1 + (
      SELECT count(*) FROM range(1, 10) k(j) WHERE v.x >= b.lo + j * ((b.hi - b.lo) / 10)) END AS bin
  FROM v JOIN bounds b USING (feature)
),
tot AS (SELECT feature, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc
        FROM v GROUP BY feature),
cells AS (
  SELECT t.feature, g.bin, t.nb, t.nc,
    greatest((SELECT count(*) FROM binned x WHERE x.feature = t.feature AND x.side = 'b' AND x.bin = g.bin) / t.nb, 1e-6) AS bs,
    greatest((SELECT count(*) FROM binned x WHERE x.feature = t.feature AND x.side = 'c' AND x.bin = g.bin) / t.nc, 1e-6) AS cs
  FROM tot t, (SELECT range AS bin FROM range(1, 11)) g
  WHERE t.nb > 0 AND t.nc > 0
),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in FEATURES_15M)}]) AS feature)
SELECT n.feature, COALESCE(t.nb, 0) AS n_baseline, COALESCE(t.nc, 0) AS n_current,
       (SELECT sum((cs - bs) * ln(cs / bs)) FROM cells c WHERE c.feature = n.feature) AS psi
FROM names n LEFT JOIN tot t USING (feature)"""


MONITOR_FEATURE_DRIFT_SQL = _psi_sql()
