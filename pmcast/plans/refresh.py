"""Incremental refresh of the 15-minute feature table after late landings.

When new measurement or weather rows land, they are appended to the curated
stores; the buckets they can affect are derived from the rules of the features
(a reading moves its own bucket, the next hour of lags and trailing statistics,
and the label 30 minutes earlier; an observation moves the buckets of the
following three hours).  Only the dates holding such buckets are recomputed,
from the stores with one day of context, and compared with the stored rows.
Buckets that changed are appended as a new revision; no stored row is rewritten.
The result equals a full rebuild over all landed rows.
"""

from __future__ import annotations

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.config import CALENDAR_COLUMNS, SPEC_15M, STEP_15M, WEATHER_TOLERANCE_S
from pmcast.functions.timecols import MICROS_PER_SECOND, bucket_start, shift_seconds, utc_date
from pmcast.operators.features import build_feature_table
from pmcast.operators.ingest import in_live_period, valid_pm25
from pmcast.plans.changes import ChangeStore
from pmcast.plans.series import FEATURE_TABLE_COLUMNS
from pmcast.plans.store import ReadingStore, WeatherStore

READING_REACH = [-SPEC_15M.horizon_steps, 0, 1, 2, 3, 4]


def affected_buckets(new_readings: DataFrame, new_weather: DataFrame) -> DataFrame:
    """``station_id, ts`` of the feature rows that new landings can change."""
    b = bucket_start("ts", STEP_15M)
    from_readings = valid_pm25(new_readings).select(
        "station_id", F.explode(F.array(*[shift_seconds(b, k * STEP_15M) for k in READING_REACH])).alias("ts")
    )
    step = STEP_15M * MICROS_PER_SECOND
    us = F.unix_micros("observed_at")
    first = -F.floor(-us / F.lit(step))
    last = F.floor((us + F.lit(WEATHER_TOLERANCE_S * MICROS_PER_SECOND)) / F.lit(step))
    from_weather = new_weather.where(in_live_period("observed_at")).select(
        "station_id", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("_g")
    ).select("station_id", F.timestamp_micros(F.col("_g") * step).alias("ts"))
    return from_readings.unionByName(from_weather).distinct()


def _differs(a, b, rel: float = 1e-12):
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return ~both_null & (one_null | (~both_nan & ~F.coalesce(close | (a == b), F.lit(False))))


def changed_rows(fresh: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that are new or differ from ``old`` beyond rounding noise."""
    keys = ["station_id", "ts"]
    values = [c for c in fresh.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_had"))
    joined = fresh.join(o, keys, "left")
    diff = F.col("_had").isNull()
    for c in values:
        diff = diff | _differs(F.col(c).cast("double"), F.col(f"_old_{c}").cast("double"))
    return joined.where(diff).select(*fresh.columns)


class FeatureTableStore:
    """A feature table kept in step with curated stores; changed buckets are appended as new revisions."""

    def __init__(self, spark: SparkSession, root: str):
        self.readings = ReadingStore(spark, posixpath.join(root, "readings"))
        self.weather = WeatherStore(spark, posixpath.join(root, "weather"))
        types = {c: "int" if c in CALENDAR_COLUMNS else "double" for c in FEATURE_TABLE_COLUMNS}
        types |= {"station_id": "string", "ts": "timestamp", "revision": "long"}
        schemas = {
            "features": ", ".join(f"{c} {t}" for c, t in types.items()),
            "refreshes": "revision long, n_days_checked int, n_buckets_written long",
        }
        self.changes = ChangeStore(spark, posixpath.join(root, "features"), schemas)

    def _append(self, rows: DataFrame, n_days: int) -> int:
        """Write the rows as the next revision, together with its line in the log; return their number."""
        revision = self.changes.version() + 1
        rows = rows.select(*FEATURE_TABLE_COLUMNS, F.lit(revision).cast("long").alias("revision")).checkpoint()
        n = rows.count()
        log = rows.sparkSession.createDataFrame([(revision, n_days, n)], self.changes.schemas["refreshes"])
        self.changes.commit(
            {
                "features": rows.withColumn("day", utc_date("ts")).hint("rebalance", "day"),
                "refreshes": log.withColumn("day", F.lit("1970-01-01").cast("date")),
            }
        )
        return n

    def rebuild(self, readings: DataFrame, weather: DataFrame) -> None:
        """Merge the given landings into the stores and write the whole table."""
        self.readings.upsert(readings)
        self.weather.upsert(weather)
        self._append(build_feature_table(self.readings.table(), self.weather.table(), SPEC_15M), 0)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in FEATURE_TABLE_COLUMNS if c not in ("station_id", "ts")]
        latest = rows.groupBy("station_id", "ts").agg(*[F.max_by(c, "revision").alias(c) for c in values])
        return latest.select(*FEATURE_TABLE_COLUMNS)

    def table(self) -> DataFrame:
        """The newest revision of every bucket."""
        return self._latest(self.changes.read("features"))

    def refreshes(self) -> DataFrame:
        """What each revision checked and wrote."""
        return self.changes.read("refreshes").drop("day")

    def refresh(self, new_readings: DataFrame, new_weather: DataFrame) -> int:
        """Merge later landings and append the buckets that they changed; returns how many."""
        touched = affected_buckets(new_readings, new_weather)
        # One value per affected UTC date: bounded by the time span of the landings.
        days = sorted(r[0] for r in touched.select(utc_date("ts").alias("d")).distinct().collect())
        self.readings.upsert(new_readings)
        self.weather.upsert(new_weather)
        if not days:
            return 0
        context = sorted({d + timedelta(days=k) for d in days for k in (-1, 0, 1)})
        fresh = build_feature_table(self.readings.table_of_days(context), self.weather.table_of_days(context), SPEC_15M)
        # Rows of the outer days lack part of their own surroundings.
        fresh = fresh.select(*FEATURE_TABLE_COLUMNS).where(utc_date("ts").isin(days))
        return self._append(changed_rows(fresh, self._latest(self.changes.read("features", days))), len(days))
