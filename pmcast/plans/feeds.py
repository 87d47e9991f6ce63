"""Ingest jobs and reports on the raw measurement and weather feeds."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmcast.functions.ordering import version_rank
from pmcast.functions.timecols import utc_date
from pmcast.operators.ingest import READING_KEY, classify_pm25, valid_pm25
from pmcast.operators.reports import ingest_delays, reading_outcomes
from pmcast.operators.split import number_rows
from pmcast.plans.series import CURATED_PM25_SQL, CURATED_WEATHER_SQL
from pmcast.plans.store import ReadingStore, WeatherStore
from pmcast.session import work_path
from pmcast.sources.tables import read_feed


def store_root(spark: SparkSession, kind: str, data_dir: str) -> str:
    """Folder of the curated store fed from ``data_dir``, below the shared work folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "stores", kind, tag)


def ingest_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the measurement feed, quarantine bad PM2.5 rows and upsert the rest.

    The feed is read with its declared schema.  Re-running on the same input
    leaves the curated table unchanged.
    """
    store = ReadingStore(spark, store_root(spark, "air_readings", data_dir))
    store.upsert(read_feed(spark, data_dir, "air_readings"))
    return store.table()


def ingest_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather feed into one observation per station and time."""
    store = WeatherStore(spark, store_root(spark, "weather_obs", data_dir))
    store.upsert(read_feed(spark, data_dir, "weather_obs"))
    return store.table()


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measurement rows per station and quality outcome."""
    return reading_outcomes(read_feed(spark, data_dir, "air_readings"))


def ingest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late measurements land, per UTC day of measurement."""
    return ingest_delays(read_feed(spark, data_dir, "air_readings"))


def landing_order(raw: DataFrame) -> DataFrame:
    """Landing files by their earliest ``fetched_at``, ties by name, with their rows and ``row_index`` from 0."""
    files = raw.groupBy("batch_file").agg(F.min("fetched_at").alias("first_fetch"), F.count(F.lit(1)).alias("n_rows"))
    return number_rows(files, ["first_fetch", "batch_file"])


def batch_log(raw: DataFrame, prior: DataFrame | None = None, order_offset: int = 0) -> DataFrame:
    """What each landing file changes when files are applied one at a time in landing order.

    ``prior`` is the curated table the files are applied to (``station_id,
    sensor_id, ts, reading_id, fetched_at``), or None for an empty table;
    the files are numbered after ``order_offset``.

    Files are ordered by their earliest ``fetched_at``, ties by name.  The
    curated winner of a key after file ``b`` is the largest
    ``(fetched_at, reading_id)`` among its valid rows in files up to ``b``, so
    a file inserts a key when no earlier file held it, and updates it when
    it raises that running maximum.  Computing this with a window over each
    key's few versions gives the same log as applying the files in sequence,
    without one job per file.
    """
    ordered = landing_order(raw).select(
        "batch_file", "n_rows", (F.col("row_index") + 1 + order_offset).alias("batch_order")
    )
    classified = classify_pm25(raw)
    invalid = (
        classified.where(F.col("issue").isNotNull())
        .groupBy("batch_file")
        .agg(F.count(F.lit(1)).alias("n_pm25_invalid"))
    )
    valid = classified.where(F.col("issue").isNull()).join(
        ordered.select("batch_file", "batch_order"), "batch_file"
    )
    per_file_key = valid.groupBy(*READING_KEY, "batch_order", "batch_file").agg(
        F.max(version_rank("fetched_at", "reading_id")).alias("best")
    )
    if prior is not None:
        # The stored winner of each touched key comes before every new file.
        touched = prior.join(valid.select(*READING_KEY).distinct(), READING_KEY, "left_semi")
        per_file_key = per_file_key.unionByName(
            touched.select(
                *READING_KEY,
                F.lit(order_offset).cast("long").alias("batch_order"),
                F.lit(None).cast("string").alias("batch_file"),
                version_rank("fetched_at", "reading_id").alias("best"),
            )
        )
    w = Window.partitionBy(*READING_KEY).orderBy("batch_order").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("best").over(w)
    changes = per_file_key.select(
        "batch_file",
        before.isNull().alias("inserted"),
        (before.isNotNull() & (F.col("best") > before)).alias("updated"),
    )
    effects = changes.where(F.col("batch_file").isNotNull()).groupBy("batch_file").agg(
        F.count(F.when(F.col("inserted"), 1)).alias("n_inserted"),
        F.count(F.when(F.col("updated"), 1)).alias("n_updated"),
    )
    return (
        ordered.join(invalid, "batch_file", "left")
        .join(effects, "batch_file", "left")
        .select(
            "batch_file",
            F.col("batch_order").cast("long").alias("batch_order"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.coalesce("n_pm25_invalid", F.lit(0)).cast("long").alias("n_pm25_invalid"),
            F.coalesce("n_inserted", F.lit(0)).cast("long").alias("n_inserted"),
            F.coalesce("n_updated", F.lit(0)).cast("long").alias("n_updated"),
        )
    )


def apply_landings(store: ReadingStore, raw: DataFrame, portions: int = 1) -> None:
    """Apply the landing files that the store hasn't seen, in landing order, and log each.

    A long backlog can be taken in ``portions``; a stop then loses the work of one at most.
    Files already in the log are skipped, so running again changes nothing.
    """
    raw = raw.join(store.applied_batches().select("batch_file"), "batch_file", "left_anti")
    order = landing_order(raw).checkpoint()
    pending = order.count()
    for i in range(min(portions, pending)):
        own = order.where((F.col("row_index") >= pending * i // portions) & (F.col("row_index") < pending * (i + 1) // portions))
        rows = raw.join(own.select("batch_file"), "batch_file", "left_semi") if portions > 1 else raw
        # Every step below goes over these rows, so they are read and picked out once.
        rows = rows.persist()
        try:
            offset = store.applied_batches().agg(F.max("batch_order")).first()[0] or 0
            prior = None
            if offset:
                prior = store.table_of_days([r[0] for r in valid_pm25(rows).select(utc_date("ts")).distinct().collect()])
            store.upsert(rows, batch_log(rows, prior, offset).checkpoint())
        finally:
            rows.unpersist()


def merge_reading_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landing files to the curated table in landing order and log each file.

    Files already in the applied log are skipped, so a re-run changes
    nothing.  The curated table ends equal to a one-shot ingest.
    """
    store = ReadingStore(spark, store_root(spark, "air_readings_batches", data_dir))
    apply_landings(store, read_feed(spark, data_dir, "air_readings"))
    return store.applied_batches()


LANDING_PORTIONS = 4


def compact_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landing files bit by bit, then gather the small files that this left.

    One row per UTC day of the curated table: its keys, and the data files that hold it before and after.
    """
    store = ReadingStore(spark, store_root(spark, "air_readings_compacted", data_dir))
    apply_landings(store, read_feed(spark, data_dir, "air_readings"), LANDING_PORTIONS)
    return store.compact()


REASON_SQL = r"""CASE
      WHEN lower(regexp_replace(parameter, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM 'pm25' THEN 'other_parameter'
      WHEN value IS NULL THEN 'null_value'
      WHEN isnan(value) THEN 'nan_value'
      WHEN value < 0 THEN 'negative'
      WHEN value > 999 THEN 'out_of_range'
      WHEN unit IS NULL OR unit NOT IN ('µg/m³', 'ug/m3') THEN 'bad_unit'
      WHEN ts < TIMESTAMPTZ '2024-01-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'out_of_period'
    END"""

READING_QUALITY_REPORT_SQL = "WITH " + CURATED_PM25_SQL + r""",
d AS (SELECT DISTINCT ON (reading_id) * FROM air_readings),
o AS (SELECT station_id, """ + REASON_SQL + r""" AS outcome, reading_id FROM d),
k AS (SELECT station_id, count(*) AS accepted, sum(n_versions) - count(*) AS superseded FROM curated GROUP BY 1)
SELECT station_id, outcome, count(*) AS n FROM o WHERE outcome IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT station_id, 'accepted', accepted FROM k WHERE accepted > 0
UNION ALL SELECT station_id, 'superseded', superseded FROM k WHERE superseded > 0"""

INGEST_DELAY_REPORT_SQL = r"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       avg((epoch_us(fetched_at) - epoch_us(ts)) / 1e6) AS mean_delay_s,
       max((epoch_us(fetched_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 > 3600) AS n_late_1h,
       count(*) FILTER (WHERE (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 > 86400) AS n_late_1d
FROM (SELECT DISTINCT ON (reading_id) * FROM air_readings)
WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1"""

INGEST_AIR_READINGS_SQL = "WITH " + CURATED_PM25_SQL + r"""
SELECT station_id, sensor_id, ts, pm25, reading_id, fetched_at, CAST(n_versions AS INTEGER) AS n_versions
FROM curated"""

INGEST_WEATHER_OBS_SQL = "WITH " + CURATED_WEATHER_SQL + "\nSELECT * FROM weather"
