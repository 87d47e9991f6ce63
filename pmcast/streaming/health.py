"""Station health kept current from the measurement stream, with alerts for stations that fall silent.

Each micro-batch appends its day summaries (see :mod:`pmcast.operators.health`).  They merge by OR, so a
batch replayed after a failure changes nothing.  A station's row goes to the alert log in the batch after
which it is silent but wasn't before.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.operators.health import DAY_SCHEMA, last_seen, station_health, summarize_days
from pmcast.plans.changes import ChangeStore
from pmcast.sources.tables import read_feed, read_feed_stream
from pmcast.streaming.common import batch_dir, drain, read_batches, stream_folder

ALERT_SCHEMA = "station_id string, last_ts timestamp, silent boolean"
BATCHES_PER_COMPACTION = 50


class HealthStream:
    """Summaries and alerts of one stream, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.changes = ChangeStore(spark, posixpath.join(folder, "summaries"), {"days": f"{DAY_SCHEMA}, batch long"})

    def take(self, rows: DataFrame, batch: int, stations: DataFrame) -> None:
        """Add a micro-batch and report the stations that it left silent."""
        # Summaries are few, so they lie together under one day.
        new = summarize_days(rows).select("*", F.lit(batch).cast("long").alias("batch"), F.lit("1970-01-01").cast("date").alias("day"))
        self.changes.commit({"days": new.coalesce(1)})
        if self.changes.version() % BATCHES_PER_COMPACTION == 0:
            self.changes.compact("days", ["station_id", "date"])
        days = self.changes.read("days")
        was = last_seen(days.where(F.col("batch") < batch), stations).where("silent and last_ts is not null")
        now = last_seen(days.where(F.col("batch") <= batch), stations).where("silent")
        if batch:  # stations that never sent anything are reported once, with the first batch
            now = now.where("last_ts is not null")
        fallen = now.join(was.select("station_id"), "station_id", "left_anti")
        fallen.coalesce(1).write.mode("overwrite").parquet(batch_dir(posixpath.join(self.folder, "alerts"), batch))

    def health(self, stations: DataFrame) -> DataFrame:
        """The current row of every listed station."""
        return station_health(self.changes.read("days"), stations)

    def alerts(self) -> DataFrame:
        """Stations that fell silent, with their last usable reading and the batch that showed it."""
        return read_batches(self.spark, posixpath.join(self.folder, "alerts"), ALERT_SCHEMA + ", batch_id long")


def health_stream_to(
    spark: SparkSession, source_dir: str, folder: str, stations: DataFrame, max_files_per_trigger: int | None = None
) -> HealthStream:
    """Consume what has landed and return the stream's state; running again goes on from there."""
    stream = HealthStream(spark, folder)
    feed = read_feed_stream(spark, source_dir, "air_readings", max_files_per_trigger)
    drain(feed.writeStream.foreachBatch(lambda df, batch: stream.take(df, batch, stations)), posixpath.join(folder, "checkpoint"))
    return stream


def stream_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of every listed station after the measurement stream has been consumed."""
    stations = read_feed(spark, data_dir, "stations")
    return health_stream_to(spark, data_dir, stream_folder(spark, "station_health", data_dir), stations).health(stations)
