"""Station health from day summaries that merge in any order.

A summary marks which of a day's 96 quarter hours hold a usable reading, as bits of two longs, and keeps
the first and last reading.  Summaries of one station and day merge by OR, minimum and maximum, so late,
repeated and re-ordered readings all lead to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmcast.config import STEP_15M
from pmcast.functions.timecols import utc_date
from pmcast.operators.ingest import valid_pm25

HALF = 48  # quarter hours in each of the two longs
SILENT_AFTER_S = 3600
DAY_SCHEMA = "station_id string, date date, morning long, evening long, first_ts timestamp, last_ts timestamp"


def merge_days(days: DataFrame) -> DataFrame:
    """One summary per station and day."""
    return days.groupBy("station_id", "date").agg(
        F.bit_or("morning").alias("morning"),
        F.bit_or("evening").alias("evening"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def summarize_days(raw: DataFrame) -> DataFrame:
    """Day summaries of the usable readings among raw feed rows."""
    place = F.pmod(F.floor(F.unix_micros("ts") / F.lit(STEP_15M * 1_000_000)), F.lit(2 * HALF)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(HALF)))
    rows = valid_pm25(raw).select(
        "station_id",
        utc_date("ts").alias("date"),
        F.when(place < HALF, bit).otherwise(0).alias("morning"),
        F.when(place >= HALF, bit).otherwise(0).alias("evening"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )
    return merge_days(rows)


def last_seen(days: DataFrame, stations: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """Per listed station: its last usable reading, and whether it lags the newest of all by ``silent_after_s``."""
    clock = days.agg(F.max("last_ts").alias("clock"))  # one row
    last = days.groupBy("station_id").agg(F.max("last_ts").alias("last_ts"))
    age = F.unix_micros("clock") - F.unix_micros("last_ts")
    silent = F.col("last_ts").isNull() | (age >= silent_after_s * 1_000_000)
    listed = stations.select("station_id").join(last, "station_id", "left").join(F.broadcast(clock))
    return listed.select("station_id", "last_ts", silent.alias("silent"))


def station_health(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Span, coverage and gaps of every listed station's series, from day summaries.

    A station without usable readings has nulls, zero counts, and is silent.
    """
    merged = merge_days(days)
    # The window holds one row per day of a station.
    w = Window.partitionBy("station_id").orderBy("date")
    follows = F.date_add(F.lag("date").over(w), 1) == F.col("date")
    before = F.coalesce(F.when(follows, F.shiftright(F.lag("evening").over(w), HALF - 1)), F.lit(0))
    joined = merged.select("*", before.alias("before"))
    # A run of present buckets starts at each bit whose predecessor is missing.
    noon = F.shiftright("morning", HALF - 1)
    starts = [
        F.bit_count(F.col(c).bitwiseAND(F.bitwise_not(F.shiftleft(c, 1).bitwiseOR(carry)))) for c, carry in (("morning", F.col("before")), ("evening", noon))
    ]
    step = F.lit(STEP_15M * 1_000_000)
    bucket = {c: F.floor(F.unix_micros(c) / step) for c in ("first_ts", "last_ts")}
    spans = joined.groupBy("station_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.sum(F.bit_count("morning") + F.bit_count("evening")).alias("n_buckets"),
        (F.sum(starts[0] + starts[1]) - 1).alias("n_gaps"),
        (F.max(bucket["last_ts"]) - F.min(bucket["first_ts"]) + 1).alias("n_span"),
    )
    return last_seen(merged, stations).join(spans, "station_id", "left").select(
        "station_id",
        "first_ts",
        "last_ts",
        F.coalesce("n_buckets", F.lit(0)).cast("long").alias("n_buckets"),
        F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps"),
        (F.col("n_buckets") / F.col("n_span")).alias("coverage"),
        "silent",
    )
