"""Sharding by sampled splitters: ranges of a key, cut so that shards hold near equal sizes.

The key is a hash of the text, so equal texts lie side by side.  A sample that
favours large records gives quantile boundaries for many small ranges; exact
range sizes then decide where each shard starts.  A range that turns out
overfull is subdivided by text, and a text that alone fills a range by record id.  Only
ids, sizes and hashes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmcast.session import remove_own, run_path

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 30
ROWS_PER_RANGE = 500_000


def record_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, size (UTF-8 bytes plus one), CRC-32 and key hash of each record; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )


def splitters(records: DataFrame, ranges: int, total: int, samples_per_range: int = SAMPLES_PER_RANGE) -> list[int]:
    """At most ``ranges`` - 1 ascending keys that cut the records into ranges of like size.

    A record is drawn with a chance in proportion to its size (surely, if it is
    larger than the sampling step), by a hash of its id, so that a rerun draws the same.
    The quantiles come from a mergeable sketch; only the boundaries reach the driver.
    """
    step = max(1.0, total / (ranges * samples_per_range))
    luck = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_003)) / 1_000_003.0
    drawn = records.where(luck < F.col("size") / step)
    points = [i / ranges for i in range(1, ranges)]
    cut = drawn.agg(F.percentile_approx("key", points, 20 * ranges).alias("cut")).first()["cut"]
    return sorted(set(cut or []))


def range_of(cuts: list[int]) -> F.Column:
    """Number of boundaries at or below the key, by binary search over the boundary array."""
    if not cuts:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    bounds = f"array({', '.join(f'{c}L' if c > -(2**63) else 'cast(-9223372036854775808 as bigint)' for c in cuts)})"
    halves = f"array({', '.join(map(str, steps))})"
    return F.expr(
        f"aggregate({halves}, 0, (at, step) -> if(coalesce(get({bounds}, at + step - 1) <= key, false), at + step, at))"
    )


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every record; shard sizes differ by little more than one record.

    Equal texts share a shard unless they lie in an overfull range and alone would fill a usual one,
    which is less than a hundredth of a shard.  Slots number the records of a shard from zero without gaps.
    An empty table gives an empty result.
    """
    records = record_sizes(docs, id_col, text_col)
    total, rows = records.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not rows:
        return records.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE)
    placed = records.withColumn("range", range_of(splitters(records, ranges, total)))

    fair = total / ranges
    sizes = placed.groupBy("range").agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("n"))
    parts = sizes.select(
        "range", F.greatest(F.lit(1), F.least(F.ceil(F.col("held") / (2 * fair)), F.col("n"))).cast("int").alias("parts")
    )
    # Texts that alone fill a usual range: there can't be more of them than ranges.
    large = (
        placed.join(F.broadcast(parts.where("parts > 1")), "range", "left_semi")
        .groupBy("range", "key")
        .agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("n"))
        .where(F.col("held") > fair)
        .select("range", "key", F.least(F.ceil(F.col("held") / fair), F.col("n")).alias("pieces"))
    )
    part = F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("key"), F.col("parts"))).otherwise(-1 - F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    finer = (
        placed.join(F.broadcast(parts), "range")
        .join(F.broadcast(large), ["range", "key"], "left")
        .withColumn("part", part.cast("int"))
    )
    # At most four times as many cells as ranges: a bounded table of running totals.
    cells = finer.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        "range", "part", F.coalesce(F.sum("held").over(in_order), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    run = finer.join(F.broadcast(starts), ["range", "part"]).withColumn(
        "middle", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    )
    group = Window.partitionBy("range", "part", "key")
    anchor = F.when(F.col("pieces").isNull(), F.min("middle").over(group)).otherwise(F.col("middle"))
    sharded = run.withColumn("shard", F.least(F.lit(shards - 1), F.floor(anchor * shards / total)).cast("int"))

    counts = sharded.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "range", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = Window.partitionBy("range", "part", "shard").orderBy("key", "doc_id")
    return sharded.join(F.broadcast(first), ["shard", "range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(place) - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, text_col: str = "text") -> None:
    """Write every record once below ``path``, one folder per shard, with its ``slot``.

    Ids play no part, so they may be null or repeated: rows are numbered and stored for the time of the run.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    row = "_row"
    while row in docs.columns:
        row += "_"
    stored = run_path(spark, "shards")
    docs.drop("shard", "slot").withColumn(row, F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    where = assign_shards(rows, shards, row, text_col).select(F.col("doc_id").alias(row), "shard", "slot")
    placed = rows.join(where, row).drop(row)
    placed.repartition("shard", F.floor(F.col("slot") / 100_000)).write.partitionBy("shard").parquet(path)
    remove_own(spark, stored)
