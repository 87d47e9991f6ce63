"""Exact chronological split of a table by row count.

The first ``floor(n * ratio)`` rows in ``(ts, station_id)`` order train and
the rest validate.  Row numbers come from a range-partitioned, locally sorted
copy of the keys: each partition's row count gives its global offset, and a
row's number is that offset plus its position in the partition.  No step
gathers the table into one task; only one count per partition reaches the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def train_count(n: int, ratio: float) -> int:
    """``floor(n * ratio)`` in double arithmetic (100 rows at 0.29 give 28)."""
    return int(math.floor(float(n) * float(ratio)))


def number_rows(df: DataFrame, order_by: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``row_index`` (0-based) in ``order_by`` order, nulls last.

    The ordered copy is checkpointed so that the counting pass and the
    numbering pass see the same partitions, and so that a lost executor
    recomputes from the checkpoint rather than re-sampling the range bounds.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A seeded random last key lets a large group of equal keys spread over
    # several range partitions; equal rows are interchangeable in the order.
    order = [F.col(c).asc_nulls_last() for c in order_by] + [F.col("_tie")]
    ordered = (
        df.withColumn("_tie", F.rand(seed=17))
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .drop("_tie")
        .checkpoint(eager=True)
    )
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), POSITION_BITS)
    return (
        tagged.join(F.broadcast(offset_df), "_pid")
        .withColumn("row_index", F.col("_offset") + position)
        .drop("_pid", "_mid", "_offset")
    )


def time_split(df: DataFrame, ratio: float = 0.8, ts: str = "ts", tie_break: list[str] | None = None) -> DataFrame:
    """``df`` with ``split`` = 'train' for the first ``floor(n * ratio)`` rows, else 'validation'."""
    numbered = number_rows(df, [ts, *(tie_break or ["station_id"])])
    n = numbered.count()
    n_train = train_count(n, ratio)
    return numbered.withColumn(
        "split", F.when(F.col("row_index") < n_train, "train").otherwise("validation")
    )
