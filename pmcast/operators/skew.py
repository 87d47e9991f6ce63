"""How features sent for scoring differ from those of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.functions.quality import is_finite


def feature_skew(sent: DataFrame, table: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """One row per feature over all rows of ``sent`` whose keys are in ``table``.

    Counts the pairs where both sides or only one has a finite value, with the mean and largest absolute
    difference where both have.  All features are measured in one pass, also if no pair exists.
    """
    built = table.select(*keys, *[F.col(f).cast("double").alias(f"built_{f}") for f in features])
    pairs = sent.join(built, keys)

    def measures(f: str):
        here, there = is_finite(f), is_finite(f"built_{f}")
        apart = F.when(here & there, F.abs(F.col(f) - F.col(f"built_{f}")))
        return F.struct(
            F.lit(f).alias("feature"),
            F.count_if(here & there).alias("n_both"),
            F.count_if(here & ~there).alias("n_only_request"),
            F.count_if(~here & there).alias("n_only_table"),
            F.avg(apart).alias("mean_abs_diff"),
            F.max(apart).alias("max_abs_diff"),
        )

    return pairs.agg(F.array(*map(measures, features)).alias("found")).select(F.inline("found"))
