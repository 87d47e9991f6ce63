"""Population stability index of feature distributions.

Bins are fixed by the baseline: ten equal-width bins between its finite
minimum and maximum (values below fall in the first bin, values at or above
the maximum in the last; a constant baseline puts everything in bin 1).
For each feature, ``psi = sum((c - b) * ln(c / b))`` over the bins, where
``b`` and ``c`` are baseline and current shares floored at 1e-6.

The bounds are one global aggregate (two numbers per feature).  Bin counts
are computed by unpivoting each row into ``(feature, bin)`` pairs and
counting with map-side partial aggregation, so at most
``features * bins`` partial rows per task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.functions.quality import is_finite

SHARE_FLOOR = 1e-6


def baseline_bounds(baseline: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Finite min and max of each feature in the baseline (one small driver round trip)."""
    aggs = []
    for c in cols:
        x = F.when(is_finite(c), F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = baseline.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def bin_index(c: str, lo: float | None, hi: float | None, bins: int) -> Column:
    """1-based bin of a finite value; null for missing or non-finite values."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        k = F.lit(1)
    else:
        w = (hi - lo) / bins
        k = F.lit(1)
        for j in range(1, bins):
            k = k + F.when(x >= F.lit(lo + j * w), 1).otherwise(0)
    return F.when(is_finite(c), k).cast("int")


def bin_counts(df: DataFrame, bounds: dict, bins: int, group: list[str] | None = None) -> DataFrame:
    """Counts per ``(group..., feature, bin)`` of the finite values."""
    group = group or []
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), bin_index(c, *bounds[c], bins).alias("bin")) for c in bounds]
    )
    binned = df.select(*group, F.inline(pairs))
    return binned.where(F.col("bin").isNotNull()).groupBy(*group, "feature", "bin").count()


def psi_table(
    base: DataFrame, cur: DataFrame, groups: DataFrame, features: list[str], bins: int, group: list[str]
) -> DataFrame:
    """PSI per ``(group..., feature)`` from baseline and current bin counts.

    ``groups`` lists the groups that have current rows; every feature gets a
    row in each, with a null PSI when either side has no finite value.
    """
    grid = groups.select(*group, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    base_tot = base.groupBy("feature").agg(F.sum("count").alias("n_baseline"))
    cur_tot = cur.groupBy(*group, "feature").agg(F.sum("count").alias("n_current"))
    totals = (
        grid.join(base_tot, "feature", "left")
        .join(cur_tot, [*group, "feature"], "left")
        .select(
            *group,
            "feature",
            F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
            F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        )
    )
    cells = totals.where((F.col("n_baseline") > 0) & (F.col("n_current") > 0)).select(
        *group, "feature", "n_baseline", "n_current", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    b = base.select("feature", "bin", F.col("count").alias("b_count"))
    c = cur.select(*group, "feature", "bin", F.col("count").alias("c_count"))
    shares = cells.join(b, ["feature", "bin"], "left").join(c, [*group, "feature", "bin"], "left")
    bs = F.greatest(F.coalesce("b_count", F.lit(0)) / F.col("n_baseline"), F.lit(SHARE_FLOOR))
    cs = F.greatest(F.coalesce("c_count", F.lit(0)) / F.col("n_current"), F.lit(SHARE_FLOOR))
    psi = shares.groupBy(*group, "feature").agg(F.sum((cs - bs) * F.log(cs / bs)).alias("psi"))
    return totals.join(psi, [*group, "feature"], "left")


def population_stability(
    baseline: DataFrame, current: DataFrame, features: list[str], bins: int = 10, group: list[str] | None = None
) -> DataFrame:
    """PSI of each feature of ``current`` (per group) against ``baseline``.

    Output: ``group..., feature, n_baseline, n_current, psi``.
    """
    group = group or []
    bounds = baseline_bounds(baseline, features)
    base = bin_counts(baseline, bounds, bins)
    cur = bin_counts(current, bounds, bins, group)
    if group:
        groups = current.select(*group).distinct()
    else:
        groups = baseline.sparkSession.range(1).select()
    return psi_table(base, cur, groups, features, bins, group)
