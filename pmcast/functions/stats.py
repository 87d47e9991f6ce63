"""Deterministic statistics over a handful of values held in one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_and_std(values: list[Column]) -> tuple[Column, Column]:
    """Mean and sample standard deviation of the non-null ``values`` of a row.

    Computed left to right inside the row, so the result never depends on
    how partial aggregates were merged.  The mean is null without values,
    the deviation below two values.
    """
    present = F.filter(F.array(*values), lambda x: x.isNotNull())
    n = F.size(present)
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 0, mean), F.when(n >= 2, F.sqrt(ss / (n - 1)))
