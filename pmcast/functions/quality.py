"""Presence and finiteness tests for numeric columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when the value is neither null nor NaN (infinity counts as present).

    Written as ``isNotNull & ~isnan`` rather than ``na.drop`` so that the
    null test reaches the Parquet scan as a pushed filter.
    """
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x.cast("double"))


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    x = _col(c).cast("double")
    return is_present(x) & (F.abs(x) < F.lit(float("inf")))


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [is_present(c) for c in cols])


def all_finite(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def any_missing(cols: list[str]) -> Column:
    """True when any column is null, NaN or infinite."""
    return ~all_finite(cols)


def none_infinite(cols: list[str]) -> Column:
    """No column is infinite; nulls and NaN pass."""
    cond = F.lit(True)
    for c in cols:
        x = F.abs(F.col(c).cast("double"))
        cond = cond & (x.isNull() | (x != float("inf")))
    return cond
