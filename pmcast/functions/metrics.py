"""Forecast error measures as aggregate expressions.

RMSE is ``sqrt(mean((y - p)^2))``.  MAPE is the mean of
``|y - p| / max(|y|, eps)`` with ``eps`` the double machine epsilon, so a
zero actual gives a huge finite term rather than a null.  Both are null over
an empty set, as ``avg`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pmcast.config import MAPE_EPS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(y: Column | str, p: Column | str) -> Column:
    d = _col(y) - _col(p)
    return d * d


def mape_term(y: Column | str, p: Column | str) -> Column:
    return F.abs(_col(y) - _col(p)) / F.greatest(F.abs(_col(y)), F.lit(MAPE_EPS))


def error_metrics(y: Column | str, p: Column | str, usable: Column | None = None) -> list[Column]:
    """``rmse`` and ``mape`` aggregates over the rows where ``usable`` holds."""
    se = squared_error(y, p)
    ape = mape_term(y, p)
    if usable is not None:
        se = F.when(usable, se)
        ape = F.when(usable, ape)
    return [F.sqrt(F.avg(se)).alias("rmse"), F.avg(ape).alias("mape")]
