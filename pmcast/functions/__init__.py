"""Column builders used across the jobs.  All are built-in Spark expressions."""

from pmcast.functions.metrics import error_metrics, mape_term, squared_error
from pmcast.functions.quality import is_finite, is_present, all_finite, all_present
from pmcast.functions.timecols import (
    bucket_start,
    calendar_columns,
    epoch_seconds,
    shift_seconds,
    utc_date,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "all_finite",
    "all_present",
    "bucket_start",
    "calendar_columns",
    "epoch_seconds",
    "error_metrics",
    "is_finite",
    "is_present",
    "mape_term",
    "shift_seconds",
    "squared_error",
    "utc_date",
    "utc_hour",
    "utc_weekday",
]
