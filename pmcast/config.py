"""Settings shared by the jobs: feature lists, validity rules and model settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The 14 model features of the 15-minute forecaster, in model order.
FEATURES_15M = [
    "pm25",
    "pm25_lag_15m",
    "pm25_lag_30m",
    "pm25_lag_60m",
    "pm25_roll_mean_60m",
    "pm25_roll_std_60m",
    "temp",
    "humidity",
    "wind_speed",
    "wind_deg",
    "hour",
    "dow",
    "is_weekend",
    "month",
]
LABEL_15M = "target_pm25_next_30m"

# The 11 model features of the hourly variant, in model order.
FEATURES_1H = [
    "pm25",
    "pm25_lag_1h",
    "pm25_roll_mean_6h",
    "temp",
    "humidity",
    "wind_speed",
    "wind_deg",
    "hour",
    "dow",
    "is_weekend",
    "month",
]
LABEL_1H = "target_pm25_next_1h"

WEATHER_MEASURES = ["temp", "humidity", "wind_speed", "wind_deg"]
CALENDAR_COLUMNS = ["hour", "dow", "is_weekend", "month"]

# Smallest positive double step at 1.0; the floor of |y| in the MAPE denominator.
MAPE_EPS = 2.220446049250313e-16

# Accepted spellings of the PM2.5 unit, and the accepted value range.
PM25_UNITS = ["µg/m³", "ug/m3"]
PM25_MIN = 0.0
PM25_MAX = 999.0

# Live period of the feeds: [start, end) in UTC.
LIVE_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
LIVE_END = datetime(2024, 4, 1, tzinfo=timezone.utc)

STEP_15M = 15 * 60
STEP_1H = 60 * 60
WEATHER_TOLERANCE_S = 3 * 60 * 60


@dataclass(frozen=True)
class SeriesSpec:
    """Shape of a feature table built from a regular series.

    ``step_s`` is the bucket width, ``lags`` the look-backs in steps with
    their output names, ``window_steps`` the trailing window length in steps
    (the window covers ``(t - window_steps * step, t]``) and ``horizon_steps``
    the forward offset of the label.
    """

    step_s: int
    lags: tuple[tuple[int, str], ...]
    window_steps: int
    mean_name: str
    std_name: str | None
    horizon_steps: int
    label: str
    features: tuple[str, ...]


SPEC_15M = SeriesSpec(
    step_s=STEP_15M,
    lags=((1, "pm25_lag_15m"), (2, "pm25_lag_30m"), (4, "pm25_lag_60m")),
    window_steps=4,
    mean_name="pm25_roll_mean_60m",
    std_name="pm25_roll_std_60m",
    horizon_steps=2,
    label=LABEL_15M,
    features=tuple(FEATURES_15M),
)

SPEC_1H = SeriesSpec(
    step_s=STEP_1H,
    lags=((1, "pm25_lag_1h"),),
    window_steps=6,
    mean_name="pm25_roll_mean_6h",
    std_name=None,
    horizon_steps=1,
    label=LABEL_1H,
    features=tuple(FEATURES_1H),
)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree settings of the forecaster.

    ``max_rounds`` caps the number of trees, ``patience`` is the number of
    rounds without a strictly lower validation RMSE after which training
    stops.  ``loss`` is ``squared_error`` or ``absolute_error``.  ``max_bins`` mirrors the 256-bin histograms of common boosting
    libraries.
    """

    learning_rate: float = 0.1
    max_depth: int = 6
    subsample: float = 0.8
    colsample: float = 0.8
    max_rounds: int = 500
    patience: int = 30
    seed: int = 42
    max_bins: int = 256
    first_budget: int = 40
    loss: str = "squared_error"

    def as_params(self) -> dict[str, str]:
        """Settings as text, as stored in a run record."""
        return {
            "learning_rate": str(self.learning_rate),
            "max_depth": str(self.max_depth),
            "subsample": str(self.subsample),
            "colsample": str(self.colsample),
            "loss": self.loss,
            "eval_metric": "rmse",
        }


DEFAULT_BOOSTING = BoostingSettings()
