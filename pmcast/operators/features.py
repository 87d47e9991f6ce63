"""Feature tables: building them from the feeds and preparing them for a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmcast.config import CALENDAR_COLUMNS, SPEC_15M, SeriesSpec
from pmcast.functions.quality import all_finite, all_present
from pmcast.functions.timecols import calendar_columns
from pmcast.operators.series import resample, series_features
from pmcast.operators.weather import join_weather_asof

KEYS = ["station_id", "ts"]


class UnfitFeatures(ValueError):
    """A table lacks features of a model, or holds them in types it can't take."""


def feature_report(schema: T.StructType, cols: list[str]) -> dict[str, list[str]]:
    """State of each listed feature in a schema: ``ready``, ``absent``, or the type that is in the way.

    Gives the features by state, so that reports and checks can use it alike.  Names must match in case.
    """
    states: dict[str, list[str]] = {}
    types = dict(zip(schema.names, schema.fields, strict=True))
    for name in dict.fromkeys(cols):
        state = "absent"
        if field := types.get(name):
            usable = isinstance(field.dataType, (T.NumericType, T.BooleanType))
            state = "ready" if usable else field.dataType.simpleString()
        states.setdefault(state, []).append(name)
    return states


def check_features(df: DataFrame, cols: list[str]) -> None:
    """Raise ``UnfitFeatures`` unless the table has every feature as a number or boolean.

    Absent features are named first; types are complained of only when none is absent.
    No row is read.
    """
    states = feature_report(df.schema, cols)
    states.pop("ready", None)
    faults = {"absent": states["absent"]} if "absent" in states else states
    if faults:
        raise UnfitFeatures("; ".join(f"{state}: {', '.join(names)}" for state, names in faults.items()))


def select_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """The listed feature columns, in list order, after :func:`check_features`."""
    check_features(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_incomplete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed features are all non-null and not NaN; other columns play no part."""
    check_features(df, cols)
    return df.where(all_present(cols))


def align_labels(df: DataFrame, cols: list[str], label: str, keys: list[str] = KEYS) -> DataFrame:
    """Keys, features and the label of the rows kept by :func:`drop_incomplete_rows`.

    The label travels in the same row, so no join on a row index is needed.
    """
    return drop_incomplete_rows(df, cols).select(*keys, *cols, label)


def feature_array(cols: list[str]):
    """The features as ``array<double>``; a null becomes NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])


def assemble_features(df: DataFrame, cols: list[str], keys: list[str] = KEYS) -> DataFrame:
    """One row per key with the ordered features packed into an array of doubles."""
    return df.dropDuplicates(keys).select(*keys, feature_array(cols).alias("features"))


def usable_rows(df: DataFrame, cols: list[str], label: str | None) -> DataFrame:
    """Rows whose features (and label) are all non-null, not NaN and finite."""
    return df.where(all_finite(cols + ([label] if label else [])))


def build_feature_table(
    curated_pm25: DataFrame,
    curated_weather: DataFrame,
    spec: SeriesSpec = SPEC_15M,
) -> DataFrame:
    """The model's feature table from curated measurements and weather.

    One row per station and non-empty bucket with the lags, trailing
    statistics, as-of weather, UTC calendar and forward label of ``spec``.
    Rows are never dropped for missing values.
    """
    series = resample(curated_pm25, spec.step_s)
    feats = series_features(series, spec)
    joined = join_weather_asof(feats, curated_weather, spec.step_s)
    names = [c for c in spec.features if c not in CALENDAR_COLUMNS]
    return joined.select(
        "station_id",
        "ts",
        *[F.col(c).cast("double").alias(c) for c in names],
        *calendar_columns("ts"),
        F.col(spec.label),
    )


def latest_complete(features: DataFrame, cols: list[str], keys: list[str] = KEYS) -> DataFrame:
    """Per station, the newest row whose features are all present and finite.

    Partial-aggregated ``max_by`` over ``ts`` (unique per station) keeps the
    work even when one station holds most rows.
    """
    station, ts = keys
    return (
        usable_rows(features, cols, None)
        .groupBy(station)
        .agg(F.max(ts).alias(ts), *[F.max_by(c, ts).alias(c) for c in cols])
    )

