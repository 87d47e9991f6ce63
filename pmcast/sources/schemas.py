"""Declared schemas of the raw feeds and feature tables.

Reading with a declared schema avoids inference jobs, fixes the types a job
relies on, and still lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

from pmcast.config import FEATURES_15M, LABEL_15M

_TS = T.TimestampType()

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tz_offset", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("sensor_grade", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
        T.StructField("installed_at", _TS),
        T.StructField("decommissioned_at", _TS),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("updated_at", _TS),
    ]
)

AIR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts", _TS),
        T.StructField("ts_local", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType(
                [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
            ),
        ),
        T.StructField("fetched_at", _TS),
        T.StructField("batch_file", T.StringType()),
    ]
)

WEATHER_OBS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observed_at", _TS),
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("wind_gust", T.DoubleType()),
        T.StructField("clouds", T.IntegerType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("rain_1h", T.DoubleType()),
        T.StructField("fetched_at", _TS),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", _TS),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("issued_at", _TS),
        T.StructField("target_ts", _TS),
        T.StructField("horizon_min", T.IntegerType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", _TS),
    ]
)

_INT_FEATURES = {"hour", "dow", "is_weekend", "month"}

FEATURE_TABLE = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("ts", _TS)]
    + [T.StructField(f, T.IntegerType() if f in _INT_FEATURES else T.DoubleType()) for f in FEATURES_15M]
    + [T.StructField(LABEL_15M, T.DoubleType()), T.StructField("pm10", T.DoubleType())]
)

BY_NAME = {
    "stations": STATIONS,
    "air_readings": AIR_READINGS,
    "weather_obs": WEATHER_OBS,
    "score_requests": SCORE_REQUESTS,
    "forecasts": FORECASTS,
    "train_rows": FEATURE_TABLE,
    "val_rows": FEATURE_TABLE,
}
