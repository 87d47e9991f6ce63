"""Whole jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file or folder per table (``air_readings.parquet``, ``weather_obs.parquet``
and so on).  Jobs that write keep their output below the session's shared
checkpoint folder (see :mod:`pmcast.session`).
"""
