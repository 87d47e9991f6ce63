"""pmcast: short-term PM2.5 forecasting on Spark.

The package turns raw air-quality and weather feeds into a curated
measurement table, a regular 15-minute series, model features and labels,
trains gradient-boosted trees with MLlib, scores tables and request logs,
and monitors served forecasts and feature drift.  Everything is expressed
as DataFrame plans so that Catalyst can prune, push down and distribute
the work.

Layout:

* ``functions`` -- Column builders (time buckets, calendar, finiteness, metrics).
* ``sources``   -- declared schemas, table and request readers.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs that read tables from a data folder.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
