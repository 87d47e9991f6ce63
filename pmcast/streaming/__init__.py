"""Structured Streaming jobs: continuous ingest, resampling, features, scoring and monitoring.

Every job reads its feed as a file stream with a declared schema, keeps its
progress in a checkpoint below the shared work folder and can be stopped
and restarted without losing or repeating rows.  The ``(spark, data_dir)``
entry points drain what is available (``availableNow``) and return the sink
read back as a batch DataFrame.
"""
