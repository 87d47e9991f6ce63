"""Batch and stream readers for the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pmcast.session import table_path
from pmcast.sources.schemas import BY_NAME


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(BY_NAME[name]).parquet(table_path(data_dir, name))


def read_feed_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream, in landing (file) order.

    The table is the file or folder of that name, and those that add a part after a dash (``name-001.parquet``).
    New files that land later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(BY_NAME[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_landing_files(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All that :func:`read_feed_stream` would read of table ``name``, as a batch."""
    return spark.read.schema(BY_NAME[name]).parquet(_landing_files(data_dir, name))


def _landing_files(data_dir: str, name: str) -> str:
    return table_path(data_dir, name + "{,-*}")


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a whole table, choosing the format from the path.

    A path ending in ``.parquet`` (case-sensitive) is Parquet; any other path
    is CSV with a header, read by :func:`pmcast.sources.csv_tables.read_csv_table`
    so that the usual missing-value tokens become nulls.  ``fmt`` overrides the
    choice, for folders.  Object-store URIs are passed through unchanged.
    """
    kind = fmt or ("parquet" if path.endswith(".parquet") else "csv")
    if kind == "parquet":
        return spark.read.parquet(path)
    if kind == "csv":
        from pmcast.sources.csv_tables import read_csv_table

        return read_csv_table(spark, path)
    return spark.read.format(kind).load(path)
