"""Small files and folder listings on whatever storage a path names, for the driver side of jobs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    files, place = _open(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _open(spark, path)
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet; others see it whole or not at all."""
    files, place = _open(spark, path)
    folder, name = posixpath.split(path)
    draft = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    _, draft_place = _open(spark, draft)
    stream = files.create(draft_place)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(place) or not files.rename(draft_place, place):
        raise FileExistsError(f"{path} was written by another job")


def states_of_files(spark: SparkSession, path: str) -> str:
    """Name, size and time of a file, or of all files below a folder; empty if there are none."""
    files, place = _open(spark, path)
    if not files.exists(place):
        return ""
    found, listing = [], files.listFiles(place, True)
    while listing.hasNext():
        state = listing.next()
        found.append(f"{state.getPath()}:{state.getLen()}:{state.getModificationTime()}")
    return "|".join(sorted(found))
