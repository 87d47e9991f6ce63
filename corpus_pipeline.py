"""A training corpus from raw documents: filter, remove duplicates, decontaminate and pack.

``STAGES`` lists the steps in order.  Each takes the session, what the step before kept and the
data folder.  All but the last return rows of ``documents``; the last returns packed sequences.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.llm import decontaminate, jobs, quality, repeats, simhash
from pmcast.session import remove_own, run_path


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as make it differ from all columns."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of their host share."""
    return quality.keep_good(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates one row, that with the smallest id; null ids come last.

    Rows are numbered and stored first, as ids may be null or repeated.
    """
    path = run_path(spark, "corpus")
    row = unused_name(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.group_near_duplicates(rows, row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("others")
    kept = repeats.remove_repeats(docs.select("doc_id", "text", others), with_text=True, keep=("others",))
    made = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select([made.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, jobs.read(spark, data_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of equal length."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the work folder and read again.

    What a stage wrote is removed once the next one has written its own.
    """
    rows, before = jobs.read(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        path = run_path(spark, "corpus")
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
        if before:
            remove_own(spark, before)
        before = path
    return rows
