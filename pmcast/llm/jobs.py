"""Corpus jobs: each applies one operator, with production settings, to whole tables of a data folder."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmcast.llm import (
    decontaminate,
    language_id,
    language_model,
    packing,
    pages,
    personal_data,
    phrases,
    quality,
    quality_model,
    repeats,
    sharding,
    simhash,
    whitening,
)
from pmcast.session import checkpoint_root, table_path

SHARDS = 8


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder; the session is made ready to cut lineage."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, table))


def ranks_path() -> str:
    """Byte-pair ranks of the tokenizer in the folder that TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the recurrent model and under word counts."""
    scores = language_model.score_documents(read(spark, data_dir, "documents"), ~held_out(7, 2))
    return scores.withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages that earlier documents hold leaves of every document."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    found = language_id.predict_language(docs, language_id.fit(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document's quality label is 1, for every document."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(docs, quality_model.fit(docs, labels))
    good = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", good.alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    return pack_documents(read(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(packing.pieces(docs, ranks_path()).checkpoint())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.group_near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract_main_text(read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal size."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return decontaminate.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language of the documents."""
    return phrases.find_collocations(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions of most variance, with unit variance in each."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what the strict rules find, and digests of all spans."""
    docs = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    rules = F.filter("spans", lambda s: s.rule)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(rules, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
