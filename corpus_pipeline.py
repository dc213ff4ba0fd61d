"""Clean a corpus of documents and turn it into token ids.

Each stage takes what the one before it kept: documents of poor quality go, passages that an earlier
document has are deleted, one document of each group of near duplicates stays, documents that hold
benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import decontamination, line_dedup, sentencepiece_codec, simhash_dedup, site_quality
from topicloom.sources import storage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, given their text and their source."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = site_quality.quality_scores(docs, labels, F.col("source"), F.col("lang"))
    bad = scores.filter(~F.col("keep")).select(F.col("doc_id").alias("bad_id"), F.col("mark").alias("bad_mark")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("bad_mark")), "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has."""
    kept = line_dedup.drop_repeated_lines(docs, min_words=50).drop("removed_lines")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def document_mark() -> Column:
    """Tells documents apart by id and text, also where ids are missing or repeated; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and one of several equal rows."""
    marked = docs.select(document_mark().alias("mark"), "doc_id", "text")
    groups = storage.materialize(simhash_dedup.near_duplicates(marked, shingle_words=4, max_bits=4, key="mark"), "groups")
    members = marked.select("mark", "doc_id").join(groups.select("mark", "component_id").distinct(), "mark")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("first"))
    later = groups.join(first.select(F.col("first.mark").alias("mark")), "mark", "left_anti").select(F.col("mark").alias("later_mark")).distinct()
    kept = docs.join(later, document_mark() == F.col("later_mark"), "left_anti")
    repeated = groups.groupBy(F.col("mark").alias("repeated_mark")).count().filter("count > 1").select("repeated_mark")
    is_repeated = document_mark() == F.col("repeated_mark")
    return kept.join(repeated, is_repeated, "left_anti").union(kept.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of 20 characters or more."""
    marked = docs.select(document_mark().alias("mark"), "text")
    found = decontamination.benchmark_matches(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="mark", min_chars=20)
    return docs.join(found.select(F.col("mark").alias("found_mark")).distinct(), document_mark() == F.col("found_mark"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeats),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
