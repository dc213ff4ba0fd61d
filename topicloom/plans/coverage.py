"""What the archive covers: articles by source, topic and month, and the growth of its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions import dates
from topicloom.operators import ingest as ig
from topicloom.plans import corpus, labelling
from topicloom.sources import storage

# ---- coverage by source, topic and month ------------------------------------

GROUPS = ["source", "topic", "month"]


def stored_articles(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """The archive's first article per link, as an insert-if-absent store holds them: id, link and ``keep``."""
    archive = ig.null_text_as_empty(corpus.archive(spark, data_dir), ["link", *keep])
    return ig.first_per_key(archive, "link", ["id"], keep)


def all_subtotals(articles: DataFrame) -> DataFrame:
    """Articles and sources for every combination of source, topic and month, of every pair, of each alone and of all.

    The articles are first summed up by all three, so only their combinations are copied for the eight groupings. ``level``
    names the columns that a row is grouped by; a NULL in one of them is a value of its own.
    """
    cells = articles.groupBy(*GROUPS).agg(F.count("*").alias("n")).withColumn("_source", F.col("source"))
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in GROUPS])
    totals = cells.cube(*GROUPS).agg(level.alias("level"), F.sum("n").alias("n"), F.count_distinct("_source").alias("n_sources"))
    return totals.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *GROUPS, "n", "n_sources")


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored articles each source brought on each topic in each month, with all subtotals.

    ``topic`` is '' for articles whose rubric is blocked or unmapped, ``month`` NULL for undated ones.
    """
    topics = labelling.overridden_corpus(spark, data_dir).select(F.col("doc_id").alias("id"), "topic")
    month = F.trunc(dates.parse_published("published").cast("date"), "month")
    articles = stored_articles(spark, data_dir, ["source", "published"]).join(topics, "id", "left")
    return all_subtotals(articles.select("source", F.coalesce("topic", F.lit("")).alias("topic"), month.alias("month")))


# ---- growth of the vocabulary ------------------------------------------------

# 2^14 registers: counts are off by about 1%, and a month's summary never exceeds some 16 KB.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "month date, words binary"


def summarise_months(texts: DataFrame) -> DataFrame:
    """One sketch of the distinct words of each month's texts (``month``, ``lemmatized_text``)."""
    words = texts.select("month", F.explode(F.split("lemmatized_text", " ")).alias("word"))
    seen = F.hll_sketch_agg(F.when(F.col("word") != "", F.col("word")), F.lit(SKETCH_SIZE))
    return words.groupBy("month").agg(seen.alias("words"))


def add_articles(spark: SparkSession, texts: DataFrame, old: str | None, new: str) -> DataFrame:
    """Merge the summaries at ``old`` with those of further ``texts`` and write them to ``new``.

    Only the summaries and the added texts are read. Adding an article twice changes nothing.
    """
    summaries = summarise_months(texts)
    if old is not None:
        both = summaries.unionByName(spark.read.schema(SUMMARY_SCHEMA).parquet(old))
        summaries = both.groupBy("month").agg(F.hll_union_agg("words").alias("words"))
    summaries.write.mode("errorifexists").parquet(new)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(new)


def growth(summaries: DataFrame) -> DataFrame:
    """Distinct words of each month, and of all months up to it."""
    so_far = F.hll_union_agg("words").over(Window.orderBy("month"))  # one small row per calendar month
    return summaries.select("month", F.hll_sketch_estimate("words").cast("double").alias("words"),
                            F.hll_sketch_estimate(so_far).cast("double").alias("words_so_far"))


def dated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month`` and ``lemmatized_text`` of every dated article of the archive."""
    month = F.trunc(dates.parse_published("published").cast("date"), "month")
    dated = corpus.archive(spark, data_dir).select(F.col("id").alias("doc_id"), month.alias("month")).where("month is not null")
    return corpus.clean_corpus(spark, data_dir).join(dated, "doc_id").select("doc_id", "month", "lemmatized_text")


def vocabulary_growth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct words per month and so far, from a summary per month kept under ``out_dir``.

    Later articles are added to the summaries by :func:`add_articles`.
    """
    out = out_dir or storage.new_folder(spark, "vocabulary")
    return growth(add_articles(spark, dated_texts(spark, data_dir), None, out + "/months"))
