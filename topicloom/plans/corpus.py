"""Corpus jobs over a data folder: archive scans, text projections, the clean
corpus and the vocabulary profile.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
folder holds one Parquet dataset per input table (``news_archive``,
``lemma_forms``, ``extra_stopwords``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions import dates
from topicloom.functions import text as tx
from topicloom.functions.stopwords import stopword_list
from topicloom.operators import corpus as cp
from topicloom.operators import vocab as vb
from topicloom.sources import csv_io, storage
from topicloom.sources.tables import read_table

CLEAN_CORPUS_SCHEMA = "doc_id bigint, lemmatized_text string, category string"

# Reference SQL (DuckDB dialect, tables as views under their names) that states
# what the per-row projections below return; tests compare the jobs with it.
ARTICLE_PROJECTION_SQL = "SELECT id, title, description, category FROM news_archive"

COMPOSED_TEXT_SQL = (
    "SELECT id, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_archive"
)

CLEANED_TEXT_SQL = r"""
SELECT id,
       trim(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(
            coalesce(title, '') || ' ' || coalesce(description, ''),
            '<[^>\n]*>', '', 'g'),
            'http[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g'),
            '[^а-яА-ЯёЁa-zA-Z\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')),
            '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS cleaned_text
FROM news_archive
"""


# ---- shared inputs -------------------------------------------------------

def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_archive")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.lemma_dictionary(read_table(spark, data_dir, "lemma_forms"))


def stopwords(spark: SparkSession, data_dir: str) -> list[str]:
    return stopword_list(spark, read_table(spark, data_dir, "extra_stopwords"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, lemmatized_text, category for every archived article."""
    return cp.clean_corpus(archive(spark, data_dir), dictionary(spark, data_dir),
                           stopwords(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    a = archive(spark, data_dir)
    return a.select("id", tx.clean_text(tx.compose_text("title", "description")).alias("cleaned_text"))


# ---- per-row projections -------------------------------------------------

def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive(spark, data_dir).select("id", "title", "description", "category")


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive(spark, data_dir).select("id", tx.compose_text("title", "description").alias("text"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snowball Russian stop words united with the extra stop-word table."""
    snow = spark.createDataFrame([(w,) for w in stopword_list(spark, None)], "word string")
    extra = read_table(spark, data_dir, "extra_stopwords").select("word")
    return snow.unionByName(extra).distinct()


def drop_stopwords_text(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stopwords(spark, data_dir)
    c = _cleaned(spark, data_dir)
    return c.select("id", tx.join_tokens(tx.drop_words(tx.tokenize("cleaned_text"), stop)).alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select("id", tx.tokenize("cleaned_text").alias("tokens"))


def drop_stopwords_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stopwords(spark, data_dir)
    return tokenize(spark, data_dir).select("id", tx.drop_words("tokens", stop).alias("tokens"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = tokenize(spark, data_dir)
    return cp.lemmatize(toks, "id", "tokens", dictionary(spark, data_dir), "lemmas")


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return lemmatize(spark, data_dir).select("id", tx.join_tokens("lemmas").alias("text"))


def parse_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive(spark, data_dir).select("id", dates.parse_published("published").alias("published_at"))


def unlisted_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.unlisted_forms(archive(spark, data_dir), dictionary(spark, data_dir),
                             stopwords(spark, data_dir))


# ---- the clean-corpus job ------------------------------------------------

def preprocess_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive -> clean corpus, written as UTF-8 CSV with a header; returns the
    corpus read back from the written files."""
    out = out_dir or storage.new_folder(spark, "clean_corpus")
    csv_io.write_csv(clean_corpus(spark, data_dir), out)
    return csv_io.read_csv(spark, out, CLEAN_CORPUS_SCHEMA, required=("lemmatized_text",))


# ---- vocabulary profile --------------------------------------------------

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vb.word_counts(clean_corpus(spark, data_dir))


def vocab_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vb.vocab_totals(word_counts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return vb.top_words(word_counts(spark, data_dir), n)


def rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return vb.rare_words(word_counts(spark, data_dir))


def stopword_candidates(spark: SparkSession, data_dir: str, min_freq: int = 1000) -> DataFrame:
    return vb.stopword_candidates(word_counts(spark, data_dir), min_freq)


def site_like_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return vb.site_like_words(word_counts(spark, data_dir))


def word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "extra_stopwords")
    return vb.word_lookup(word_counts(spark, data_dir), probes)


def vocabulary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n_top: int = 500, min_freq: int = 1000) -> DataFrame:
    """Whole profiling job: writes the report (totals and top words) as a UTF-8
    text file and the side lists (stop-word candidates, site-like words, probe
    lookups) as Parquet beside it; returns the report lines."""
    out = out_dir or storage.new_folder(spark, "vocabulary_report")
    counts = word_counts(spark, data_dir).persist()
    try:
        lines = vb.report_lines(vb.vocab_totals(counts), vb.top_words(counts, n_top), n_top)
        # The report is bounded by n_top + 4 lines, so one ordered file is cheap.
        (lines.orderBy("line_no").coalesce(1).select("line")
         .write.mode("errorifexists").option("encoding", "UTF-8").text(out + "/report"))
        vb.stopword_candidates(counts, min_freq).write.parquet(out + "/stopword_candidates")
        vb.site_like_words(counts).write.parquet(out + "/site_like_words")
        probes = read_table(spark, data_dir, "extra_stopwords")
        vb.word_lookup(counts, probes).write.parquet(out + "/word_lookup")
        lines.write.parquet(out + "/report_lines")
    finally:
        counts.unpersist()
    return spark.read.parquet(out + "/report_lines")
