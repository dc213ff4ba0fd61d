"""Vocabulary profiling of a clean corpus.

Counting is a partial aggregation: each task counts its own words before the
shuffle, so a very frequent word costs one row per task, not one per token.
Reports that need a global order use a top-k (``TakeOrderedAndProject``) or the
distributed numbering in :mod:`topicloom.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions import text as tx
from topicloom.operators.sequence import with_row_number

# Substrings that mark site or agency names; literal text, not patterns.
SITE_INDICATORS = [".ru", ".com", "http", "www", "ria", "lenta", "tass", "interfax"]

def _freq_order() -> list:
    """Most frequent first, then by first appearance."""
    return [F.col("n").desc(), F.col("first_doc").asc(), F.col("first_pos").asc()]


def word_occurrences(corpus: DataFrame, doc: str = "doc_id", text: str = "lemmatized_text") -> DataFrame:
    """One row per token: doc, pos (0-based), word. Empty text has no tokens."""
    return corpus.select(F.col(doc).alias("doc_id"),
                         F.posexplode(tx.split_words(text)).alias("pos", "word"))


def word_counts(corpus: DataFrame, doc: str = "doc_id", text: str = "lemmatized_text") -> DataFrame:
    """word, n, first_doc, first_pos (smallest (doc, position) holding it)."""
    occ = word_occurrences(corpus, doc, text)
    g = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                F.min(F.struct("doc_id", "pos")).alias("_first"))
    return g.select("word", "n", F.col("_first.doc_id").alias("first_doc"),
                    F.col("_first.pos").cast("int").alias("first_pos"))


def vocab_totals(counts: DataFrame) -> DataFrame:
    return counts.agg(F.count(F.lit(1)).alias("n_words"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by first appearance; rank from 1."""
    top = counts.orderBy(*_freq_order()).limit(n)
    w = Window.orderBy(*_freq_order())
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def rare_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` earliest words occurring once, with the number of such words."""
    once = counts.where(F.col("n") == 1)
    n_once = once.agg(F.count(F.lit(1))).scalar()
    first = once.orderBy("first_doc", "first_pos").limit(k)
    w = Window.orderBy("first_doc", "first_pos")
    return first.select(F.row_number().over(w).alias("pos"), "word", n_once.alias("n_once"))


def ranked_by_frequency(words: DataFrame) -> DataFrame:
    """rank from 1 by n descending, then first appearance; distributed numbering."""
    r = with_row_number(words, _freq_order() + [F.col("word")], "rank")
    return r.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def stopword_candidates(counts: DataFrame, min_freq: int = 1000) -> DataFrame:
    """Words with n > min_freq and more than two characters, most frequent first."""
    sel = counts.where((F.col("n") > min_freq) & (F.char_length("word") > 2))
    return ranked_by_frequency(sel)


def site_like_words(counts: DataFrame, indicators: list[str] = SITE_INDICATORS) -> DataFrame:
    """Words whose lower-cased form contains any literal indicator."""
    low = F.lower("word")
    hit = F.lit(False)
    for s in indicators:
        hit = hit | F.contains(low, F.lit(s))
    return ranked_by_frequency(counts.where(hit))


def word_lookup(counts: DataFrame, probes: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each probe word, 0 when absent (exact match)."""
    p = probes.select(F.col(word).alias("word")).distinct()
    c = counts.select("word", "n")
    return p.join(c, "word", "left").select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def report_lines(totals: DataFrame, top: DataFrame, n_top: int = 500) -> DataFrame:
    """Report lines: totals, a blank line, a heading, then 'word: n' per top word."""
    head = totals.select(F.explode(F.array(
        F.struct(F.lit(0).alias("line_no"),
                 F.concat(F.lit("Всего уникальных слов: "), F.col("n_words").cast("string")).alias("line")),
        F.struct(F.lit(1).alias("line_no"),
                 F.concat(F.lit("Всего слов (с повторениями): "), F.col("n_tokens").cast("string")).alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.lit("").alias("line")),
        F.struct(F.lit(3).alias("line_no"), F.lit(f"Топ-{n_top} самых частых слов:").alias("line")),
    )).alias("l")).select("l.line_no", "l.line")
    body = top.select((F.col("rank") + 3).cast("int").alias("line_no"),
                      F.concat("word", F.lit(": "), F.col("n").cast("string")).alias("line"))
    return head.unionByName(body)
