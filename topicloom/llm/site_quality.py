"""Document quality by hierarchical empirical Bayes over sites.

A logistic regression on the shape of a text gives the evidence of the document. Its mean
per host and per path of a host, from grouped aggregates, gives the prior of the place it
comes from: a path's mean is shrunk towards its host, and a host's towards the corpus, the
more so the fewer documents they have. How strongly follows from how much hosts differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import storage

# The strength of a prior, in documents, stays within these bounds.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e6
SHAPE = ["symbols", "capitals", "repeats", "digits", "word_length", "words"]


def shape(text: Column) -> list[Column]:
    """What the classifier sees of a text: shares of symbols, capitals, words said twice in a row and digits, word length and size."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    chars, words = F.greatest(F.length(text), F.lit(1)), F.greatest(count(r"\S+"), F.lit(1))
    columns = [count(r"[^\p{L}\p{N}\s.,;:?'\"()-]") / chars, count(r"\p{Lu}") / chars, count(r"(?<!\S)(\S+)(?=\s+\1(?!\S))") / words,
               count(r"\p{N}") / chars, F.log1p(chars / words), F.log1p(words)]
    return [c.alias(n) for c, n in zip(columns, SHAPE)]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _bounded(p: Column) -> Column:
    return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))


def quality_scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column, key: str = "doc_id",
                   text: str = "text", label: str = "quality") -> DataFrame:
    """Probability that each document is good, given its text and its site.

    ``labels`` marks some keys with 1 (good) or 0. Returns ``key``, ``mark`` (the hash of the text, to tell
    apart texts that share a key), ``document_score``, ``site_prior``, ``score`` and ``keep`` (score of 0.5 or
    more). A NULL text counts as empty; a NULL host or path is a site of its own; equal rows come back as
    often as they came in. Without labels of both kinds the document score is the share of good labels, or
    0.5 without any. Other columns are ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    shaped = storage.materialize(
        docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("mark"), host.cast("string").alias("host"),
                    path.cast("string").alias("path"), *shape(body)), "shape")
    marked = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).cast("long").alias("key")).agg(
        F.max(F.col(label)).cast("double").alias("label"))
    known = storage.materialize(shaped.join(marked, "key").select("label", *SHAPE), "labelled")
    good, total = known.agg(F.sum("label"), F.count("*")).first()
    scored = shaped.withColumn("own", F.lit(good / total if total else 0.5))
    if total and 0 < good < total:
        features = VectorAssembler(inputCols=SHAPE, outputCol="features")
        model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(features.transform(known))
        scored = model.transform(features.transform(shaped)).withColumn("own", vector_to_array("probability")[1])
    scored = storage.materialize(scored.select("key", "mark", "host", "path", _bounded(F.col("own")).alias("own")), "scored")

    paths = storage.materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("sum")), "sites")
    hosts = paths.groupBy(F.col("host").alias("above")).agg(F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum"))
    n, all_sum, n_hosts, squares = hosts.agg(F.sum("host_n"), F.sum("host_sum"), F.count("*"),
                                             F.sum(F.col("host_sum") ** 2 / F.col("host_n"))).first()
    mean = all_sum / n if n else 0.5
    spread = squares / n - mean**2 - mean * (1 - mean) * n_hosts / n if n else 0
    strength = min(MOST_STRENGTH, max(LEAST_STRENGTH, mean * (1 - mean) / spread - 1)) if spread > 0 else MOST_STRENGTH
    shrunk = lambda total, count, to: (F.col(total) + strength * to) / (F.col(count) + strength)
    priors = paths.join(hosts, F.col("host").eqNullSafe(F.col("above"))).select(
        F.col("host").alias("at_host"), F.col("path").alias("at_path"), _bounded(shrunk("sum", "n", shrunk("host_sum", "host_n", F.lit(mean)))).alias("site_prior"))
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path")))
    evidence = reduce(Column.__add__, [_logit(F.col("own")), _logit(F.col("site_prior")), -_logit(_bounded(F.lit(mean)))])
    return joined.withColumn("score", 1 / (1 + F.exp(-evidence))).select(
        F.col("key").alias(key), "mark", F.col("own").alias("document_score"), "site_prior", "score",
        (F.col("score") >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, with the source as host and the language section as path."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
                          F.col("source"), F.col("lang")).drop("mark")
