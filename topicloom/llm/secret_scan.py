"""Secrets in texts, told apart from copied examples by who has them.

Three patterns give the certain finds. Any other long string of mixed letters and digits is a
candidate. The hashes of all values are counted over the whole corpus by distinct owners and
repositories: a value that several owners or many repositories have is a copied example, one that a single owner has in
few places looks live. Copies of a whole text count once, so copying a document doesn't turn its secrets into
examples. Live-looking candidates are added to the finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.spans import match_spans
from topicloom.sources import storage

# Kind: pattern, group that holds the value, and its least length.
PATTERNS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{16}"
FOUND = "array<struct<start int, end int, value string>>"


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(s.value) >= least)


def _spans_of(text: Column) -> dict[str, Column]:
    """Matches of every pattern whose value is long enough, and the candidates."""
    spans = {k: _long_enough(match_spans(text, p, g), least) for k, (p, g, least) in PATTERNS.items()}
    return spans | {"other": match_spans(text, CANDIDATE)}


def _of_kind(spans: str | Column, kind: str, rank: int) -> Column:
    """The spans with their kind, its rank among spans that start together, and the hash of the value."""
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"),
                                                 F.lit(kind).alias("kind"), F.xxhash64(s.value).alias("value")))


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, key: str = "doc_id", text: str = "text",
                 max_owners: int = 1, max_repositories: int = 3) -> DataFrame:
    """Secrets of every whole text.

    Returns ``key``; ``n_assign``, ``n_access`` and ``n_hex``, the finds by pattern; ``base_sha256``, the digest of
    their list; ``spans``, all finds as kind:start:end by start, with live-looking candidates as kind ``other``; and
    ``n_live`` and ``n_copied``, how many distinct values of the text look live or copied. Live ones have at most ``max_owners`` owners
    and ``max_repositories`` repositories among different texts. Places are in code points, the end exclusive. A NULL text counts as empty; NULL owners are one owner; equal rows come back as often as they came in.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
                       F.xxhash64(body).alias("mark"), F.when(body.rlike(ANY), body).alias("text"))
    found = rows.select("key", "owner", "repository", "mark", *[
        F.when(F.col("text").isNotNull(), spans).otherwise(F.array().cast(FOUND)).alias(k) for k, spans in _spans_of(F.col("text")).items()])
    base = F.concat(*[_of_kind(k, k, i) for i, k in enumerate(PATTERNS)])
    found = storage.materialize(found.select("key", "owner", "repository", "mark", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                                             F.array_sort(base).alias("base"), "other"), "found")
    free = F.filter("other", lambda o: ~F.exists("base", lambda b: (b.start < o.end) & (o.start < b.end)))
    more = _of_kind(free, "other", len(PATTERNS))
    values = found.select("key", "mark", "owner", "repository", F.explode(F.concat("base", more)).alias("span")).select(
        "key", "mark", "owner", "repository", "span", F.col("span.value").alias("value"))
    first = F.min(F.struct("owner", "repository")).alias("first")
    texts = values.groupBy("value", "mark").agg(first).select("value", "first.owner", "first.repository")
    owners = texts.groupBy("value", "owner").agg(F.lit(1).alias("n")).groupBy("value").agg(F.count("*").alias("owners"))
    repositories = texts.groupBy("value", "repository").agg(F.lit(1).alias("n")).groupBy("value").agg(F.count("*").alias("repositories"))
    known = owners.join(repositories, "value").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    judged = values.select("key", "mark", "value", "span").distinct().join(known, "value").groupBy("key", "mark").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == "other"), F.col("span"))).alias("added"),
        F.size(F.collect_set(F.when(F.col("live"), F.col("value")))).alias("n_live"),
        F.size(F.collect_set(F.when(~F.col("live"), F.col("value")))).alias("n_copied"),
        F.max("repositories").alias("most_copies")).withColumnsRenamed({"key": "its_key", "mark": "its_mark"})
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    joined = found.join(judged, F.col("key").eqNullSafe(F.col("its_key")) & (F.col("mark") == F.col("its_mark")), "left")
    everything = F.array_sort(F.concat("base", F.coalesce("added", F.filter("base", lambda s: F.lit(False)))))
    return joined.select(F.col("key").alias(key), *[f"n_{k}" for k in PATTERNS], F.sha2(listed("base"), 256).alias("base_sha256"),
                         listed(everything).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live"),
                         F.coalesce("n_copied", F.lit(0)).alias("n_copied"), F.coalesce("most_copies", F.lit(0)).alias("most_copies"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents; the source counts as owner and the document as repository."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), F.col("source"), F.col("doc_id"))
