"""Feed jobs: poll scans, item extraction, ingest into the article store, feed
state, and the topic search over the newest entries.

Reads ``feed_polls`` (raw payloads), ``feed_list`` and, for scoring, the
archive tables the centroid model is fitted on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions import dates
from topicloom.functions import text as tx
from topicloom.functions.html import html_to_text
from topicloom.operators import corpus as cp
from topicloom.operators import ingest as ig
from topicloom.operators import search as se
from topicloom.operators.labels import dedup_first
from topicloom.plans import corpus, persistence
from topicloom.sources import feeds as fd
from topicloom.sources import storage, stores
from topicloom.sources.tables import read_table

ARRIVAL = ["fetched_at", "poll_id", "item_pos"]

# Reference SQL (DuckDB dialect) for the poll scan: checksum and size of each
# landed body with its list position; tests compare the job with it.
POLL_CHECKSUMS_SQL = """
SELECT p.poll_id, p.feed_url, coalesce(l.feed_pos, p.feed_pos) AS feed_pos, p.fetched_at, p.ok,
       md5(p.content) AS checksum, octet_length(p.content) AS n_bytes
FROM feed_polls p LEFT JOIN feed_list l ON p.feed_url = l.feed_url
"""
ARCHIVE_COLUMNS = ["id", "title", "link", "published", "description", "category", "source"]


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_polls")


def feed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_list")


# ---- scans and extraction ------------------------------------------------

def feed_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.snapshot_scan(polls(spark, data_dir), feed_list(spark, data_dir))


def rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.rss_items(polls(spark, data_dir)).drop("fetched_at", "feed_url")


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_entries(polls(spark, data_dir))


def rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.rejected(polls(spark, data_dir))


def html_description(spark: SparkSession, data_dir: str) -> DataFrame:
    e = fd.feed_entries(polls(spark, data_dir))
    return e.select("poll_id", "entry_pos", html_to_text("description").alias("description"))


def dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """First item per exact link over all polls, in arrival order."""
    items = fd.rss_items(polls(spark, data_dir))
    firsts = ig.first_per_key(items, "link", ARRIVAL, ["title", "source"])
    return firsts.select("poll_id", "item_pos", "link", "title", "source")


def feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """New articles one ingest of each active feed's latest ok poll would add."""
    fl = feed_list(spark, data_dir).where(F.col("active")).select("feed_pos", "feed_url")
    p = polls(spark, data_dir).where(F.col("ok"))
    latest = p.groupBy("feed_url").agg(F.max(F.struct("fetched_at", "poll_id"))["poll_id"].alias("poll_id"))
    items = fd.rss_items(polls(spark, data_dir)).join(latest, ["feed_url", "poll_id"], "left_semi")
    items = items.join(F.broadcast(fl), "feed_url")
    first = items.groupBy("link").agg(F.min(F.struct("feed_pos", "item_pos")).alias("_f"))
    flagged = items.join(first, "link").withColumn(
        "_new", (F.col("_f.feed_pos") == F.col("feed_pos")) & (F.col("_f.item_pos") == F.col("item_pos")))
    counts = flagged.groupBy("feed_pos").agg(F.count(F.lit(1)).alias("n_items"),
                                             F.count_if("_new").alias("n_new"))
    return (fl.join(counts, "feed_pos", "left")
            .select("feed_pos", "feed_url", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")))


# ---- ingest --------------------------------------------------------------

def parse_polls(poll_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified bodies, parsed fragments) of a set of polls. The fragments,
    the costly part (XML parsing of every item), are written once to the
    shared folder, so the store merge and the quarantine both read them."""
    bodies = fd.classify_bodies(poll_rows)
    parsed = storage.materialize(fd.parse_fragments(fd.item_fragments(bodies)), "parsed_items")
    return bodies, parsed


def merge_items(spark: SparkSession, poll_rows: DataFrame, store_path: str,
                parsed: DataFrame | None = None) -> DataFrame:
    """Merge the RSS items of ``poll_rows`` (or of their ``parsed`` fragments)
    into the store; returns the appended rows."""
    items = fd.rss_rows(parsed) if parsed is not None else fd.rss_items(poll_rows)
    return ig.merge(spark, store_path, items, "link", ARRIVAL, ARCHIVE_COLUMNS)


def ingest_polls(spark: SparkSession, poll_rows: DataFrame, store_path: str, quarantine_path: str,
                 quarantine_mode: str = "append") -> DataFrame:
    """Merge the RSS items of ``poll_rows`` into the store; quarantine what could
    not be read, each poll, item and reason once however often it is ingested.
    Returns the appended rows. Payloads are parsed once."""
    bodies, parsed = parse_polls(poll_rows)
    rejects = fd.rejected_rows(bodies, parsed)
    known = ig.read_store(spark, quarantine_path, rejects.schema) if quarantine_mode == "append" else None
    if known is not None:
        old = known.select(*[F.col(c).alias(f"_old_{c}") for c in ("poll_id", "item_pos", "reason")])
        rejects = rejects.join(old, (F.col("poll_id") == F.col("_old_poll_id")) & F.col("item_pos").eqNullSafe(F.col("_old_item_pos"))
                               & (F.col("reason") == F.col("_old_reason")), "left_anti")
    rejects.write.mode(quarantine_mode).parquet(quarantine_path)
    return merge_items(spark, poll_rows, store_path, parsed)


def new_items_per_feed(appended: DataFrame) -> DataFrame:
    return appended.groupBy("source").agg(F.count(F.lit(1)).alias("n_new"))


def ingest_feed_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landed polls into a fresh article store; returns the store."""
    out = out_dir or storage.new_folder(spark, "article_store")
    p = polls(spark, data_dir)
    appended = ingest_polls(spark, p, out + "/store", out + "/quarantine")
    new_items_per_feed(appended).write.mode("append").json(out + "/log")
    return spark.read.schema(ig.STORE_SCHEMA).parquet(out + "/store")


def insert_if_absent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the archive into an empty store twice; links already stored are
    never inserted again and stored rows never change."""
    out = out_dir or storage.new_folder(spark, "archive_store")
    schema = ("store_id bigint, link string, title string, published string, description string, "
              "category string, source string, archive_id bigint")
    a = corpus.archive(spark, data_dir)
    rows = ig.null_text_as_empty(a, ["link", "title", "published", "description", "category", "source"])
    rows = rows.withColumnRenamed("id", "archive_id")
    cols = ["store_id", "link", "title", "published", "description", "category", "source", "archive_id"]
    for _ in range(2):
        ig.merge(spark, out, rows, "link", ["archive_id"], cols, id_col="store_id", schema=schema)
    return spark.read.schema(schema).parquet(out)


# ---- feed state ----------------------------------------------------------

def feed_snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which poll's entries each poll serves. Every body is decoded once, and only its status is kept."""
    return se.snapshot_state(storage.materialize(fd.poll_status(polls(spark, data_dir)), "poll_status"))


# ---- serving -------------------------------------------------------------

def entries_with_text(entries: DataFrame) -> DataFrame:
    """Entries with the HTML description turned into readable text."""
    return entries.withColumn("description", html_to_text("description"))


def preprocess_entries(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Serving text profile: title + ' ' + readable description, cleaned and
    lemmatised, stop words kept. Adds ``processed``."""
    keyed = entries.withColumn("doc_id", F.struct("poll_id", "entry_pos"))
    text = tx.compose_text("title", "description")
    return cp.preprocess(keyed, "doc_id", dictionary, [], text, carry=entries.columns, out="processed").drop("doc_id")


def preprocess_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    e = entries_with_text(fd.feed_entries(polls(spark, data_dir)))
    return preprocess_entries(e, corpus.dictionary(spark, data_dir)).select("poll_id", "entry_pos", "processed")


def period_filter(spark: SparkSession, data_dir: str, days: int | None = None,
                  as_of: dt.datetime = se.DEFAULT_AS_OF) -> DataFrame:
    e = fd.feed_entries(polls(spark, data_dir)).withColumn("datetime", dates.parse_published("published"))
    return se.period_filter(e, "datetime", days, as_of).select("poll_id", "entry_pos", "datetime")


def require_content(spark: SparkSession, data_dir: str) -> DataFrame:
    e = entries_with_text(fd.feed_entries(polls(spark, data_dir)))
    return se.require_content(e).select("poll_id", "entry_pos", "title", "description")


def saved_model_scorer(spark: SparkSession, data_dir: str, models_dir: str, name: str):
    """A function that adds prediction and confidence_score to an entries DataFrame,
    using the model saved as ``name`` under ``models_dir``."""
    stores.find_model(spark, models_dir, name)  # an unknown name fails here, before any work
    dictionary = storage.materialize(corpus.dictionary(spark, data_dir), "lemma_dictionary")

    def score(entries: DataFrame) -> DataFrame:
        processed = storage.materialize(preprocess_entries(entries, dictionary), "processed")
        keyed = processed.withColumn("doc_id", F.struct("poll_id", "entry_pos"))
        scored = persistence.score_with_model(spark, models_dir, name, keyed, text="processed")
        return keyed.join(scored.withColumnRenamed("confidence", "confidence_score"), "doc_id").drop("doc_id")

    return score


def serving_scorer(spark: SparkSession, data_dir: str):
    """Fit and save the centroid model on the archive, then score with it; every
    call (one per micro-batch in a stream) reads the saved model."""
    models_dir = storage.new_folder(spark, "models")
    persistence.save_centroid_model(spark, data_dir, models_dir)
    return saved_model_scorer(spark, data_dir, models_dir, "centroid")


def score_entries(spark: SparkSession, data_dir: str, entries: DataFrame) -> DataFrame:
    """Adds prediction and confidence_score from the centroid model fitted on
    the archive; each entry is scored once."""
    return serving_scorer(spark, data_dir)(entries)


def confident_topic_filter(spark: SparkSession, data_dir: str, target: int = 0,
                           threshold: float = 0.4) -> DataFrame:
    e = entries_with_text(fd.feed_entries(polls(spark, data_dir)))
    s = score_entries(spark, data_dir, e)
    return se.confident(s, target, threshold).select("poll_id", "entry_pos", "prediction", "confidence_score")


def _cards(spark, data_dir, entries, target, threshold) -> DataFrame:
    s = score_entries(spark, data_dir, entries)
    s = se.confident(s, target, threshold)
    return se.result_cards(s.withColumn("datetime", dates.parse_published("published")))


def result_cards(spark: SparkSession, data_dir: str, target: int = 0, threshold: float = 0.4) -> DataFrame:
    e = entries_with_text(fd.feed_entries(polls(spark, data_dir)))
    return se.one_card_each(_cards(spark, data_dir, e, target, threshold)).select(*se.CARD_COLUMNS, "display_date")


def latest_served_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each active feed serves at its latest poll, with feed_pos."""
    # Whatever a feed's latest poll brought, it serves the last good one up to then.
    fl = feed_list(spark, data_dir).where(F.col("active")).select("feed_url", "feed_pos")
    good = fd.poll_status(polls(spark, data_dir)).where("good")
    last = good.groupBy("feed_url").agg(F.max(F.struct("fetched_at", "poll_id"))["poll_id"].alias("poll_id"))
    served = storage.materialize(last.join(fl, "feed_url").select("poll_id", "feed_pos"), "served_polls")
    return fd.feed_entries(polls(spark, data_dir).join(served.select("poll_id"), "poll_id", "left_semi")).join(served, "poll_id")


def topic_search(spark: SparkSession, data_dir: str, target: int = 0, days: int | None = None,
                 as_of: dt.datetime = se.DEFAULT_AS_OF, threshold: float = 0.4, limit: int = 20,
                 models_dir: str | None = None, model: str = "centroid") -> DataFrame:
    """Newest entries confidently about topic ``target`` within the period, by the
    model saved as ``model`` under ``models_dir``; without a folder, by a centroid
    model fitted on the archive."""
    score = saved_model_scorer(spark, data_dir, models_dir, model) if models_dir else serving_scorer(spark, data_dir)
    e = latest_served_entries(spark, data_dir).withColumn("datetime", dates.parse_published("published"))
    e = se.period_filter(e, "datetime", days, as_of)
    e = se.require_content(entries_with_text(e))
    s = se.confident(score(e), target, threshold)
    return se.newest_cards(se.result_cards(s), limit)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The article store at ``path``."""
    return spark.read.schema(ig.STORE_SCHEMA).parquet(path)
