"""Jobs that watch the sources: edit histories, feed health, rubric mappings and
articles that arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions import dates
from topicloom.functions import text as tx
from topicloom.operators import features as ft
from topicloom.operators import ingest as ig
from topicloom.operators import scoring as sc
from topicloom.operators import search as se
from topicloom.operators.sequence import with_row_number
from topicloom.plans import corpus, feeds, modelling
from topicloom.sources import feeds as fd
from topicloom.sources import storage
from topicloom.sources.tables import read_table

# Reference SQL (DuckDB dialect, tables as views under their names); tests compare
# the jobs with it.
FEED_TOPIC_MIX_SQL = r"""
WITH stored AS (
    SELECT arg_min(coalesce(source, ''), id) AS source, arg_min(coalesce(category, ''), id) AS category
    FROM news_archive GROUP BY coalesce(link, '')),
rubrics AS (
    SELECT source, trim(regexp_replace(lower(category), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS rubric FROM stored),
known AS (
    SELECT r.source, CASE WHEN r.rubric IN (SELECT rubric FROM rubric_blocklist) THEN 'blocked'
                          WHEN t.topic IS NOT NULL THEN 'mapped' ELSE 'unmapped' END AS status, t.topic
    FROM rubrics r LEFT JOIN rubric_topics t ON r.rubric = t.rubric),
mix AS (
    SELECT source, status, CASE WHEN status = 'mapped' THEN topic END AS topic, count(*) AS n FROM known GROUP BY 1, 2, 3)
SELECT source, status, topic, n, n / sum(n) OVER (PARTITION BY source) AS share FROM mix
"""

LATE_ARRIVALS_SQL = f"""
WITH dated AS (
    SELECT id, published_at, row_number() OVER (ORDER BY id) AS pos, count(*) OVER () AS total
    FROM ({dates.PUBLISHED_AT_SQL}) WHERE published_at IS NOT NULL),
usual AS (
    SELECT a.id, any_value(a.published_at) AS published_at, quantile_disc(b.published_at, 0.5) AS usual_at
    FROM dated a JOIN dated b ON abs(a.pos - b.pos) <= least(50, a.pos - 1, a.total - a.pos) GROUP BY a.id)
SELECT id, source, published_at, usual_at, (epoch_us(usual_at) - epoch_us(published_at)) / 86400e6 AS lag_days
FROM usual JOIN news_archive USING (id) WHERE usual_at - published_at >= INTERVAL 7 DAY
"""


# ---- edit histories --------------------------------------------------------

def merge_equal_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring runs of equal wording within ``keys``; adds ``version``, from 1.

    A run has title, description, start and end (structs of fetched_at and poll_id) and n_polls."""
    order = Window.partitionBy(*keys).orderBy("start")
    same = (F.col("title").eqNullSafe(F.lag("title").over(order))
            & F.col("description").eqNullSafe(F.lag("description").over(order)))
    begins = (F.row_number().over(order) == 1) | ~same
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("version", F.sum("_begins").over(order).cast("int"))
    return numbered.groupBy(*keys, "version").agg(
        F.min_by("title", "start").alias("title"), F.min_by("description", "start").alias("description"),
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_polls").alias("n_polls"))


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wording (title and description) of each feed's articles, with the first
    and last poll that showed it.

    Runs are merged within a day, then across days, so that an article listed by
    every poll for years brings one row a day to the second window. Entries without
    a link are left out; of a link listed twice in a body the first entry counts."""
    polls = feeds.polls(spark, data_dir)
    entries = fd.feed_entries(polls).where(F.col("link") != "")
    firsts = entries.groupBy("poll_id", "feed_url", "link").agg(
        F.min(F.struct("entry_pos", "title", "description")).alias("_e"))
    at = F.struct("fetched_at", "poll_id")
    seen = firsts.join(polls.select("poll_id", "fetched_at"), "poll_id").select(
        "feed_url", "link", F.to_date("fetched_at").alias("_day"), "_e.title", "_e.description",
        at.alias("start"), at.alias("end"), F.lit(1).cast("long").alias("n_polls"))
    daily = merge_equal_runs(seen, ["feed_url", "link", "_day"])
    return merge_equal_runs(daily, ["feed_url", "link"]).select(
        "feed_url", "link", "version", "title", "description", F.col("start.fetched_at").alias("first_seen"),
        F.col("end.fetched_at").alias("last_seen"), "n_polls")


# ---- feed health -----------------------------------------------------------

def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed feed: its polls, how many failed, were unreadable or brought new
    bytes, its longest outage in polls, its last good poll and its stored articles."""
    status = storage.materialize(fd.poll_status(feeds.polls(spark, data_dir)), "poll_status")
    served = se.snapshot_state(status).drop("feed_url").join(
        status.select("poll_id", "feed_url", "fetched_at", "ok", "good"), "poll_id")
    # Polls that are not good serve the last good one, so an outage is what shares it.
    stretches = served.groupBy("feed_url", "served_poll_id").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & ~F.col("good")).alias("unreadable"),
        F.count_if(F.col("good") & ~F.col("from_cache")).alias("changed"),
        F.count_if(~F.col("good")).alias("outage"), F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("good_at"))
    counts = ["polls", "failed", "unreadable", "changed"]
    health = stretches.groupBy("feed_url").agg(
        *[F.sum(c).alias(c) for c in counts], F.max("outage").alias("longest_outage"), F.max("good_at").alias("last_good_at"))
    articles = feeds.ingest_feed_polls(spark, data_dir).groupBy(F.col("source").alias("feed_url")).agg(
        F.count(F.lit(1)).alias("articles"))
    joined = feeds.feed_list(spark, data_dir).join(health, "feed_url", "left").join(articles, "feed_url", "left")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select("feed_pos", "feed_url", "active", *[n(c) for c in counts], n("longest_outage"),
                         "last_good_at", n("articles"))


# ---- rubric mappings -------------------------------------------------------

def with_rubric_status(rows: DataFrame, spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Adds status ('blocked', 'mapped' or 'unmapped') of ``rubric`` and its mapped ``topic``."""
    blocked = read_table(spark, data_dir, "rubric_blocklist").select("rubric", F.lit(True).alias("_blocked")).distinct()
    mapped = read_table(spark, data_dir, "rubric_topics").select("rubric", F.col("topic").alias("_topic"))
    status = (F.when(F.col("_blocked"), "blocked").when(F.col("_topic").isNotNull(), "mapped").otherwise("unmapped"))
    return (rows.join(blocked, "rubric", "left").join(mapped, "rubric", "left").withColumn("status", status)
            .withColumn(topic, F.when(F.col("status") == "mapped", F.col("_topic"))).drop("_blocked", "_topic"))


def feed_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each mapped topic, and of blocked and unmapped rubrics, among each
    source's stored articles (the first per link)."""
    archive = ig.null_text_as_empty(corpus.archive(spark, data_dir), ["link", "category", "source"])
    stored = ig.first_per_key(archive, "link", ["id"], ["category", "source"])
    rubrics = stored.groupBy("source", tx.normalize_rubric("category").alias("rubric")).agg(F.count(F.lit(1)).alias("n"))
    mix = with_rubric_status(rubrics, spark, data_dir, "topic").groupBy("source", "status", "topic").agg(F.sum("n").alias("n"))
    return mix.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))


def suggest_rubric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rubric, the topic most of its articles' texts are classified as,
    beside the topic it is mapped to. Texts without a known term do not vote."""
    f = modelling.tfidf_features(spark, data_dir)
    vectors = ft.tfidf_vectors(ft.ngram_terms(f.corpora.clean), f.vocab, modelling.MAX_FEATURES)
    voters = vectors.where(F.size("idx") > 0)
    scores = sc.linear_scores(voters, modelling.fit_centroids(f), sc.class_labels(f.train), modelling.MAX_FEATURES)
    votes = scores.select("doc_id", sc.argmax_label("scores").alias("label"))
    rubrics = corpus.archive(spark, data_dir).select(F.col("id").alias("doc_id"), tx.normalize_rubric("category").alias("rubric"))
    counts = rubrics.join(votes, "doc_id", "left").groupBy("rubric", "label").agg(F.count(F.lit(1)).alias("n"))
    voted = F.when(F.col("label").isNotNull(), F.col("n"))
    best = counts.groupBy("rubric").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(voted), F.lit(0)).alias("votes"),
        F.max(F.when(F.col("label").isNotNull(), F.struct("n", (-F.col("label")).alias("k")))).alias("_best"))
    topics = f.corpora.label_map.select((-F.col("label").cast("int")).alias("_k"), F.col("topic").alias("suggested_topic"))
    named = best.withColumn("_k", F.col("_best.k")).join(topics, "_k", "left")
    return with_rubric_status(named, spark, data_dir, "mapped_topic").select(
        "rubric", "status", "mapped_topic", "n", "votes", "suggested_topic",
        F.try_divide(F.col("_best.n"), F.col("votes")).alias("share"))


# ---- late articles ---------------------------------------------------------

NEIGHBOURS = 50
# Rows handled by one window; each block also gets its neighbours' edge rows.
BLOCK_ROWS = 100_000


def days_between(earlier: str, later: str):
    """Days, fractions kept, between two wall-clock times."""
    gap = F.col(later) - F.col(earlier)
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    return part("DAY") + part("HOUR") / 24 + part("MINUTE") / 1440 + part("SECOND") / 86400


def late_arrivals(spark: SparkSession, data_dir: str, min_lag: float = 7.0, neighbours: int = NEIGHBOURS,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Archived articles dated at least ``min_lag`` days before the median date of
    the rows ingested around them (``neighbours`` on each side, fewer near the ends).

    Dated rows are numbered in order of ingestion and cut into blocks that overlap
    by the neighbourhood, so each block's medians are computed in a task of its own."""
    if min_lag <= 0:
        raise ValueError("min_lag must be above 0")
    dated = corpus.archive(spark, data_dir).select("id", "source", dates.parse_published("published").alias("published_at"))
    rows = with_row_number(dated.where(F.col("published_at").isNotNull()), ["id"], "_pos")
    total = rows.agg(F.count(F.lit(1))).scalar()
    block = lambda pos: F.floor(pos / block_rows)
    copies = rows.withColumn("_block", F.explode(F.sequence(block(F.col("_pos") - neighbours), block(F.col("_pos") + neighbours))))
    around = Window.partitionBy("_block").orderBy("_pos").rowsBetween(-neighbours, neighbours)
    k = F.least(F.lit(neighbours), F.col("_pos") - 1, total - F.col("_pos")).cast("int")
    start = F.least(F.lit(neighbours), F.col("_pos") - 1).cast("int") - F.col("_k") + 1
    near = (copies.withColumn("_near", F.collect_list("published_at").over(around))
            .where(F.col("_block") == block(F.col("_pos"))).withColumn("_k", k))
    usual = F.array_sort(F.slice("_near", start, 2 * F.col("_k") + 1))[F.col("_k")]
    return (near.withColumn("usual_at", usual).withColumn("lag_days", days_between("published_at", "usual_at"))
            .where(F.col("lag_days") >= min_lag).select("id", "source", "published_at", "usual_at", "lag_days"))
