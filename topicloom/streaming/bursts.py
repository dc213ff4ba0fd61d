"""Topics that suddenly get far more news than usual, from a stream of feed polls.

Each micro-batch adds its polls to an article store of its own and counts the articles that are new there by topic and by the
hour in which they were published. Hours are all that the sliding windows need, so what the stream keeps
is small, and the windows are worked out from it whenever they are asked for.

An article counts only if it was published within ``LATEST`` hours before the poll that brought it. Whether it does depends
on these two times alone and not on the batch it came in, so results are the same for any cut into batches. Articles that
don't count are set aside with the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions import dates
from topicloom.operators import corpus as cp
from topicloom.operators import ingest as ig
from topicloom.plans import corpus, labelling
from topicloom.plans import feeds as feed_jobs
from topicloom.sources import feeds as fd
from topicloom.sources import storage
from topicloom.streaming import feeds as fs

LATEST = 48
# A topic bursts with at least so many articles in a day, and so many times as many as on a usual day.
LEAST, TIMES = 5, 2
HOURS_SCHEMA = "hour timestamp, topic string, n bigint, batch_id bigint"


def topics_by_rubric(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """A function that gives articles (with the columns of the store) their id and topic, by rubric and keyword rules."""
    dictionary, stopwords = corpus.dictionary(spark, data_dir), corpus.stopwords(spark, data_dir)

    def topics(articles: DataFrame) -> DataFrame:
        clean = cp.clean_corpus(articles, dictionary, stopwords)
        return labelling.overridden_corpus(spark, data_dir, clean).select(F.col("doc_id").alias("id"), "topic")

    return topics


def count_status(moment: str, fetched_at: str, latest: int = LATEST):
    """'counted', or why an article published at ``moment`` and brought at ``fetched_at`` is set aside."""
    late = F.col(moment) < F.col(fetched_at) - F.expr(f"interval {latest} hours")
    return (F.when(F.col(moment).isNull(), "undated").when(F.col(moment) > F.col(fetched_at), "future")
            .when(late, "late").otherwise("counted"))


def topic_count_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, topics: Callable[[DataFrame], DataFrame],
                       latest: int = LATEST, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Count new articles by hour and topic under ``out``/hours; those set aside go to ``out``/aside."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        _, parsed = feed_jobs.parse_polls(batch)
        new = fs.stored_by_batch(s, out + "/store", out + "/marks", batch_id, lambda: feed_jobs.merge_items(s, batch, out + "/store", parsed))
        brought = ig.first_per_key(fd.rss_rows(parsed), "link", feed_jobs.ARRIVAL, []).select("link", "fetched_at")
        dated = new.join(brought, "link").select("id", dates.published_moment("published").alias("moment"), "fetched_at")
        known = storage.materialize(dated.join(topics(new), "id").withColumn("status", count_status("moment", "fetched_at", latest)), "articles")
        known.where("status <> 'counted'").select("id", "topic", "moment", "status").write.mode("overwrite").parquet(f"{out}/aside/batch_id={batch_id}")
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("moment") / 3600) * 3600)
        (known.where("status = 'counted'").groupBy(hour.alias("hour"), "topic").agg(F.count("*").alias("n"))
         .write.mode("overwrite").parquet(f"{out}/hours/batch_id={batch_id}"))

    return fs.run_available(fs.poll_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint)


def burst_windows(hours: DataFrame, least: int = LEAST, times: float = TIMES) -> DataFrame:
    """Articles per topic in the day from every full hour on, beside the daily mean of the seven days before."""
    # An hour's articles lie in the windows that begin up to 23 hours before it, and in the week before those that begin later.
    start = lambda first, last: F.explode(F.expr(f"sequence(hour + interval {first} hours, hour + interval {last} hours, interval 1 hour)")).alias("window_start")
    day = hours.select("topic", "n", start(-23, 0)).groupBy("topic", "window_start").agg(F.sum("n").alias("n"))
    before = hours.select("topic", "n", start(1, 7 * 24)).groupBy("topic", "window_start").agg((F.sum("n") / 7).alias("usual"))
    both = day.join(before, ["topic", "window_start"], "left").fillna(0.0, ["usual"])
    return both.select("window_start", "topic", "n", "usual", ((F.col("n") >= least) & (F.col("n") >= times * F.col("usual"))).alias("burst"))


def topic_bursts(spark: SparkSession, out: str) -> DataFrame:
    """The windows of all articles that the stream writing to ``out`` has counted so far."""
    return burst_windows(spark.read.schema(HOURS_SCHEMA).parquet(out + "/hours"))
