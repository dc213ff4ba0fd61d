"""Publishing bursts of each source, from a stream of articles.

A session is a run of articles of one source in which each follows the one before by at most ``GAP`` minutes. Articles may
arrive in any order and months late, and a late one can join two sessions, so no watermark closes
them. Each micro-batch instead merges its articles into a table of sessions, one version per batch. A batch
that is replayed starts from the version before it and writes the same one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions import dates
from topicloom.operators import ingest as ig
from topicloom.streaming import feeds as fs

GAP = 60
ARTICLE_SCHEMA = "id bigint, title string, link string, published string, description string, category string, source string"
SESSION_SCHEMA = "source string, started_at timestamp, ended_at timestamp, n bigint"
STORED = ["id", "title", "link", "published", "description", "category", "source"]


def single_sessions(articles: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions of dated articles (``source``, ``moment``) within slots as long as the gap.

    Two articles of one slot are always close enough. So a source has at most one row per slot however much it
    publishes, and the rows are summed up before they are shuffled.
    """
    slot = F.floor(F.unix_seconds("moment") / (60 * gap))
    return articles.groupBy("source", slot.alias("slot")).agg(
        F.min("moment").alias("started_at"), F.max("moment").alias("ended_at"), F.count("*").alias("n")).drop("slot")


def merge_sessions(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """Join the sessions of each source that overlap or follow each other within ``gap`` minutes."""
    order = Window.partitionBy("source").orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started_at") <= so_far + F.expr(f"interval {gap} minutes"), 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("source", "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n")).drop("_session")


def session_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, gap: int = GAP,
                   max_files_per_trigger: int = 1) -> StreamingQuery:
    """Store the landed articles by link, first id wins, and keep the sessions of the stored and dated ones under ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = ig.null_text_as_empty(batch, STORED[1:]).withColumnRenamed("id", "_landed")
        new = fs.stored_by_batch(s, out + "/store", out + "/marks", batch_id, lambda: ig.merge(s, out + "/store", rows, "link", ["_landed"], STORED))
        parts = single_sessions(new.select("source", dates.published_moment("published").alias("moment")).where("moment is not null"), gap)
        if batch_id > 0:
            parts = parts.unionByName(s.read.schema(SESSION_SCHEMA).parquet(f"{out}/sessions/v={batch_id - 1}"))
        merge_sessions(parts, gap).write.mode("overwrite").parquet(f"{out}/sessions/v={batch_id}")

    articles = spark.readStream.schema(ARTICLE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    return fs.run_available(articles, handle, checkpoint)


def publishing_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions after the last batch of the stream that writes to ``out``."""
    versions = spark.read.schema(SESSION_SCHEMA + ", v int").parquet(out + "/sessions")
    return versions.where(F.col("v") == versions.agg(F.max("v")).scalar()).drop("v")
