"""Alerts for feeds that have brought nothing new for a day, from a stream of feed polls.

A feed shows a sign of life when a readable poll holds a link that no earlier one had. The stream keeps the time at
which each feed's links were first seen; everything else follows from these times. After each micro-batch the spells without a sign of life
are worked out up to the latest poll of any feed, and those that have just become long enough raise an alert, while the
feed is still quiet. So feeds that are never polled or always fail are noticed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.sources import feeds as fd
from topicloom.streaming import feeds as fs

HOURS = 24
LINK_SCHEMA = "feed_url string, link string, at timestamp, batch_id bigint"
CLOCK_SCHEMA = "first timestamp, last timestamp, batch_id bigint"
ALERT_SCHEMA = "feed_url string, quiet_since timestamp, alert_at timestamp, batch_id bigint"


def quiet_spells(feeds: DataFrame, signs: DataFrame, clock: DataFrame, hours: int = HOURS) -> DataFrame:
    """Spells of at least ``hours`` between the signs of life (``feed_url``, ``at``) of each of ``feeds``.

    ``clock`` holds the ``first`` and ``last`` time of the stream, between which spells begin and end. ``resumed_at`` is NULL
    for a feed that is still quiet.
    """
    known = feeds.select("feed_url").distinct()
    starts = known.join(signs, "feed_url").select("feed_url", "at").union(known.join(clock).select("feed_url", "first")).distinct()
    resumed = F.lead("at").over(Window.partitionBy("feed_url").orderBy("at"))
    spells = starts.withColumn("resumed_at", resumed).join(clock)
    alert_at = F.col("at") + F.expr(f"interval {hours} hours")
    return spells.where(F.coalesce("resumed_at", "last") >= alert_at).select("feed_url", F.col("at").alias("quiet_since"), alert_at.alias("alert_at"), "resumed_at")


def _spells_so_far(spark: SparkSession, feeds: DataFrame, out: str, hours: int) -> DataFrame:
    first_seen = spark.read.schema(LINK_SCHEMA).parquet(out + "/links").groupBy("feed_url", "link").agg(F.min("at").alias("at"))
    clock = spark.read.schema(CLOCK_SCHEMA).parquet(out + "/clock").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return quiet_spells(feeds, first_seen, clock, hours)


def silence_stream(spark: SparkSession, landing_dir: str, feeds: DataFrame, out: str, checkpoint: str, hours: int = HOURS,
                   max_files_per_trigger: int = 1) -> StreamingQuery:
    """Watch ``feeds`` (``feed_url``) and write each alert once to ``out``/alerts, also across restarts and replays."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s, mine = batch.sparkSession, f"batch_id={batch_id}"
        batch.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).write.mode("overwrite").parquet(f"{out}/clock/{mine}")
        # Only complete documents of successful polls have entries here.
        entries = fd.feed_entries(batch.where("ok")).where("link <> ''").join(batch.select("poll_id", F.col("fetched_at").alias("at")), "poll_id")
        seen = entries.groupBy("feed_url", "link").agg(F.min("at").alias("at"))
        known = fs.read_or_none(s, out + "/links", LINK_SCHEMA)
        if known is not None:  # a link seen before is kept again only if this batch brings an earlier time
            before = known.where(F.col("batch_id") < batch_id).select("feed_url", "link", F.col("at").alias("_at"))
            seen = seen.join(before.groupBy("feed_url", "link").agg(F.min("_at").alias("_at")), ["feed_url", "link"], "left")
            seen = seen.where("_at is null or at < _at").drop("_at")
        seen.write.mode("overwrite").parquet(f"{out}/links/{mine}")
        alerts = _spells_so_far(s, feeds, out, hours).drop("resumed_at")
        raised = fs.read_or_none(s, out + "/alerts", ALERT_SCHEMA)
        if raised is not None:
            alerts = alerts.join(raised.where(F.col("batch_id") < batch_id), ["feed_url", "quiet_since"], "left_anti")
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/{mine}")

    return fs.run_available(fs.poll_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint)


def silent_feeds(spark: SparkSession, feeds: DataFrame, out: str, hours: int = HOURS) -> DataFrame:
    """All alerts raised so far by the stream that writes to ``out``, with the time at which the feed resumed."""
    raised = spark.read.schema(ALERT_SCHEMA).parquet(out + "/alerts").drop("batch_id")
    resumed = _spells_so_far(spark, feeds, out, hours).select("feed_url", "quiet_since", "resumed_at")
    return raised.join(resumed, ["feed_url", "quiet_since"])
