"""Scans of the engine's input tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows carry long texts or raw payloads: every row costs regular
# expressions, XML parsing and explodes, so their scans must use all cores.
HEAVY_TABLES = frozenset({"news_archive", "feed_polls"})


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster runs tasks
    at once (a small file with few row groups) over that many partitions.

    A large table already scans as many partitions and is left alone, so the
    extra shuffle is only ever paid on small inputs. Column pruning and
    filters still reach the scan below the exchange.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; heavy tables are spread over all cores."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in HEAVY_TABLES else df


def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection id, title, description, category of the stored archive."""
    return read_table(spark, data_dir, "news_archive").select("id", "title", "description", "category")
