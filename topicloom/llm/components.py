"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.sources import storage


def _to_smallest(links: DataFrame, above_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them and the node itself.

    ``above_only``: only neighbours above the node are moved, else only those below it
    and the node. The smallest neighbour comes from an aggregate that sums up before the
    shuffle, so a node with very many links isn't gathered in one place.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if above_only else both.filter("b < a")
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = seen.join(least, "a")
    if above_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (a, b).

    Alternating large-star and small-star steps: the number of rounds grows with the
    logarithm of the longest chain. Every round is written to the shared folder, so a
    lost executor costs one round at most. Links with a NULL end are ignored; an empty
    table gives an empty result.
    """
    links = storage.materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = storage.materialize(_to_smallest(_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
