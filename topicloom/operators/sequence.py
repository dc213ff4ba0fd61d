"""Distributed row numbering in a total order.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. These helpers number rows 1, 2, ... in a given order without that
bottleneck: rows are range-partitioned on the order key, each task numbers its
own rows, and a small table of per-partition counts (one row per partition)
turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.sources import storage

_LOCAL_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, order: list[Column | str], name: str, start: int = 1,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``.

    ``order`` must be a unique key of ``df``; then the numbering does not depend
    on how the input was partitioned and is recomputed identically after a
    lost task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Written once: two reads of the range exchange could sample different bounds,
    # and the offsets would then not fit the local numbers.
    ranged = storage.materialize(df.repartitionByRange(n, *cols)
                                 .sortWithinPartitions(*cols)
                                 .withColumn("_seq_mono", F.monotonically_increasing_id()), "numbered")
    counts = (ranged.groupBy(F.shiftright("_seq_mono", 33).alias("_seq_part"))
              .agg(F.count(F.lit(1)).alias("_seq_cnt")))
    offsets = counts.select(
        "_seq_part",
        (F.sum("_seq_cnt").over(Window.orderBy("_seq_part")) - F.col("_seq_cnt")).alias("_seq_off"))
    out = ranged.join(F.broadcast(offsets),
                      F.shiftright(ranged["_seq_mono"], 33) == offsets["_seq_part"])
    return (out.withColumn(name, F.col("_seq_off") + F.col("_seq_mono").bitwiseAND(F.lit(_LOCAL_MASK))
                           + F.lit(start))
            .drop("_seq_mono", "_seq_part", "_seq_off"))


# Rows that one task sorts when ranks are given.
RANKED_ROWS = 50_000


def rank_within_groups(df: DataFrame, group: str, order_key: str, tiebreak: str, name: str,
                       prefix_len: int = 4, rows_per_task: int = RANKED_ROWS) -> DataFrame:
    """Rank rows from 1 within each ``group`` by the hex string ``order_key``.

    A plain window per group would put a whole class into one task. Here the
    window runs per (group, first ``prefix_len`` hex digits of the key); a small
    table of bucket counts (at most groups x 16^prefix_len rows) supplies each
    bucket's offset, which gives exactly the same ranks in parallel. A table too large
    for the session's shuffle partitions is dealt into more of them, so that tasks don't grow with it.
    """
    b = df.withColumn("_rk_bucket", F.substring(order_key, 1, prefix_len))
    counts = b.groupBy(group, "_rk_bucket").agg(F.count(F.lit(1)).alias("_rk_cnt"))
    w = Window.partitionBy(group).orderBy("_rk_bucket")
    offsets = counts.select(group, "_rk_bucket",
                            (F.sum("_rk_cnt").over(w) - F.col("_rk_cnt")).alias("_rk_off"))
    tasks = df.count() // rows_per_task
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        b = b.repartition(tasks, group, "_rk_bucket")
    local = F.row_number().over(Window.partitionBy(group, "_rk_bucket").orderBy(order_key, tiebreak))
    ranked = b.withColumn("_rk_local", local)
    return (ranked.join(F.broadcast(offsets), [group, "_rk_bucket"])
            .withColumn(name, F.col("_rk_off") + F.col("_rk_local"))
            .drop("_rk_bucket", "_rk_off", "_rk_local"))
