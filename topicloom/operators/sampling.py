"""Exact stratified splits and folds.

Rows are ordered by a seeded hash (lower-case hex MD5 of '<seed>:<id>'), so
membership depends only on the seed and the id, never on partitioning. Class
quotas use integer arithmetic: the test set has ceil(f n) rows, shared by
largest remainder with ties to the smaller label. Ranks within a class come
from :func:`rank_within_groups`, which never puts a whole class into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.operators.sequence import rank_within_groups


def seeded_hash(id_col: Column | str, seed: int = 42) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def class_quotas(counts: DataFrame, fraction: Fraction, label: str = "label", n: str = "n_c") -> DataFrame:
    """label, quota: ceil(fraction * total) rows shared by largest remainder.

    ``counts`` has one row per class (label, n_c), so the windows here run over
    the handful of classes only.
    """
    p, q = fraction.numerator, fraction.denominator
    whole = Window.partitionBy()
    total = F.sum(n).over(whole)
    c = counts.select(label, n, total.cast("long").alias("_tot"))
    # ceil(total * p / q) and floor(t * n_c / total), exact in integers
    c = c.withColumn("_t", F.expr(f"(_tot * {p} + {q - 1}) div {q}"))
    c = c.withColumn("_num", F.col("_t") * F.col(n))
    c = (c.withColumn("_base", F.expr("_num div _tot"))
         .withColumn("_rem", F.col("_num") - F.col("_base") * F.col("_tot")))
    c = c.withColumn("_short", F.col("_t") - F.sum("_base").over(whole))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    c = c.withColumn("_extra", (F.row_number().over(order) <= F.col("_short")).cast("long"))
    return c.select(label, (F.col("_base") + F.col("_extra")).alias("quota"))


def hash_ranks(df: DataFrame, id_col: str, label: str = "label", seed: int = 42) -> DataFrame:
    """Adds _h (seeded hash) and _rank (1-based rank in hash order within label)."""
    h = df.withColumn("_h", seeded_hash(id_col, seed))
    return rank_within_groups(h, label, "_h", id_col, "_rank")


def stratified_split(df: DataFrame, id_col: str = "doc_id", label: str = "label",
                     test_fraction: Fraction = Fraction(1, 5), seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test') and ``_rank`` / ``_q_test`` helpers."""
    ranked = hash_ranks(df, id_col, label, seed)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    quotas = class_quotas(counts, test_fraction, label).withColumnRenamed("quota", "_q_test")
    out = ranked.join(F.broadcast(quotas), label)
    return out.withColumn("split", F.when(F.col("_rank") <= F.col("_q_test"), "test").otherwise("train"))


def three_way_split(df: DataFrame, id_col: str = "doc_id", label: str = "label",
                    test_fraction: Fraction = Fraction(1, 5), val_fraction: Fraction = Fraction(1, 8),
                    seed: int = 42) -> DataFrame:
    """Test as in :func:`stratified_split`; validation is the next quota of the
    remaining rows in the same hash order."""
    s = stratified_split(df, id_col, label, test_fraction, seed)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_all"))
    tq = class_quotas(df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c")), test_fraction, label)
    rest = counts.join(tq, label).select(label, (F.col("n_all") - F.col("quota")).alias("n_c"))
    vq = class_quotas(rest, val_fraction, label).withColumnRenamed("quota", "_q_val")
    s = s.join(F.broadcast(vq), label)
    in_val = (F.col("_rank") > F.col("_q_test")) & (F.col("_rank") <= F.col("_q_test") + F.col("_q_val"))
    return s.withColumn("split", F.when(F.col("split") == "test", "test")
                        .when(in_val, "val").otherwise("train"))


def stratified_folds(split: DataFrame, k: int = 5) -> DataFrame:
    """Fold of each training row: (rank among the class's training rows - 1) mod k.

    Test rows come first in hash order, so a training row's rank among
    training rows is its overall rank minus the class's test quota.
    """
    return with_folds(split, k).where(F.col("split") == "train")


def with_folds(split: DataFrame, k: int = 5) -> DataFrame:
    """All rows with their ``fold`` as in :func:`stratified_folds`; NULL for rows outside training."""
    fold = ((F.col("_rank") - F.col("_q_test") - 1) % k).cast("int")
    return split.withColumn("fold", F.when(F.col("split") == "train", fold))
