"""Labelling: rubric normalisation, blocklist, taxonomy mapping, keyword rules,
label ids and text dedup.

Rubric tables, rules and label maps are small dimension tables; they are
broadcast (after a size check) or folded into expressions. The two operations
keyed by data values, label ids and text dedup, are aggregations, so a hot key
(one topic or one text holding a third of the rows) is pre-aggregated on the
map side instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions import text as tx
from topicloom.operators.bounded import broadcast_if_small, collect_bounded

MAX_RULES = 10_000
MAX_TOPICS = 100_000


def normalize_rubrics(df: DataFrame, category: str = "category", out: str = "rubric") -> DataFrame:
    return df.withColumn(out, tx.normalize_rubric(category))


def drop_blocked(df: DataFrame, blocklist: DataFrame, rubric: str = "rubric") -> DataFrame:
    """Rows whose normalised rubric is not on the blocklist (exact match)."""
    blocked = blocklist.select(F.col("rubric").alias(rubric)).distinct()
    return df.join(broadcast_if_small(blocked), rubric, "left_anti")


def map_rubrics(df: DataFrame, rubric_topics: DataFrame, rubric: str = "rubric",
                topic: str = "topic") -> DataFrame:
    """Exact lookup of rubric to topic; rows without a mapping are dropped."""
    m = rubric_topics.select(F.col("rubric").alias(rubric), F.col("topic").alias(topic))
    return df.join(broadcast_if_small(m), rubric, "inner")


def unmapped_rubrics(df: DataFrame, blocklist: DataFrame, rubric_topics: DataFrame,
                     rubric: str = "rubric", order: str = "id") -> DataFrame:
    """Rubrics neither blocked nor mapped, with article counts and first id."""
    rest = drop_blocked(df, blocklist, rubric)
    rest = rest.join(broadcast_if_small(rubric_topics.select(F.col("rubric").alias(rubric))),
                     rubric, "left_anti")
    return rest.groupBy(rubric).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first_id"))


def load_rules(rules: DataFrame) -> list[tuple[int, str, list[str]]]:
    """Keyword rules as (rule_pos, topic, keywords), in application order."""
    rows = collect_bounded(rules.select("rule_pos", "topic", "keywords"), MAX_RULES, "keyword rules")
    return sorted((int(r[0]), r[1], [k for k in (r[2] or []) if k]) for r in rows)


def rule_match(text: Column, keywords: list[str]) -> Column:
    """True when any keyword occurs in the text, case-insensitively, also inside
    other words. NULL text never matches."""
    return _contains_any(F.lower(text), keywords)


def _contains_any(low: Column, keywords: list[str]) -> Column:
    if not keywords:
        return F.lit(False)
    hit = reduce(lambda a, b: a | b, [F.contains(low, F.lit(k.lower())) for k in keywords])
    return F.coalesce(hit, F.lit(False))


def apply_keyword_rules(df: DataFrame, rules: list[tuple[int, str, list[str]]], text: str,
                        topic: str = "topic", matched: str = "matched_rule") -> DataFrame:
    """Each matching rule overwrites the topic, in rule order: the last match wins."""
    # A column of its own, so that a text is lower-cased once and not for every keyword.
    df = df.withColumn("_kw_low", F.lower(text))
    topic_expr = F.col(topic)
    matched_expr = F.lit(None).cast("int")
    for pos, rule_topic, kws in rules:
        m = _contains_any(F.col("_kw_low"), kws)
        topic_expr = F.when(m, F.lit(rule_topic)).otherwise(topic_expr)
        matched_expr = F.when(m, F.lit(pos)).otherwise(matched_expr)
    return df.withColumns({topic: topic_expr, matched: matched_expr}).drop("_kw_low")


def encode_labels(df: DataFrame, topic: str = "topic", order: str = "id") -> DataFrame:
    """Label ids 0, 1, ... for topics in order of first appearance: topic, label, first_id.

    The aggregate leaves one row per topic, so the final numbering window is
    over the (small) set of topics only.
    """
    first = df.groupBy(topic).agg(F.min(order).alias("first_id"))
    w = Window.orderBy("first_id", topic)
    return first.select(topic, (F.row_number().over(w) - 1).cast("int").alias("label"), "first_id")


def attach_labels(df: DataFrame, label_dim: DataFrame, topic: str = "topic") -> DataFrame:
    return df.join(broadcast_if_small(label_dim.select(topic, "label"), MAX_TOPICS), topic, "inner")


def dedup_first(df: DataFrame, key: str, order: str, keep: list[str], count_as: str | None = None) -> DataFrame:
    """Keep the row with the smallest ``order`` per exact ``key`` value.

    An aggregate (min of a struct led by ``order``) rather than a window, so
    the map side collapses copies of a hot key before the shuffle.
    """
    fields = [order] + [c for c in keep if c not in (order, key)]
    aggs = [F.min(F.struct(*fields)).alias("_dd_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(key).agg(*aggs)
    cols = [F.col("_dd_first")[c].alias(c) for c in fields] + [key]
    if count_as:
        cols.append(count_as)
    return g.select(*cols)
