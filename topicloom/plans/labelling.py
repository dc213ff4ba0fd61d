"""Labelling jobs: rubric normalisation, taxonomy mapping, keyword overrides,
label ids, text dedup, the funnel and the labelled corpus.

Order of steps (so a keyword cannot rescue an unmapped row and ids are fixed
before dedup): normalise -> drop blocked -> map -> keyword rules -> label ids
-> keep the first row per identical text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions import text as tx
from topicloom.operators import labels as lb
from topicloom.operators.bounded import broadcast_if_small, collect_bounded
from topicloom.plans import corpus
from topicloom.sources import csv_io, storage
from topicloom.sources.tables import read_table

LABELLED_SCHEMA = "doc_id bigint, lemmatized_text string, category_clean string, label int"

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# rubric steps; tests compare the jobs with it.
NORMALISED_RUBRICS_SQL = r"""
SELECT id, trim(regexp_replace(lower(coalesce(category, 'nan')), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS rubric
FROM news_archive
"""

UNBLOCKED_RUBRICS_SQL = f"""
SELECT r.id, r.rubric FROM ({NORMALISED_RUBRICS_SQL}) r
WHERE r.rubric NOT IN (SELECT rubric FROM rubric_blocklist)
"""

MAPPED_RUBRICS_SQL = f"""
SELECT r.id, r.rubric, t.topic FROM ({UNBLOCKED_RUBRICS_SQL}) r JOIN rubric_topics t ON r.rubric = t.rubric
"""

UNMAPPED_RUBRICS_SQL = f"""
SELECT r.rubric, count(*) AS n, min(r.id) AS first_id FROM ({UNBLOCKED_RUBRICS_SQL}) r
WHERE r.rubric NOT IN (SELECT rubric FROM rubric_topics)
GROUP BY r.rubric
"""


def _rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.archive(spark, data_dir).select("id", tx.normalize_rubric("category").alias("rubric"))


def _blocklist(spark, data_dir):
    return read_table(spark, data_dir, "rubric_blocklist")


def _taxonomy(spark, data_dir):
    return read_table(spark, data_dir, "rubric_topics")


def _rules(spark, data_dir):
    return lb.load_rules(read_table(spark, data_dir, "keyword_rules"))


def normalize_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rubrics(spark, data_dir)


def drop_blocked_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.drop_blocked(_rubrics(spark, data_dir), _blocklist(spark, data_dir)).select("id", "rubric")


def map_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = lb.drop_blocked(_rubrics(spark, data_dir), _blocklist(spark, data_dir))
    return lb.map_rubrics(kept, _taxonomy(spark, data_dir)).select("id", "rubric", "topic")


def unmapped_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.unmapped_rubrics(_rubrics(spark, data_dir), _blocklist(spark, data_dir),
                               _taxonomy(spark, data_dir))


def mapped_corpus(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean corpus rows that survive the blocklist and the taxonomy:
    doc_id, lemmatized_text, rubric, topic (before keyword rules)."""
    clean = corpus.clean_corpus(spark, data_dir) if clean is None else clean
    c = clean.withColumn("rubric", tx.normalize_rubric("category"))
    kept = lb.drop_blocked(c, _blocklist(spark, data_dir))
    return lb.map_rubrics(kept, _taxonomy(spark, data_dir)).select("doc_id", "lemmatized_text", "rubric", "topic")


def overridden_corpus(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Mapped corpus after keyword rules: adds matched_rule, topic overwritten."""
    return lb.apply_keyword_rules(mapped_corpus(spark, data_dir, clean), _rules(spark, data_dir), "lemmatized_text")


def with_topics(spark: SparkSession, data_dir: str, clean: DataFrame) -> DataFrame:
    """All rows of the clean corpus with the topic of :func:`overridden_corpus`, NULL for those it drops."""
    topics = lb.drop_blocked(_taxonomy(spark, data_dir), _blocklist(spark, data_dir)).select("rubric", F.col("topic").alias("_mapped"))
    c = clean.withColumn("rubric", tx.normalize_rubric("category")).join(broadcast_if_small(topics), "rubric", "left")
    ruled = lb.apply_keyword_rules(c.withColumn("topic", F.col("_mapped")), _rules(spark, data_dir), "lemmatized_text")
    return ruled.select("doc_id", "lemmatized_text", "category", F.when(F.col("_mapped").isNotNull(), F.col("topic")).alias("topic"))


def keyword_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return overridden_corpus(spark, data_dir).select(F.col("doc_id").alias("id"), "topic", "matched_rule")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.encode_labels(overridden_corpus(spark, data_dir), "topic", "doc_id")


def dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = lb.dedup_first(overridden_corpus(spark, data_dir), "lemmatized_text", "doc_id", ["topic"],
                       count_as="n_copies")
    return d.select(F.col("doc_id").alias("id"), "lemmatized_text", "topic", "n_copies")


@dataclass
class Corpora:
    """The written corpora of one job, so that every step reads them instead of
    cleaning and lemmatising the archive again."""
    clean: DataFrame      # doc_id, lemmatized_text, category
    labelled: DataFrame   # doc_id, lemmatized_text, category_clean, label
    label_map: DataFrame  # topic, label, first_id


def build_corpora(spark: SparkSession, data_dir: str) -> Corpora:
    """Clean and label the archive, with one pass over its texts.

    Articles that labelling drops are written beside the others, without a topic."""
    written = storage.materialize(with_topics(spark, data_dir, corpus.clean_corpus(spark, data_dir)), "clean")
    clean, over = written.drop("topic"), written.where(F.col("topic").isNotNull())
    label_map = storage.materialize(lb.encode_labels(over, "topic", "doc_id"), "label_map")
    dedup = lb.dedup_first(lb.attach_labels(over, label_map), "lemmatized_text", "doc_id", ["topic", "label"])
    labelled = dedup.select("doc_id", "lemmatized_text", F.col("topic").alias("category_clean"),
                            F.col("label").cast("int").alias("label"))
    return Corpora(clean, storage.materialize(labelled, "labelled"), label_map)


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, lemmatized_text, category_clean, label."""
    return build_corpora(spark, data_dir).labelled


def label_funnel(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Row counts through the labelling job, computed in one aggregate pass."""
    rules = _rules(spark, data_dir)
    clean = corpus.clean_corpus(spark, data_dir) if clean is None else clean
    c = clean.withColumn("rubric", tx.normalize_rubric("category"))
    blocked = _blocklist(spark, data_dir).select("rubric").distinct().withColumn("_blocked", F.lit(True))
    tax = _taxonomy(spark, data_dir).select("rubric", F.lit(True).alias("_mapped"))
    f = (c.join(broadcast_if_small(blocked), "rubric", "left")
         .join(broadcast_if_small(tax), "rubric", "left"))
    not_blocked = F.col("_blocked").isNull()
    mapped = not_blocked & F.col("_mapped").isNotNull()
    aggs = [F.count(F.lit(1)).alias("s0"), F.count_if(not_blocked).alias("s1"), F.count_if(mapped).alias("s2")]
    for i, (pos, _, kws) in enumerate(rules):
        aggs.append(F.count_if(mapped & lb.rule_match(F.col("lemmatized_text"), kws)).alias(f"r{i}"))
    aggs.append(F.count_distinct(F.when(mapped, F.col("lemmatized_text"))).alias("dd"))
    stages = ([(0, "loaded", "s0"), (1, "not_blocked", "s1"), (2, "mapped", "s2")]
              + [(3 + i, f"rule_{pos}", f"r{i}") for i, (pos, _, _) in enumerate(rules)]
              + [(3 + len(rules), "deduplicated", "dd")])
    row = f.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(p).alias("stage_pos"), F.lit(s).alias("stage"),
                             F.col(c).cast("long").alias("n")) for p, s, c in stages])
    return row.select(F.explode(arr).alias("s")).select("s.stage_pos", "s.stage", "s.n")


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    g = labelled_corpus(spark, data_dir).groupBy(F.col("category_clean").alias("topic"), "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "label", "n")


def save_label_map(label_dim: DataFrame, path: str) -> str:
    """Write the label map as one JSON object from label id text to topic."""
    rows = collect_bounded(label_dim.select("label", "topic"), lb.MAX_TOPICS, "label map")
    body = json.dumps({str(r[0]): r[1] for r in sorted(rows)}, ensure_ascii=False)
    spark = label_dim.sparkSession
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def load_label_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved label map back as (label int, topic string)."""
    raw = spark.read.text(path)
    m = raw.select(F.from_json("value", "map<string,string>").alias("m"))
    return m.select(F.explode("m").alias("k", "topic")).select(F.col("k").cast("int").alias("label"), "topic")


def label_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole labelling job: writes the labelled corpus as CSV with the label map
    beside it, logs the funnel, and returns the corpus read back."""
    out = out_dir or storage.new_folder(spark, "labelled_corpus")
    c = build_corpora(spark, data_dir)
    csv_io.write_csv(c.labelled, out + "/corpus")
    save_label_map(c.label_map, out + "/label_map")
    label_funnel(spark, data_dir, c.clean).write.mode("errorifexists").json(out + "/funnel")
    return csv_io.read_csv(spark, out + "/corpus", LABELLED_SCHEMA, required=("lemmatized_text", "label"))
