"""Jobs that write and read back: corpora as CSV, metrics as JSON, the label
map, the index vocabulary and stored models; plus archive scoring and the
model comparison that use them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import evaluation as ev
from topicloom.operators import features as ft
from topicloom.operators import scoring as sc
from topicloom.plans import corpus, labelling, modelling, training
from topicloom.sources import csv_io, storage, stores
from topicloom.sources.tables import read_table

METRICS_SCHEMA = ", ".join(f"{m} double" for m in ev.METRICS)
LABELLED_READ_SCHEMA = "doc_id bigint, lemmatized_text string, label int"


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw, clean and labelled corpora as CSV; return the labelled
    corpus read back with its declared schema."""
    out = out_dir or storage.new_folder(spark, "corpora")
    csv_io.write_csv(corpus.archive(spark, data_dir), out + "/raw")
    c = labelling.build_corpora(spark, data_dir)
    csv_io.write_csv(c.clean, out + "/clean")
    csv_io.write_csv(c.labelled, out + "/labelled")
    return csv_io.read_csv(spark, out + "/labelled", labelling.LABELLED_SCHEMA,
                           required=("lemmatized_text", "label"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled corpus CSV back, requiring text and label columns."""
    out = storage.new_folder(spark, "corpora")
    csv_sink(spark, data_dir, out)
    return csv_io.read_csv(spark, out + "/labelled", LABELLED_READ_SCHEMA, required=("lemmatized_text", "label"))


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every topic of topic_ids through the saved label map."""
    out = storage.new_folder(spark, "label_map")
    labelling.save_label_map(labelling.build_corpora(spark, data_dir).label_map, out)
    saved = labelling.load_label_map(spark, out).select("topic", F.col("label").alias("label_id"))
    ids = read_table(spark, data_dir, "topic_ids").select("topic", F.col("label").alias("topic_ids_label"))
    return ids.join(F.broadcast(saved), "topic", "left").select("topic", "label_id", "topic_ids_label")


def vocab_store(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.new_folder(spark, "index_vocab")
    modelling.index_vocab(spark, data_dir).select("word", "idx").write.parquet(out)
    return spark.read.parquet(out)


def metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's unrounded metrics to results_<model>.json and its
    parameters to params_<model>.json, then read all metrics back by pattern."""
    out = storage.new_folder(spark, "metrics")
    params = {"centroid": {"scale": sc.CENTROID_SCALE, "max_features": modelling.MAX_FEATURES}}
    stores.save_metrics(modelling.all_metrics(spark, data_dir), out, params)
    return stores.load_metrics(spark, out, METRICS_SCHEMA).select("model", *ev.METRICS)


MODEL_PARTS = ["coefficients", "vocabulary", "label_map", "train_labels"]


def save_linear_model(spark: SparkSession, f: modelling.TfidfFeatures, coef: DataFrame, root: str, name: str) -> str:
    """Save a linear model over TF-IDF with its vocabulary and label map under ``name``."""
    return stores.save_table_model(spark, root, name, {
        "coefficients": coef, "vocabulary": f.vocab, "label_map": f.corpora.label_map.select("label", "topic"),
        "train_labels": f.train.select("label").distinct()})


def score_with_linear(spark: SparkSession, path: str, docs: DataFrame, text: str = "lemmatized_text") -> DataFrame:
    """Score ``docs`` (doc_id and ``text``) with the linear model saved at ``path``:
    doc_id, prediction, topic, confidence."""
    m = {part: spark.read.parquet(f"{path}/{part}") for part in MODEL_PARTS}
    vectors = ft.tfidf_vectors(ft.ngram_terms(docs, text=text), m["vocabulary"], modelling.MAX_FEATURES)
    scores = sc.linear_scores(vectors, m["coefficients"], sc.class_labels(m["train_labels"]), modelling.MAX_FEATURES)
    return modelling.with_topic(scores, m["label_map"])


def save_network(spark: SparkSession, net: training.TrainedNetwork, root: str, name: str) -> str:
    """Save a feed-forward network with its words, their vectors and the label map under ``name``."""
    return stores.save_table_model(spark, root, name, {
        "embeddings": net.embeddings, "label_map": net.label_map.select("label", "topic")}, "neural", net.model)


def score_with_network(spark: SparkSession, path: str, docs: DataFrame, text: str = "lemmatized_text") -> DataFrame:
    """Like :func:`score_with_linear`, with the network saved at ``path``."""
    embeddings = spark.read.parquet(f"{path}/embeddings")
    scored = PipelineModel.load(f"{path}/network").transform(training.pooled_vectors(docs, embeddings, text))
    p = scored.select("doc_id", F.transform(vector_to_array("probability"), lambda p: F.log(F.greatest(p, F.lit(1e-300)))).alias("scores"))
    return modelling.with_topic(p, spark.read.parquet(f"{path}/label_map"))


def score_with_trees(spark: SparkSession, path: str, docs: DataFrame, text: str = "lemmatized_text") -> DataFrame:
    """Like :func:`score_with_linear`, with the boosted trees saved at ``path``."""
    scored = PipelineModel.load(f"{path}/network").transform(docs.select("doc_id", F.col(text).alias("lemmatized_text")))
    return modelling.with_topic(scored.select("doc_id", vector_to_array("rawPrediction").alias("scores")), spark.read.parquet(f"{path}/label_map"))


SCORERS = {"classical": score_with_linear, "neural": score_with_network, "trees": score_with_trees}


def score_with_model(spark: SparkSession, root: str, name: str, docs: DataFrame,
                     text: str = "lemmatized_text") -> DataFrame:
    """Score ``docs`` with the model of any family saved as ``name`` under ``root``:
    doc_id, prediction, topic, confidence. An unknown name raises ``KeyError``."""
    found = stores.find_model(spark, root, name)
    return SCORERS[found["family"]](spark, found["path"], docs, text)


def save_centroid_model(spark: SparkSession, data_dir: str, root: str, name: str = "centroid") -> modelling.TfidfFeatures:
    """Fit and save the centroid model; returns the features it was fitted on."""
    f = modelling.tfidf_features(spark, data_dir)
    save_linear_model(spark, f, modelling.fit_centroids(f), root, name)
    return f


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the centroid model by name, reload it by name and score the
    labelled corpus with it."""
    root = storage.new_folder(spark, "models")
    labelled = save_centroid_model(spark, data_dir, root).corpora.labelled
    scored = score_with_model(spark, root, "centroid", labelled)
    return scored.join(labelled.select("doc_id", "label"), "doc_id").select("doc_id", "label", "prediction")


def score_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every archived article with the stored centroid model and write
    the scores as a table."""
    out = out_dir or storage.new_folder(spark, "archive_scores")
    clean = save_centroid_model(spark, data_dir, out + "/models").corpora.clean
    scored = score_with_model(spark, out + "/models", "centroid", clean)
    scored.select(F.col("doc_id").alias("id"), "prediction", "topic", "confidence").write.parquet(out + "/scores")
    return spark.read.parquet(out + "/scores")


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of the centroid, majority and rubric models with the best
    marked; writes the best model's class report and confusion matrix and the
    centroid model's top terms beside it."""
    out = out_dir or storage.new_folder(spark, "comparison")
    scored = modelling.centroid_scores(spark, data_dir)
    sets = modelling.model_test_sets(spark, data_dir, scored)
    board = None
    for name in sorted(sets):
        m = ev.summary_metrics(sets[name], name)
        board = m if board is None else board.unionByName(m)
    board = ev.mark_best(ev.leaderboard(board))
    board.write.parquet(out + "/leaderboard")
    board = spark.read.parquet(out + "/leaderboard")
    best = board.where("best").select("model").first()[0]
    ev.class_report(sets[best]).write.parquet(out + "/class_report")
    ev.confusion_matrix(sets[best]).write.parquet(out + "/confusion_matrix")
    modelling.top_terms(scored).write.parquet(out + "/top_terms")
    return board.select("model", *ev.METRICS, "best")
