"""Training jobs: tuned linear models and boosted trees on TF-IDF vectors, and a
feed-forward network on pooled word vectors with early stopping.

Features are computed once per job and materialised in the shared checkpoint
folder; every fit then reads them. Models are MLlib estimators, so each
optimiser step is a distributed aggregate; only coefficients (classes x capped
vocabulary) and metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import evaluation as ev
from topicloom.operators import features as ft
from topicloom.operators import linear_solver as ls
from topicloom.operators import models as md
from topicloom.operators import sampling as sp
from topicloom.operators import scoring as sc
from topicloom.operators import tuning
from topicloom.plans import labelling, modelling
from topicloom.sources import storage, stores
from topicloom.sources.tables import read_table

EPOCHS = 20
PATIENCE = 3
MIN_DELTA = 1e-4


def tfidf_vectors(spark: SparkSession, data_dir: str):
    """(features, vectorizer, data): data has doc_id, label (double), split,
    fold (training rows; NULL otherwise) and ``features``."""
    f = modelling.tfidf_features(spark, data_dir)
    return f, *vectors_of(f)


def vectors_of(f: modelling.TfidfFeatures):
    """(vectorizer, data) as in :func:`tfidf_vectors` for features that are there."""
    vec = md.tfidf_vectorizer(f.vocab)
    data = vec.transform(sp.with_folds(f.docs)).select("doc_id", F.col("label").cast("double").alias("label"), "split",
                                      "fold", "features")
    return vec, storage.materialize(data)


def _train(data: DataFrame) -> DataFrame:
    return data.where(F.col("split") == "train")


def _macro_f1(scored: DataFrame) -> float:
    m = ev.summary_metrics(scored.select(F.col("label").cast("int").alias("label"),
                                         F.col("prediction").cast("int").alias("prediction")), "m")
    return float(m.select("macro_f1").first()[0])


def train_logreg(spark: SparkSession, data_dir: str, c: float = 5.0) -> DataFrame:
    """Coefficients (label, idx, coef; intercepts with idx NULL) of the
    multinomial model fitted on the training rows for ``c``."""
    f = modelling.tfidf_features(spark, data_dir)
    return fit_coefficients(f, training_rows(f), "logistic", c)


def fit_coefficients(f: modelling.TfidfFeatures, rows: DataFrame, loss: str, c: float) -> DataFrame:
    """label, idx, coef (intercepts with idx NULL) of the linear model of the :func:`training_rows`."""
    spark, labels = rows.sparkSession, sc.class_labels(f.train)
    at = {label: i for i, label in enumerate(labels)}  # classes without rows have no coefficients
    place = F.create_map(*[F.lit(x) for pair in at.items() for x in pair])
    w = ls.fit_linear(rows.withColumn("label", place[F.col("label")]), len(labels), f.vocab.count(), c, loss, gtol=1e-7)
    names = F.array(*[F.lit(label) for label in labels])
    return storage.materialize(ls.coefficient_rows(spark, w).withColumn("label", names[F.col("label")]), "coefficients")


def most_probable(model, rows: DataFrame, labels: list[int]) -> DataFrame:
    """``rows`` with prediction, the most probable of the training ``labels``, and confidence."""
    p = model.transform(rows).drop("prediction").withColumn("_p", vector_to_array("probability"))
    known = F.array(*[F.struct(F.col("_p")[k].alias("p"), F.lit(-k).alias("k")) for k in sorted(labels)])
    return (p.withColumn("_best", F.array_max(known))
            .withColumn("prediction", -F.col("_best.k")).withColumn("confidence", F.col("_best.p")).drop("_p", "_best"))


def class_weight_column(train: DataFrame) -> DataFrame:
    """Adds ``weight`` = n / (K x n_c)."""
    c = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1))).scalar()
    k = train.agg(F.count_distinct("label")).scalar()
    w = c.select("label", (total / (k * F.col("_nc"))).alias("weight"))
    return train.join(F.broadcast(w), "label")


def svm_rows(spark: SparkSession, data_dir: str, weighted: bool = False):
    """(rows, n_features, labels): materialised sparse training rows of the
    TF-IDF features, row weights balanced by class when ``weighted``."""
    f = modelling.tfidf_features(spark, data_dir)
    rows = training_rows(f, weighted)
    return rows, f.vocab.count(), sc.class_labels(f.train)


def training_rows(f: modelling.TfidfFeatures, weighted: bool = False) -> DataFrame:
    """Stored sparse training rows with their fold."""
    train = f.vectors.where(F.col("split") == "train")
    train = class_weight_column(train) if weighted else train.withColumn("weight", F.lit(1.0))
    rows = train.select("label", F.col("weight").alias("w"), "fold", "idx", "val")
    return storage.materialize(rows.repartition(f.docs.sparkSession.sparkContext.defaultParallelism), "training_rows")


def train_svm(spark: SparkSession, data_dir: str, c: float = 1.0, weighted: bool = False) -> DataFrame:
    """One-vs-rest squared-hinge SVM coefficients (label, idx, coef; the bias
    has idx NULL) fitted on the training rows for ``c``, optionally with
    balanced class weights."""
    rows, n_features, labels = svm_rows(spark, data_dir, weighted)
    wmat = ls.fit_linear(rows, max(labels) + 1, n_features, c)
    return ls.coefficient_rows(spark, wmat).where(F.col("label").isin(labels))


@dataclass
class TunedModel:
    """A linear model refitted with the setting that won the cross-validation."""

    scores: DataFrame  # c, balanced, mean_f1
    params: dict
    coefficients: DataFrame


def tune(f: modelling.TfidfFeatures, rows: DataFrame, loss: str, grid: list[float], balanced: tuple[bool, ...] = (False,)) -> TunedModel:
    """Choose C, and whether classes are balanced, by mean macro-F1 over the folds of ``rows``; then refit on all of them.

    Ties go to the smaller C, then to unweighted rows.
    """
    folds = tuning.cross_validate(rows, grid, loss, f.vocab.count(), balanced)
    scores = storage.materialize(folds.groupBy("c", "balanced").agg(F.avg("macro_f1").alias("mean_f1")), "tuning")
    best = scores.orderBy(F.desc("mean_f1"), "c", "balanced").first()
    if best.balanced:
        rows = storage.materialize(class_weight_column(rows.drop("w")).withColumnRenamed("weight", "w"), "training_rows")
    coefficients = fit_coefficients(f, rows, loss, best.c)
    params = {"C": best.c} | ({"class_weight": "balanced" if best.balanced else None} if len(balanced) > 1 else {})
    return TunedModel(scores, params, coefficients)


def grid_search(spark: SparkSession, data_dir: str, grid: list[float] = md.C_GRID, out_dir: str | None = None) -> DataFrame:
    """Mean 5-fold macro-F1 of logistic regression per C; refits the best C on
    all training rows and saves the model and its parameters."""
    out = out_dir or storage.new_folder(spark, "grid_search")
    f = modelling.tfidf_features(spark, data_dir)
    tuned = tune(f, training_rows(f), "logistic", grid)
    save_tuned(spark, f, tuned, out, "lr")
    return tuned.scores.select("c", "mean_f1", (F.col("c") == tuned.params["C"]).alias("best"))


def save_tuned(spark: SparkSession, f: modelling.TfidfFeatures, tuned: TunedModel, out: str, name: str) -> None:
    """Save the model under ``out``/models, and its parameters and test metrics as JSON under ``out``/metrics."""
    from topicloom.plans import persistence

    persistence.save_linear_model(spark, f, tuned.coefficients, out + "/models", name)
    stores.save_metrics(_linear_test_metrics(f, tuned.coefficients, name), out + "/metrics", {name: tuned.params})


def _evaluate(model, data: DataFrame, name: str) -> DataFrame:
    test = model.transform(data.where(F.col("split") == "test"))
    return ev.summary_metrics(test.select(F.col("label").cast("int").alias("label"),
                                          F.col("prediction").cast("int").alias("prediction")), name)


# Rows that one task takes in each of the many short steps of a fit.
ROWS_PER_PARTITION = 20_000


def in_few_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``ROWS_PER_PARTITION``, so that small tables aren't dealt out over many tasks."""
    return rows.coalesce(max(1, rows.count() // ROWS_PER_PARTITION))


# Depth 5 allows 32 leaves, the closest to a cap of 31; MLlib's trees have no such cap of their own.
TREE_ROUNDS, TREE_DEPTH = 50, 5


def train_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = TREE_ROUNDS, depth: int = TREE_DEPTH) -> DataFrame:
    """One-vs-rest boosted trees (rate 0.1, 63 bins, 0.7 of the features per
    split) on TF-IDF, fitted on the training rows; returns its test metrics."""
    _, _, data = tfidf_vectors(spark, data_dir)
    model = md.fit_boosted_trees(in_few_partitions(_train(data)), rounds=rounds, depth=depth)
    return _evaluate(model, data, "boosted_trees")


def _linear_test_metrics(f, coef: DataFrame, name: str) -> DataFrame:
    test = f.vectors.where(F.col("split") == "test").select("label", "idx", "val")
    scores = sc.linear_scores(test, coef, sc.class_labels(f.train), modelling.MAX_FEATURES)
    return ev.summary_metrics(scores.select("label", sc.argmax_label("scores").alias("prediction")), name)


def train_baseline_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, grid: list[float] = md.C_GRID,
                          tree_rounds: int = 20, tree_depth: int = TREE_DEPTH) -> DataFrame:
    """Whole training job: split, fit TF-IDF once on the training rows, tune
    logistic regression (C) and the squared-hinge SVM (C, class weighting) by
    5-fold macro-F1, fit boosted trees, evaluate all three on the test rows and
    save models, best parameters and metrics. Returns both, read back from the saved files."""
    out = out_dir or storage.new_folder(spark, "baseline_models")
    f = modelling.tfidf_features(spark, data_dir)
    rows = training_rows(f)
    save_tuned(spark, f, tune(f, rows, "logistic", grid), out, "lr")
    save_tuned(spark, f, tune(f, rows, "squared_hinge", grid, (False, True)), out, "svm")

    vectorizer, data = vectors_of(f)
    trees = md.fit_boosted_trees(in_few_partitions(_train(data)), rounds=tree_rounds, depth=tree_depth)
    stores.save_table_model(spark, out + "/models", "trees", {"label_map": f.corpora.label_map.select("label", "topic")}, "trees",
                            PipelineModel(stages=[vectorizer, trees]))
    stores.save_metrics(_evaluate(trees, data, "trees"), out + "/metrics", {"trees": {"rounds": tree_rounds, "depth": tree_depth}})
    metrics = stores.load_metrics(spark, out + "/metrics", ", ".join(f"{m} double" for m in ev.METRICS))
    return metrics.select("model", *ev.METRICS).join(stores.load_params(spark, out + "/metrics"), "model")


# ---- feed-forward network ----------------------------------------------------

def pooled_vectors(docs: DataFrame, embeddings: DataFrame, text: str = "lemmatized_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns to ``keep`` and ``features``: the mean word vector of each text."""
    dim = len(embeddings.select("vector").first()[0])
    ids = ft.encode_sequences(docs, embeddings, text=text, max_len=modelling.MAX_LEN, keep=keep)
    return ft.mean_pool(ids, embeddings, dim, modelling.MAX_LEN).select("doc_id", *keep, array_to_vector("pooled").alias("features"))


def pooled_features(spark: SparkSession, data_dir: str, seed: int = 42, corpus: DataFrame | None = None):
    """(data, embeddings, n_classes): data has doc_id, label, split and pooled ``features``."""
    docs, vocab = modelling._sequence_parts(spark, data_dir, corpus)
    dim = modelling._vector_dim(spark, data_dir)
    vectors = ft.parse_word_vectors(read_table(spark, data_dir, "wordvec_lines"))
    emb = storage.materialize(ft.embedding_table(vocab, vectors, dim, seed), "embeddings")
    labelled = docs.withColumn("label", F.col("label").cast("double"))
    data = storage.materialize(pooled_vectors(labelled, emb, keep=("label", "split")))
    n_classes = int(docs.agg(F.max("label")).first()[0]) + 1
    return data, emb, n_classes


# Optimiser steps between two looks at the validation rows.
STEPS_PER_EPOCH = 10


def early_stopping_history(data: DataFrame, dim: int, n_classes: int, epochs: int = EPOCHS,
                           patience: int = PATIENCE, min_delta: float = MIN_DELTA, seed: int = 42):
    """Train epoch by epoch on standardised inputs, each epoch ``STEPS_PER_EPOCH``
    optimiser steps from where the last one ended; stop after
    ``patience`` epochs without a validation macro-F1 gain above ``min_delta``
    and restore the best. The best score starts at 0 and moves only on a
    qualifying gain. Returns (history rows, restored model)."""
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "val")
    # Pooled vectors are short, and sigmoid layers hardly tell them apart unscaled.
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(train)
    # Every epoch reads these rows; only what the network takes is kept at hand.
    train, val = (scaler.transform(part).select("label", "scaled").persist() for part in (train, val))
    best_f1, best_epoch, best_model, waited = 0.0, None, None, 0
    weights, history, model = None, [], None
    for epoch in range(1, epochs + 1):
        model = md.fit_feedforward(train, dim, n_classes, max_iter=STEPS_PER_EPOCH, seed=seed,
                                   initial_weights=weights, features_col="scaled")
        weights = model.weights
        f1 = _macro_f1(model.transform(val))
        improved = f1 > best_f1 + min_delta
        if improved:
            best_f1, best_epoch, best_model, waited = f1, epoch, model, 0
        else:
            waited += 1
        history.append((epoch, f1, improved))
        if waited >= patience:
            break
    train.unpersist()
    val.unpersist()
    return history, best_epoch, PipelineModel(stages=[scaler, best_model or model])


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    data, emb, k = pooled_features(spark, data_dir)
    history, best_epoch, _ = early_stopping_history(data, len(emb.select("vector").first()[0]), k)
    return spark.createDataFrame([(e, f, imp, e == best_epoch) for e, f, imp in history],
                                 "epoch int, val_macro_f1 double, improved boolean, restored boolean")


@dataclass
class TrainedNetwork:
    model: PipelineModel
    embeddings: DataFrame  # idx, word, pretrained, vector
    label_map: DataFrame   # topic, label
    data: DataFrame        # doc_id, label, split, features


def fit_network(spark: SparkSession, data_dir: str, corpora: labelling.Corpora | None = None) -> TrainedNetwork:
    """The early-stopped network over pooled word vectors, with a 70/10/20 split."""
    corpora = corpora or labelling.build_corpora(spark, data_dir)
    data, emb, k = pooled_features(spark, data_dir, corpus=corpora.labelled)
    _, _, model = early_stopping_history(data, len(emb.select("vector").first()[0]), k)
    return TrainedNetwork(model, emb, corpora.label_map, data)


def train_feedforward_net(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the network, save it by the name 'fnn' and return its test metrics."""
    from topicloom.plans import persistence

    out = out_dir or storage.new_folder(spark, "feedforward")
    net = fit_network(spark, data_dir)
    persistence.save_network(spark, net, out + "/models", "fnn")
    m = _evaluate(net.model, net.data, "fnn")
    m.write.json(out + "/metrics.json")
    return spark.read.json(out + "/metrics.json").select("model", *ev.METRICS)
