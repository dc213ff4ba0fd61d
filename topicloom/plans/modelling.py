"""Splits, features, scoring and evaluation over the labelled corpus.

The linear model used for scoring here is the nearest-centroid model: for each
class, 10 x the mean TF-IDF vector of its training documents, no intercepts.
It needs no optimiser, so its scores, predictions and metrics are exact and
reproducible; trained models (see :mod:`topicloom.plans.training`) plug into
the same scoring and evaluation code through their coefficient tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.operators import evaluation as ev
from topicloom.operators import features as ft
from topicloom.operators import sampling as sp
from topicloom.operators import scoring as sc
from topicloom.plans import labelling
from topicloom.sources import storage
from topicloom.sources.tables import read_table

MAX_FEATURES = 10_000
MAX_LEN = 200


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.labelled_corpus(spark, data_dir)


def _split(spark, data_dir) -> DataFrame:
    """Labelled corpus with its 80/20 split, materialised once per job."""
    return storage.materialize(sp.stratified_split(labelled(spark, data_dir)))


# ---- splits --------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("doc_id", "label", "split")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.three_way_split(labelled(spark, data_dir)).select("doc_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_folds(_split(spark, data_dir)).select("doc_id", "label", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights n / (K x n_c) of the training rows."""
    train = _split(spark, data_dir).where(F.col("split") == "train")
    c = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    return c.select("label", "n", (F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))
                    .cast("double").alias("weight"))


# ---- TF-IDF --------------------------------------------------------------

@dataclass
class TfidfFeatures:
    """Everything the TF-IDF models share: split rows, terms, vocabulary, weights."""
    corpora: labelling.Corpora
    docs: DataFrame       # doc_id, lemmatized_text, label, split (and helpers)
    train: DataFrame      # doc_id, label of training rows
    vocab: DataFrame      # term, idx, df, idf
    vectors: DataFrame    # doc_id, label, split, fold (training rows; NULL otherwise), idx and val (arrays)


def tfidf_features(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> TfidfFeatures:
    corpora = labelling.build_corpora(spark, data_dir)
    return fit_features(corpora, storage.materialize(sp.stratified_split(corpora.labelled)), max_features)


def fit_vocabulary(train_terms: DataFrame, train: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    n_docs = train.agg(F.count(F.lit(1))).scalar()
    return storage.materialize(ft.tfidf_fit(train_terms, n_docs, max_features=max_features), "vocabulary")


def fit_features(corpora: labelling.Corpora, docs: DataFrame, max_features: int = MAX_FEATURES) -> TfidfFeatures:
    """TF-IDF of ``docs``, its vocabulary fitted on the rows whose split is 'train'."""
    train = docs.where(F.col("split") == "train")
    vocab = fit_vocabulary(ft.ngram_terms(train), train, max_features)
    terms = ft.ngram_terms(sp.with_folds(docs), keep=("label", "split", "fold"))
    return TfidfFeatures(corpora, docs, train.select("doc_id", "label"), vocab,
                         storage.materialize(ft.tfidf_vectors(terms, vocab, max_features), "vectors"))


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.term_counts(ft.ngram_terms(labelled(spark, data_dir)))


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_features(spark, data_dir).vocab


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.tfidf_rows(tfidf_features(spark, data_dir).vectors)


# ---- sequences and embeddings --------------------------------------------

def _sequence_parts(spark, data_dir, corpus: DataFrame | None = None):
    docs = storage.materialize(sp.three_way_split(labelled(spark, data_dir) if corpus is None else corpus))
    vocab = ft.index_vocab(docs.where(F.col("split") == "train"))
    return docs, vocab


def index_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sequence_parts(spark, data_dir)[1]


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, vocab = _sequence_parts(spark, data_dir)
    return ft.encode_sequences(docs, vocab, max_len=MAX_LEN)


def word_vector_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.parse_word_vectors(read_table(spark, data_dir, "wordvec_lines")).select("word", "vector")


def _vector_dim(spark, data_dir) -> int:
    lines = read_table(spark, data_dir, "wordvec_lines")
    return int(lines.where(F.col("line_no") == 0).select(F.split("line", " ")[1].cast("int")).first()[0])


def embedding_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    _, vocab = _sequence_parts(spark, data_dir)
    vectors = ft.parse_word_vectors(read_table(spark, data_dir, "wordvec_lines"))
    return ft.embedding_table(vocab, vectors, _vector_dim(spark, data_dir), seed)


def mean_pool(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    docs, vocab = _sequence_parts(spark, data_dir)
    dim = _vector_dim(spark, data_dir)
    vectors = ft.parse_word_vectors(read_table(spark, data_dir, "wordvec_lines"))
    emb = ft.embedding_table(vocab, vectors, dim, seed)
    return ft.mean_pool(ft.encode_sequences(docs, vocab, max_len=MAX_LEN), emb, dim, MAX_LEN)


# ---- centroid model scoring ----------------------------------------------

@dataclass
class Scored:
    feats: TfidfFeatures
    coef: DataFrame       # label, idx, coef
    scores: DataFrame     # doc_id, label, split, scores array<double>


def fit_centroids(f: TfidfFeatures) -> DataFrame:
    """label, idx, coef of the centroid model of the training rows."""
    return storage.materialize(sc.centroid_model(f.vectors.where(F.col("split") == "train")), "coefficients")


def centroid_scores(spark: SparkSession, data_dir: str) -> Scored:
    f = tfidf_features(spark, data_dir)
    coef = fit_centroids(f)
    scores = sc.linear_scores(f.vectors.drop("fold"), coef, sc.class_labels(f.train), MAX_FEATURES)
    return Scored(f, coef, scores)


def _predictions(s: Scored) -> DataFrame:
    return s.scores.select("doc_id", "label", "split", sc.argmax_label("scores").alias("prediction"), "scores")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(centroid_scores(spark, data_dir)).select("doc_id", "label", "prediction")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroid_scores(spark, data_dir).scores.select("doc_id", sc.softmax("scores").alias("proba"))


def _test_scored(spark, data_dir) -> DataFrame:
    return _predictions(centroid_scores(spark, data_dir)).where(F.col("split") == "test")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.summary_metrics(_test_scored(spark, data_dir), "centroid")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_report(_test_scored(spark, data_dir)).drop("tp")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_test_scored(spark, data_dir))


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy, accuracy and macro-F1 on test rows whose label
    occurs in training."""
    s = centroid_scores(spark, data_dir)
    p = _predictions(s).where(F.col("split") == "test")
    seen = p.join(s.feats.train.select("label").distinct(), "label", "left_semi")
    loss = seen.agg(F.avg(sc.log_sum_exp("scores") - F.element_at("scores", F.col("label") + 1)).alias("loss"))
    m = ev.summary_metrics(seen, "centroid").select("accuracy", "macro_f1")
    return loss.select("loss", m.select("accuracy").scalar().alias("accuracy"),
                       m.select("macro_f1").scalar().alias("macro_f1"))


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_terms(centroid_scores(spark, data_dir), k)


def top_terms(s: Scored, k: int = 5) -> DataFrame:
    """The ``k`` largest coefficients per class with topic and term names."""
    label_dim = s.feats.corpora.label_map
    c = s.coef.join(s.feats.vocab.select("idx", "term"), "idx")
    w = Window.partitionBy("label").orderBy(F.col("coef").desc(), F.col("term").asc())
    top = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(F.broadcast(label_dim.select("label", "topic")), "label", "left")
            .select("label", "topic", F.col("rank").cast("int").alias("rank"), "term", "coef"))


# ---- model comparison ----------------------------------------------------

def model_test_sets(spark: SparkSession, data_dir: str, s: Scored | None = None) -> dict[str, DataFrame]:
    """Scored test rows (label, prediction) of the centroid, majority and
    rubric models."""
    s = s or centroid_scores(spark, data_dir)
    # Written once: the metrics of every model read these rows.
    test = storage.materialize(_predictions(s).where(F.col("split") == "test").drop("scores"), "test_predictions")
    train = s.feats.train
    majority = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("label").asc()).limit(1).select("label").scalar())
    majority_test = test.select("doc_id", "label", majority.alias("prediction"))
    # The rubric model predicts the label id of the taxonomy topic before keyword rules.
    mapped = labelling.mapped_corpus(spark, data_dir, s.feats.corpora.clean).select("doc_id", F.col("topic").alias("_rubric_topic"))
    label_dim = s.feats.corpora.label_map
    rubric = (test.select("doc_id", "label").join(mapped, "doc_id", "left")
              .join(F.broadcast(label_dim.select(F.col("topic").alias("_rubric_topic"),
                                                 F.col("label").alias("prediction"))), "_rubric_topic", "left")
              .select("doc_id", "label", "prediction"))
    return {"centroid": test.select("doc_id", "label", "prediction"),
            "majority": majority_test, "rubric": rubric}


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = model_test_sets(spark, data_dir)
    out = None
    for name in sorted(sets):
        m = ev.summary_metrics(sets[name], name)
        out = m if out is None else out.unionByName(m)
    return out


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.leaderboard(all_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(model_leaderboard(spark, data_dir))


def score_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid-model scores of every archived article (labelled or not)."""
    f = tfidf_features(spark, data_dir)
    vectors = ft.tfidf_vectors(ft.ngram_terms(f.corpora.clean), f.vocab, MAX_FEATURES)
    scores = sc.linear_scores(vectors, fit_centroids(f), sc.class_labels(f.train), MAX_FEATURES)
    return with_topic(scores, f.corpora.label_map).withColumnRenamed("doc_id", "id")


def with_topic(scores: DataFrame, label_map: DataFrame) -> DataFrame:
    """doc_id, prediction, topic and confidence (its softmax probability) from class scores."""
    best = scores.select("doc_id", sc.argmax_label("scores").alias("prediction"), sc.softmax("scores").alias("_p"))
    best = best.withColumn("confidence", F.element_at("_p", F.col("prediction") + 1))
    topics = label_map.select(F.col("label").cast("int").alias("prediction"), "topic")
    return best.join(F.broadcast(topics), "prediction", "left").select("doc_id", "prediction", "topic", "confidence")


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per week and predicted topic over the whole archive, with the
    mean confidence: how coverage shifts over time, including articles the
    labelling dropped. Weeks start on Monday and come from the written
    publication time; undated articles form a NULL week."""
    from topicloom.functions import dates

    scores = score_archive_table(spark, data_dir)
    published = read_table(spark, data_dir, "news_archive").select(
        "id", F.to_date(F.date_trunc("week", dates.parse_published("published"))).alias("week"))
    return (scores.join(published, "id")
            .groupBy("week", "prediction", "topic")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("confidence").alias("mean_confidence"))
            .select("week", F.col("prediction").cast("int").alias("label"), "topic", "n_articles",
                    "mean_confidence"))
