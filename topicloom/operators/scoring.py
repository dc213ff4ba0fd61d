"""Linear scoring of TF-IDF vectors, predictions and probabilities.

A linear model is a coefficient table (label, idx, coef) plus intercepts
(label, coef with idx NULL). It has at most classes x vocabulary rows, a bound
fixed by the capped vocabulary, so every task gets it as a matrix and scores
its documents where they lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.bounded import collect_bounded
from topicloom.operators.features import map_slices
from topicloom.operators.labels import MAX_TOPICS
from topicloom.operators.linear_solver import SparseRows

# Steepness of the centroid model: its coefficients are so many times the mean weights.
CENTROID_SCALE = 10.0


def centroid_model(train: DataFrame, scale: float = CENTROID_SCALE) -> DataFrame:
    """label, idx, coef: ``scale`` x mean TF-IDF weight over each class's training
    documents (absent = 0). ``train`` has label, idx and val per document."""
    n_c = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    cells = train.select("label", F.explode(F.arrays_zip("idx", "val")).alias("_c"))
    s = cells.groupBy("label", F.col("_c.idx").alias("idx")).agg(F.sum("_c.val").alias("_s"))
    return (s.join(F.broadcast(n_c), "label")
            .select("label", "idx", (F.lit(scale) * F.col("_s") / F.col("_n")).alias("coef")))


def class_labels(train: DataFrame) -> list[int]:
    """The training labels in order."""
    return sorted(int(r[0]) for r in collect_bounded(train.select("label").distinct(), MAX_TOPICS, "label set"))


def linear_scores(vectors: DataFrame, coef: DataFrame, labels: list[int], vocab_size: int) -> DataFrame:
    """The rows of ``vectors`` (idx and val per document) with ``scores`` array<double> over labels 0..max(labels) in place of the vector.

    score_c = intercept_c + sum(weight x coef_c). Labels missing from
    ``labels`` score -infinity. Documents without known terms score their
    intercepts alone. The coefficients number at most classes x (``vocab_size`` + 1).
    """
    classes = max(labels, default=-1) + 1
    cells = collect_bounded(coef.select("label", "idx", "coef").where(F.col("label").isin(labels)), max(classes, 1) * (vocab_size + 1), "coefficient table")
    w = np.zeros((vocab_size + 1, classes))  # the intercepts come last
    for label, idx, value in cells:
        w[vocab_size if idx is None else idx, label] = value
    unseen = np.setdiff1d(np.arange(classes), labels)
    kept = [c for c in vectors.columns if c not in ("idx", "val")]

    def score(part: pa.RecordBatch) -> list:
        idx, val = part.column("idx"), part.column("val")
        rows = SparseRows(np.diff(idx.offsets.to_numpy()), idx.flatten().to_numpy(), val.flatten().to_numpy(), vocab_size)
        scores = rows.times(w) if classes else np.zeros((part.num_rows, 0))
        scores[:, unseen] = -np.inf
        ends = pa.array(np.arange(len(scores) + 1) * classes, pa.int32())
        return [*(part.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))]

    return map_slices(vectors, "idx", score, "scores array<double>", kept)


def argmax_label(scores: str = "scores"):
    """Index of the largest score, the lowest index on ties."""
    m = F.array_max(scores)
    return (F.array_position(scores, m) - 1).cast("int")


def softmax(scores: str = "scores"):
    """exp(s - max) / sum(exp(s_j - max)); safe for large margins."""
    m = F.array_max(F.filter(scores, lambda s: ~F.isnan(s) & (s > float("-inf"))))
    ex = F.transform(scores, lambda s: F.exp(s - m))
    tot = F.aggregate(ex, F.lit(0.0), lambda a, x: a + x)
    return F.transform(ex, lambda e: e / tot)


def log_sum_exp(scores: str = "scores"):
    m = F.array_max(F.filter(scores, lambda s: s > float("-inf")))
    return m + F.log(F.aggregate(F.transform(scores, lambda s: F.exp(s - m)), F.lit(0.0), lambda a, x: a + x))
