"""Linear classifiers with squared hinge or logistic loss, fitted by distributed L-BFGS.

MLlib's ``LinearSVC`` minimises the plain hinge loss. The squared hinge
(liblinear's L2-loss SVM) is smooth and strongly convex, so a quasi-Newton
method reaches its unique optimum. The multinomial logistic loss takes the same path in far fewer
steps than MLlib's optimiser, because steps are scaled feature by feature. The work is split the same way MLlib splits
its own optimisers:

* the training rows (label, row weight, term ids, TF-IDF values) are packed once into blocks
  that numpy works on as they are;
* each loss-and-gradient evaluation is one Spark job: every task scores its
  blocks against the broadcast coefficient matrix with numpy and emits one
  partial gradient; the partials are summed by a bucketed aggregation (a tree
  of depth two), so no single task or the driver sees more than a few of them;
* several fits that differ in their row weights alone, such as those of a cross-validation,
  share every pass over the rows;
* only the coefficient matrix (classes x (vocabulary + 1) doubles) and the
  L-BFGS history live on the driver.

Objective of the SVM, per class c with y = +1 for c and -1 otherwise:
``0.5 |w_c|^2 + 0.5 b_c^2 + C sum_i s_i max(0, 1 - y_i (w_c . x_i + b_c))^2``
(the bias is penalised like the weight of a constant feature 1). Of logistic regression:
``0.5 |W|^2 + C sum_i s_i cross-entropy_i``, its intercepts not penalised.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from topicloom.operators.features import map_slices
from topicloom.sources.shipping import ship_package

# Partial gradients are summed in this many buckets before reaching the driver.
REDUCE_BUCKETS = 16


def sparse_rows(weights: DataFrame, docs: DataFrame, label: str = "label",
                row_weight: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """label int, w double, idx array<int>, val array<double> per document, and the columns to ``keep``.

    ``weights`` is long-form TF-IDF (doc_id, idx, weight); ``docs`` holds the
    training doc_id and label (and ``row_weight`` if given). Documents without
    known terms keep empty arrays and still count through their bias.
    """
    per_doc = weights.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("i"),
                                             F.col("weight").cast("double").alias("v")))).alias("_t"))
    w = F.col(row_weight).cast("double") if row_weight else F.lit(1.0)
    d = docs.select("doc_id", F.col(label).cast("int").alias("label"), w.alias("w"), *keep)
    j = d.join(per_doc, "doc_id", "left")
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    return j.select("label", "w", *keep,
                    F.coalesce(F.transform("_t", lambda e: e["i"]), empty_i).alias("idx"),
                    F.coalesce(F.transform("_t", lambda e: e["v"]), empty_v).alias("val"))


class SparseRows:
    """Rows of features with a constant one as the last; products with a matrix of one column per class.

    ``sizes`` says how many of the flat ``cols`` and ``vals`` each row has.
    """

    def __init__(self, sizes: np.ndarray, cols: np.ndarray, vals: np.ndarray, n_features: int):
        ends = np.cumsum(sizes)
        self.cols = np.insert(cols.astype(np.int64), ends, n_features)
        self.vals = np.insert(vals.astype(np.float64), ends, 1.0)
        self.sizes = np.asarray(sizes) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.width = n_features + 1

    # Both products go class by class: short passes over flat numbers, without sorting cells or gathering rows of the matrix.

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.stack([np.add.reduceat(self.vals * column[self.cols], self.starts) for column in np.ascontiguousarray(w.T)], axis=1)

    def transposed_times(self, r: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.cols, self.vals * np.repeat(column, self.sizes), self.width) for column in r.T], axis=1)


def logistic_loss(scores: np.ndarray, own: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Weighted multinomial cross-entropy and its slope; ``own`` marks each row's class by a one."""
    top = scores.max(1, keepdims=True)
    p = np.exp(scores - top)
    total = p.sum(1, keepdims=True)
    loss = np.log(total[:, 0]) + top[:, 0] - (scores * own).sum(1)
    return float(weight @ loss), weight[:, None] * (p / total - own)


def squared_hinge_loss(scores: np.ndarray, own: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Weighted one-vs-rest squared hinge and its slope."""
    sign = 2 * own - 1
    short = np.maximum(0, 1 - sign * scores)
    return float(weight @ (short * short).sum(1)), -2 * weight[:, None] * sign * short


# Added to the scores of a class that a fit has no rows of, so that it neither costs nor wins anything.
ABSENT = -1e30

# Loss, whether the intercepts are penalised, and the most that a unit of feature weight can curve the loss.
LOSSES = {"logistic": (logistic_loss, 0.0, 0.5), "squared_hinge": (squared_hinge_loss, 1.0, 2.0)}


def packed(rows: DataFrame, n_features: int) -> DataFrame:
    """``rows`` (label, w, idx, val) as blocks of many rows: their :class:`SparseRows`, labels and weights.

    ``w`` is a number, or a list with the row's weight in each of several fits.
    """
    def pack(part: pa.RecordBatch) -> list:
        idx, w = part.column("idx"), part.column("w")
        block = SparseRows(np.diff(idx.offsets.to_numpy()), idx.flatten().to_numpy(), part.column("val").flatten().to_numpy(), n_features)
        weight = (w.flatten() if pa.types.is_list(w.type) else w).to_numpy().reshape(part.num_rows, -1)
        return [pa.array([pickle.dumps((block, part.column("label").to_numpy(), weight), 5)], pa.binary())]

    return map_slices(rows.select("label", "w", "idx", "val"), "idx", pack, "block binary")


@pandas_udf(BinaryType())
def _sum_arrays(s: pd.Series) -> bytes:
    return sum(np.frombuffer(a) for a in s).tobytes()


def sum_over_blocks(blocks: DataFrame, fun: Callable[..., np.ndarray], shared: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``fun(rows, labels, weights, shared)``, a flat array of doubles, over all blocks of :func:`packed`."""
    bc = blocks.sparkSession.sparkContext.broadcast(shared)

    def run(batches):
        total = None
        for batch in batches:
            for block in batch.column("block"):
                one = fun(*pickle.loads(block.as_py()), bc.value)
                total = one if total is None else total + one
        if total is not None:
            ctx = TaskContext.get()
            yield pa.RecordBatch.from_pydict({"part": pa.array([ctx.partitionId() if ctx else 0], pa.int32()), "g": pa.array([total.tobytes()], pa.binary())})

    try:
        partials = blocks.mapInArrow(run, "part int, g binary")
        if blocks.rdd.getNumPartitions() > REDUCE_BUCKETS:
            partials = partials.groupBy((F.col("part") % REDUCE_BUCKETS).alias("_b")).agg(_sum_arrays("g").alias("g"))
        return sum(np.frombuffer(r.g) for r in partials.select("g").collect())
    finally:
        bc.unpersist()


def lbfgs(fun, x0: np.ndarray, max_iter: int = 500, history: int = 10, gtol: float = 1e-7,
          ftol: float = 1e-13):
    """Minimise a smooth convex ``fun(x) -> (f, grad)`` with L-BFGS and an
    Armijo backtracking line search. Stops when the gradient's max-norm is at
    most ``gtol`` times max(1, its initial max-norm) or ``f`` stops moving."""
    x = x0.copy()
    f, g = fun(x)
    g0 = max(1.0, float(np.max(np.abs(g)))) if g.size else 1.0
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    for it in range(max_iter):
        if not g.size or float(np.max(np.abs(g))) <= gtol * g0:
            break
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            a = float(s @ q) / float(y @ s)
            alphas.append(a)
            q -= a * y
        if s_hist:
            q *= float(s_hist[-1] @ y_hist[-1]) / float(y_hist[-1] @ y_hist[-1])
        else:
            q /= max(1.0, float(np.linalg.norm(g)))
        for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            b = float(y @ q) / float(y @ s)
            q += (a - b) * s
        direction = -q
        slope = float(g @ direction)
        if slope >= 0:
            direction, slope = -g, -float(g @ g)
            s_hist.clear()
            y_hist.clear()
        step = 1.0
        while True:
            x_new = x + step * direction
            f_new, g_new = fun(x_new)
            if f_new <= f + 1e-4 * step * slope or step < 1e-20:
                break
            step *= 0.5
        s_vec, y_vec = x_new - x, g_new - g
        if float(s_vec @ y_vec) > 1e-300:
            s_hist.append(s_vec)
            y_hist.append(y_vec)
            if len(s_hist) > history:
                s_hist.pop(0)
                y_hist.pop(0)
        done = abs(f - f_new) <= ftol * max(1.0, abs(f))
        x, f, g = x_new, f_new, g_new
        if done:
            break
    return x, f


def minimise(measure, squares: np.ndarray, start: np.ndarray, c: float, loss: str, max_iter: int = 2000,
             gtol: float = 1e-6, ftol: float = 1e-13) -> np.ndarray:
    """Coefficients ((features + 1) x classes) that minimise 0.5 |W|^2 plus ``c`` times the loss, from ``start`` on.

    ``measure`` gives the loss and its slope for such a matrix. L-BFGS runs on coefficients rescaled by the square root of an
    upper bound of the Hessian's diagonal, which follows from ``squares``, the weighted sum of squares of each feature. That
    evens out the curvature between frequent and rare terms. ``squares`` may have a column for each one of the coefficients.
    """
    _, penalty, curve = LOSSES[loss]
    kept = np.ones((len(start), 1))
    kept[-1] = penalty
    scale = 1 / np.sqrt(np.maximum(kept + c * curve * squares.reshape(len(start), -1), 1e-12))

    def fun(z):
        w = z.reshape(start.shape) * scale
        value, slope = measure(w)
        return c * value + 0.5 * float((kept * w * w).sum()), ((c * slope + kept * w) * scale).ravel()

    z, _ = lbfgs(fun, (start / scale).ravel(), max_iter=max_iter, gtol=gtol, ftol=ftol)
    return z.reshape(start.shape) * scale


def fit_blocks(blocks: DataFrame, start: np.ndarray, present: np.ndarray, c: float, loss: str,
               max_iter: int = 2000, gtol: float = 1e-6, ftol: float = 1e-13) -> np.ndarray:
    """Coefficients ((features + 1) x (fits x classes)) of all fits over the ``blocks`` of :func:`packed`, from ``start`` on.

    ``present`` (fits x classes) tells which classes have rows in each fit; the others are left out of it.
    """
    fits, classes = present.shape
    left_out = np.where(present.ravel(), 0.0, ABSENT)

    def squares(rows, labels, weight, _):
        return np.stack([np.bincount(rows.cols, rows.vals**2 * np.repeat(w, rows.sizes), rows.width) for w in weight.T], axis=1).ravel()

    def loss_and_slope(rows, labels, weight, w):
        scores, own = rows.times(w) + left_out, np.eye(classes)[labels]
        each = [LOSSES[loss][0](part, own, weight[:, i]) for i, part in enumerate(np.split(scores, fits, axis=1))]
        return np.append(rows.transposed_times(np.hstack([pull for _, pull in each])).ravel(), sum(value for value, _ in each))

    def measure(w: np.ndarray) -> tuple[float, np.ndarray]:
        total = sum_over_blocks(blocks, loss_and_slope, w)
        return float(total[-1]), total[:-1].reshape(w.shape)

    curvature = np.repeat(sum_over_blocks(blocks, squares).reshape(len(start), fits), classes, axis=1)
    return minimise(measure, curvature, start, c, loss, max_iter, gtol, ftol)


def fit_linear(rows: DataFrame, n_classes: int, n_features: int, c: float, loss: str = "squared_hinge",
               max_iter: int = 2000, gtol: float = 1e-6, ftol: float = 1e-13) -> np.ndarray:
    """Coefficient matrix (classes x (features + 1), bias last) over ``rows`` from :func:`sparse_rows`."""
    ship_package(rows.sparkSession)
    # Every step scans the rows: keep them in executor memory (spilling
    # to disk) for the length of the fit.
    blocks = packed(rows, n_features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = fit_blocks(blocks, np.zeros((n_features + 1, n_classes)), np.ones((1, n_classes), bool), c, loss, max_iter, gtol, ftol)
    finally:
        blocks.unpersist()
    return w.T


def coefficient_rows(spark: SparkSession, wmat: np.ndarray, tiny: float = 1e-12) -> DataFrame:
    """label, idx, coef of a (classes x (features + 1)) matrix, bias as idx NULL.

    The table is bounded by classes x capped vocabulary."""
    k, d = wmat.shape
    out = [(int(c), int(j), float(wmat[c, j])) for c in range(k) for j in range(d - 1)
           if abs(wmat[c, j]) >= tiny]
    out += [(int(c), None, float(wmat[c, d - 1])) for c in range(k)]
    return spark.createDataFrame(out, "label int, idx int, coef double")
