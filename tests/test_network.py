"""The feed-forward network learns, and a saved one predicts the same."""

import random

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from topicloom.plans import training


def test_network_beats_the_majority_class_and_reloads(spark, tmp_path):
    # Made-up vectors: three classes around different points, with small values as in pooled word vectors.
    rng = random.Random(1)
    centres = [(0.02, 0.0, 0.01), (0.0, 0.02, -0.01), (-0.02, -0.01, 0.02)]
    rows = []
    for i in range(600):
        y = i % 3
        x = Vectors.dense([c + rng.gauss(0, 0.007) for c in centres[y]])
        rows.append((i, float(y), ("train", "train", "val", "test")[i // 3 % 4], x))
    data = spark.createDataFrame(rows, ["doc_id", "label", "split", "features"]).coalesce(2)
    history, best_epoch, model = training.early_stopping_history(data, 3, 3)
    assert max(f1 for _, f1, _ in history) == dict((e, f) for e, f, _ in history)[best_epoch] > 0.8
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    predicted = lambda m: [r.prediction for r in m.transform(data).orderBy("doc_id").collect()]
    assert predicted(model) == predicted(again)
