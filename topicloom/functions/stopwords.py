"""Stop-word lists.

The base list is the Snowball Russian list that ships with Spark MLlib
(151 words). Extra words come from a caller-supplied table; together they form
the list the text jobs filter on. Both lists are small, so they travel to the
executors inside the expression as an ``InSet`` predicate.
"""

from __future__ import annotations

import glob
import os
import zipfile

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.bounded import collect_bounded

# Largest stop-word table accepted into an expression.
MAX_STOPWORDS = 100_000


def snowball_russian(spark: SparkSession | None = None) -> list[str]:
    """Spark's Snowball Russian stop words, in the order Spark lists them."""
    if spark is not None:
        from pyspark.ml.feature import StopWordsRemover

        return list(StopWordsRemover.loadDefaultStopWords("russian"))
    return _snowball_from_jar("russian")


def _snowball_from_jar(language: str) -> list[str]:
    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    if not jars:
        raise FileNotFoundError("spark-mllib jar not found next to pyspark")
    with zipfile.ZipFile(jars[0]) as z:
        raw = z.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt").decode("utf-8")
    return [w for w in raw.splitlines() if w]


def stopword_list(spark: SparkSession, extra: DataFrame | None, column: str = "word") -> list[str]:
    """Distinct union of the Snowball list and ``extra[column]``, exact strings."""
    words = set(snowball_russian(spark))
    if extra is not None:
        words.update(r[0] for r in collect_bounded(extra.select(column).distinct(), MAX_STOPWORDS,
                                                   "stop-word table")
                     if r[0] is not None)
    return sorted(words)
