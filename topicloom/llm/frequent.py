"""Split a table of counts into a bounded frequent part and the rest.

Lookups of corpus-wide counts meet a few keys that are everywhere and very many that are rare. The
frequent ones are few enough to be sent to every task; the rest is shuffled, where none of them is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The least count ``n`` that at most ``limit`` rows of ``counts`` reach.

    Counts are looked at in steps of about 9%, so somewhat fewer rows than ``limit`` may reach it. It is 1 if all
    rows fit and for an empty table; if not even the most frequent rows fit, no row reaches it.
    """
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("rows"))
    least, room = None, limit
    for step in sorted(steps.collect(), key=lambda s: -s.step):
        room -= step.rows
        if room < 0:
            return least or step.most + 1
        least = step.least
    return 1
