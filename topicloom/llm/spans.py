"""Positions of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points, end exclusive.

    What stands between the matches gives their places: the n-th match begins behind the first n
    gaps and n - 1 matches.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else hits
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(hits, F.length).alias("size"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, end int, value string>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state.at + part.gap
        end = begin + part.size
        found = F.array_append(state.found, F.struct(begin.alias("start"), end.alias("end"), part.value.alias("value")))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(part["size"].isNull(), state.found).otherwise(found).alias("found"))

    return F.aggregate(parts, start, add, lambda s: s.found)
