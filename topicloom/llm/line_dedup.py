"""Removal of line runs that repeat across a corpus, by prefix doubling over line ids.

Blank lines are passed over: a passage is the same with or without empty lines between its
paragraphs. Lines that occur once can't be part of a repeat, so only runs of consecutive repeated
lines are kept as sequences of line ids. Their suffixes are ranked in rounds: after round
k, suffixes that start with the same 2^k lines share a rank, which is the place of the
first of them; round k + 1 ranks pairs of the rank here and the rank 2^k lines further on.
Suffixes with a common prefix of n lines, an interval of the suffix array, are those whose
first and last 2^k lines within n agree in rank. The first member of an interval stays;
the n lines are deleted from the others.

An interval counts if its n lines hold ``min_words`` words or more. It is enough to test,
from every line on and up to every line, the shortest stretch with so many words: these
stretches cover a maximal repeated run exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import shipping, storage

NO_KEY = -(2**63)
WORD = re.compile(r"\S", re.ASCII)


def _stretches(runs: DataFrame, min_words: int) -> DataFrame:
    """(at, size): the shortest stretches with ``min_words`` words that start or end at each line of a run.

    ``runs`` has the place of the first line and the word counts of the lines in order.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, words = batch.column("run").to_numpy(), batch.column("words")
            sizes = np.diff(words.offsets.to_numpy())
            upto = np.cumsum(words.flatten().to_numpy().astype(np.int64))
            before = upto - words.flatten().to_numpy()
            begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
            end = begin + np.repeat(sizes, sizes)
            line = np.arange(len(upto))
            stop = np.searchsorted(upto, before + min_words)
            start = np.searchsorted(before, upto - min_words, "right") - 1
            ahead, behind = stop < end, start >= begin
            a = np.concatenate([line[ahead], start[behind]])
            b = np.concatenate([stop[ahead], line[behind]])
            at = np.repeat(first, sizes)[a] + a - begin[a]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array((b - a + 1).astype(np.int32))], ["at", "size"])

    return runs.mapInArrow(cut, "at long, size int").distinct()


def _later_copies(suffixes: DataFrame, stretches: DataFrame) -> DataFrame:
    """The stretches whose lines also start at an earlier place, by prefix doubling."""
    longest = stretches.agg(F.max("size")).first()[0] or 0
    found, step = None, 1
    while step <= longest:
        own = stretches.filter((F.col("size") >= step) & (F.col("size") < 2 * step))
        ranked = own.join(suffixes.select("at", F.col("rank").alias("head")), "at")
        if step > 1:
            tail = suffixes.select((F.col("at") + step).alias("stop"), F.col("rank").alias("tail"))
            ranked = ranked.withColumn("stop", F.col("at") + F.col("size")).join(tail, "stop").drop("stop")
        else:
            ranked = ranked.withColumn("tail", F.col("head"))
        interval = ranked.groupBy("size", "head", "tail").agg(F.min("at").alias("first"))
        later = ranked.join(interval, ["size", "head", "tail"]).filter("at > first").select("at", "size")
        found = later if found is None else found.union(later)
        if 2 * step <= longest:
            ahead = suffixes.select((F.col("at") - step).alias("at"), "run", F.col("rank").alias("next"))
            pairs = suffixes.join(ahead, ["at", "run"])
            ranks = pairs.groupBy("rank", "next").agg(F.min("at").alias("first"))
            suffixes = storage.materialize(
                pairs.join(ranks, ["rank", "next"]).select("at", "run", F.col("first").alias("rank")), "ranks")
        step *= 2
    return found


def repeated_lines(docs: DataFrame, min_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Numbers of the lines to delete: (key, mark, gone array<int>) for each text that has any.

    ``mark`` is the hash of the text, which tells apart texts that share a key.
    """
    numbered = F.transform(F.split(text, "\n"), lambda words, line: F.struct(line.alias("line"), words.alias("words")))
    # Lines with words are numbered on their own, so that blank lines don't end a run.
    lines = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.xxhash64(text).alias("mark"),
        F.posexplode(F.filter(numbered, lambda x: x.words.rlike("\\S"))).alias("nth", "own")).select(
        "key", "mark", "nth", "own.line", F.xxhash64(F.rtrim("own.words")).alias("id"),
        F.regexp_count("own.words", F.lit("\\S+")).alias("words"))
    lines = storage.materialize(lines, "lines")
    repeated = lines.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")
    kept = lines.join(repeated, "id", "left_semi")
    # Written once in the order of documents and lines, so the numbers are places in that order.
    placed = storage.materialize(
        kept.dropDuplicates(["key", "mark", "line"]).repartitionByRange("key", "mark")
        .sortWithinPartitions("key", "mark", "line").withColumn("at", F.monotonically_increasing_id()), "placed")
    firsts = placed.groupBy("id").agg(F.min("at").alias("rank"))
    runs = placed.groupBy("key", "mark", (F.col("at") - F.col("nth")).alias("shift")).agg(
        F.min("at").alias("run"), F.array_sort(F.collect_list(F.struct("at", "words"))).alias("lines"))
    runs = storage.materialize(runs.select("run", "lines"), "runs")
    of_run = runs.select("run", F.explode("lines.at").alias("at"))
    suffixes = storage.materialize(placed.join(firsts, "id").select("at", "rank").join(of_run, "at"), "ranks")
    shipping.ship_package(docs.sparkSession)
    stretches = storage.materialize(_stretches(runs.select("run", F.col("lines.words").alias("words")), min_words), "stretches")
    later = _later_copies(suffixes, stretches)
    if later is None:
        return placed.limit(0).groupBy("key", "mark").agg(F.collect_set("line").alias("gone"))
    covered = later.select(F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    return placed.join(covered, "at").groupBy("key", "mark").agg(F.collect_set("line").alias("gone"))


def _without(lines: list[str], gone: set[int]) -> list[str]:
    """The lines whose numbers are not in ``gone``, without the blank lines between two deleted ones."""
    kept, blank, deleted = [], [], False
    for n, line in enumerate(lines):
        if n in gone:
            kept += [] if deleted else blank
            blank, deleted = [], True
        elif WORD.search(line):
            kept += [*blank, line]
            blank, deleted = [], False
        else:
            blank.append(line)
    return kept + blank


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text",
                        removed: str = "removed_lines") -> DataFrame:
    """Delete from every text the line runs of ``min_words`` words or more that an earlier place has too.

    Earlier means a smaller key, then an earlier line. All rows and columns come back, with the
    number of deleted lines in column ``removed``, which replaces a column of that name. Lines are
    compared without trailing blanks. Lines without words neither count nor end a run, and are deleted between two
    deleted lines. A NULL text stays NULL
    and a text that consists of later copies becomes ''. Equal rows are one document: all of them keep the same lines. Rows
    with a NULL key come first. An empty table gives an empty result.
    """
    docs = docs.drop(removed)
    gone = repeated_lines(docs, min_words, key, text)
    free = "gone"
    while free.lower() in {c.lower() for c in docs.columns}:
        free += "_"
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                       F.xxhash64(text).alias("mark"))
    joined = rows.join(gone, ["key", "mark"], "left").select("row.*", F.col("gone").alias(free))
    at = docs.columns.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drop = batch.column(batch.num_columns - 1)
            columns = batch.columns[:-1]
            counts = np.zeros(len(drop), np.int32)
            if drop.null_count < len(drop):
                texts = columns[at].to_pylist()
                for i in np.flatnonzero(drop.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    lines = texts[i].split("\n")
                    kept = _without(lines, set(drop[i].as_py()))
                    texts[i], counts[i] = "\n".join(kept), len(lines) - len(kept)
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*batch.schema.names[:-1], removed])

    schema = docs.withColumn(removed, F.lit(0)).schema
    return joined.mapInArrow(rewrite, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier document has."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"), min_words=50)
