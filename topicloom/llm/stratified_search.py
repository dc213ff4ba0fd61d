"""Ranked search over an index whose documents are grouped by length.

A term's share of a score, its impact, depends on how often the document holds it (tf) and on the
document's normaliser m, a whole number that grows with the length. Documents with the same m form a stratum. Within a
stratum, each term's postings are grouped by tf, so an impact is computed once per tf and holds for the whole
group. The highest tf of each term gives a bound on all scores of the stratum. Strata are visited from the
highest bound down, and those that can't reach the k-th best score are never read.

All numbers are whole, so scores are exact and equal on every machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm.batches import ranges, rows_per_batch, text_slices
from topicloom.sources import shipping, storage

# Terms are ASCII letters and digits and whatever isn't ASCII; only A-Z are lower-cased.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Postings that one task indexes at once, and queries that are answered in one pass over the documents.
SHARD_POSTINGS = 2_000_000
PASS_QUERIES = 10_000
# Index rows carry arrays, so few of them are passed to Python at once.
BATCH_ROWS = 5_000


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one occurrence group adds to a score, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def length_normaliser(documents: int, terms: int) -> Column:
    """100 for a document whose ``n`` terms are the average, 10 for the shortest; ``documents`` hold ``terms`` terms together."""
    return F.expr(f"10 + (90 * n * {documents}L) div {max(terms, 1)}L")


class StratifiedIndex:
    """Postings of some documents, ordered by term, stratum and falling tf."""

    def __init__(self, m: np.ndarray, counts: np.ndarray, terms: np.ndarray, tfs: np.ndarray):
        """``m`` rises from document to document; ``counts`` says how many of ``terms`` and ``tfs`` each has."""
        self.m, first, stratum = np.unique(m, return_index=True, return_inverse=True)
        self.borders = np.append(first, len(m))
        docs = np.repeat(np.arange(len(m)), counts)
        held = np.repeat(stratum, counts)
        order = np.lexsort((-tfs, held, terms))
        terms, held, tfs, self.docs = terms[order], held[order], tfs[order], docs[order]
        new = lambda *columns: np.flatnonzero(np.append(len(terms) > 0, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(terms)])
        # One entry per term, stratum and tf: where its postings start, and their common impact.
        group = new(terms, held, tfs)
        self.starts = np.append(group, len(terms))
        self.stratum = held[group]
        self.impacts = impact(tfs[group], self.m[self.stratum])
        # The first group of a term in a stratum has its highest impact there.
        self.heads = np.flatnonzero(np.append(len(group) > 0, (terms[group][1:] != terms[group][:-1]) | (np.diff(self.stratum) != 0))[: len(group)])
        self.head_terms = terms[group][self.heads]
        self.heads = np.append(self.heads, len(group))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The best ``k`` documents with their scores, and how many strata were read; of equal scores, lower ``places`` win."""
        at, ends = np.searchsorted(self.head_terms, terms), np.searchsorted(self.head_terms, terms, "right")
        heads = ranges(at, ends)
        weight = np.repeat(weights, ends - at)
        bounds = np.bincount(self.stratum[self.heads[heads]], weight * self.impacts[self.heads[heads]], len(self.m))
        visits = np.argsort(-bounds, kind="stable")
        docs, scores = np.zeros(0, np.int64), np.zeros(0)
        least, done, step = 1, 0, 1
        while done < len(visits) and bounds[visits[done]] >= least:
            chosen = np.zeros(len(self.m), bool)
            chosen[visits[done : done + step][bounds[visits[done : done + step]] >= least]] = True
            done += int(chosen.sum())
            step *= 2
            read = chosen[self.stratum[self.heads[heads]]]
            groups = ranges(self.heads[heads[read]], self.heads[heads[read] + 1])
            gain = np.repeat(weight[read], self.heads[heads[read] + 1] - self.heads[heads[read]]) * self.impacts[groups]
            found = self.docs[ranges(self.starts[groups], self.starts[groups + 1])]
            total = np.bincount(found, np.repeat(gain, self.starts[groups + 1] - self.starts[groups]))
            new = np.flatnonzero(total >= least)
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total[new]])
            if len(docs) > k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                docs, scores = docs[scores >= worst], scores[scores >= worst]
                best = np.lexsort((places[docs], -scores))[:k]
                docs, scores = docs[best], scores[best]
            if len(docs) == k:
                least = max(1, scores.min())
        best = np.lexsort((places[docs], -scores))[:k]
        return docs[best], scores[best].astype(np.int64), done


def _queries(queries: DataFrame, text: str) -> tuple[dict[bytes, int], list[tuple[int, np.ndarray]]]:
    """Numbers of all terms asked for, and the terms of each query."""
    numbers, asked = {}, []
    for r in queries.select("_query", F.col(text).cast("string").alias("text")).toLocalIterator():
        asked.append((r[0], np.unique(np.array([numbers.setdefault(t, len(numbers)) for t in terms_of(r.text)], np.int64))))
    return numbers, asked


def _answer(docs: DataFrame, queries: DataFrame, k: int, key: str, text: str, shard_postings: int) -> DataFrame:
    """(_query, key, score) of the best ``k`` of every shard for ``queries``, which are few enough to send along."""
    spark = docs.sparkSession
    numbers, asked = _queries(queries, text)
    sent = spark.sparkContext.broadcast(numbers)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = sent.value
        for batch in batches:
            for part in text_slices(batch):
                size, found = [], []
                for t in part.column("text").to_pylist():
                    terms = terms_of(t)
                    size.append(len(terms))
                    found.append(Counter(filter(numbers.__contains__, terms)))
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(size, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array([numbers[t] for f in found for t in f], pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array([n for f in found for n in f.values()], pa.int64()))], ["key", "n", "terms", "tfs"])

    counted = storage.materialize(rows.mapInArrow(count, f"key {kind}, n long, terms array<int>, tfs array<long>"), "terms")
    n, length, postings = counted.filter("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    spread = np.zeros(len(numbers), np.int64)
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1)))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).select("term", weight.alias("w")).collect():
        spread[r.term] = r.w
    told = spark.sparkContext.broadcast([(q, terms, spread[terms]) for q, terms in asked])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column("key").combine_chunks()
        terms, tfs = (pa.compute.list_flatten(table.column(c)).to_numpy() for c in ("terms", "tfs"))
        index = StratifiedIndex(table.column("m").to_numpy(), pa.compute.list_value_length(table.column("terms")).to_numpy(), terms.astype(np.int64), tfs)
        places = np.empty(len(keys), np.int64)
        places[pa.compute.array_sort_indices(keys, null_placement="at_start").to_numpy()] = np.arange(len(keys))
        for query, asked, weights in told.value:
            found, scores, _ = index.search(asked, weights, k, places)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), keys.take(pa.array(found)), pa.array(scores)], ["_query", "key", "score"])

    # Neighbouring strata share a task; a very large one is cut by a hash of the rows' keys.
    strata = counted.filter(F.size("terms") > 0).withColumn("m", length_normaliser(n, length or 0))
    dealt = strata.repartitionByRange(max(1, -(-(postings or 0) // shard_postings)), "m", F.xxhash64("key")).sortWithinPartitions("m")
    with rows_per_batch(spark, BATCH_ROWS):
        return storage.materialize(dealt.select("key", "m", "terms", "tfs").mapInArrow(search, f"_query long, key {kind}, score long"), "found")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
                  shard_postings: int = SHARD_POSTINGS, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The ``k`` best of all ``docs`` for every row of ``queries``; both have a column ``text``.

    Returns ``query_key``, ``rank`` from 1 on, ``key`` and ``score``, a whole number above 0. Equal scores are ranked by rising key,
    NULL first. Texts that are NULL or have no terms neither find nor are found; a query's repeated terms count once.
    Equal rows can all be found and all ask. Other columns are ignored. The documents are read once per ``pass_queries`` queries, and
    only terms that a query asks for are indexed.
    """
    spark = docs.sparkSession
    shipping.ship_package(spark)
    asked = storage.materialize(queries.select(F.col(query_key), F.col(text)).withColumn("_query", F.monotonically_increasing_id()), "queries")
    passes = max(1, -(-asked.count() // pass_queries))
    found = None
    for i in range(passes):
        own = asked.filter(F.pmod(F.xxhash64("_query"), F.lit(passes)) == i)
        part = _answer(docs, own, k, key, text, shard_postings)
        found = part if found is None else found.union(part)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), F.asc("key"))))
    return (ranked.filter(F.col("rank") <= k).join(asked.select("_query", F.col(query_key).alias("_item")), "_query")
            .select(F.col("_item").alias(query_key), "rank", F.col("key").alias(key), "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
