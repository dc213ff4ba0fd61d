"""Exact top-k search by BM25 over sharded inverted indexes with block-max WAND pruning.

Documents are dealt into shards. Each shard keeps the postings of every term in document
order, those of frequent terms in blocks with the largest impact of each. Queries carry term weights from the whole corpus,
so scores from all shards compare and the best k of the shards' best k are the best k of all.

Within a shard the short postings of a query's rare terms are added up first. As in WAND, a document whose
terms can't lift it over the k-th best score is never scored in full: the block maxima of the frequent terms
bound what they can add, the most promising documents set the score to beat, and only
documents whose bound reaches it are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm.batches import rows_per_batch
from topicloom.sources import shipping, storage

K1, B = 1.2, 0.75
BLOCK = 64
# Documents of a shard hold about this many distinct terms together, so that its index fits a task.
SHARD_POSTINGS = 3_000_000
# Rows carry all terms of a text, so few of them are passed to Python at once.
BATCH_ROWS = 1_000


class Shard:
    """Inverted index of some documents; impacts are BM25 term scores without the term's weight.

    Postings of frequent terms, which are most of all postings, are laid out by document in blocks with the
    largest impact of each block.
    """

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        """``parts`` holds keys, terms, numbers of terms by document, and impacts; it is emptied to save memory."""
        columns = [list(column) for column in zip(*parts)]
        parts.clear()
        keys, terms, counts = (np.concatenate(columns.pop(0)) for _ in range(3))
        order = np.argsort(terms, kind="stable")  # documents come in order
        terms = terms[order]
        docs = np.repeat(np.arange(len(keys), dtype=np.int32), counts)[order]
        impacts = np.concatenate(columns.pop())[order]
        del order
        starts = np.flatnonzero(np.concatenate([[len(terms) > 0], terms[1:] != terms[:-1]]))
        sizes, own = np.diff(np.append(starts, len(terms))), terms[starts]
        frequent = sizes > max(BLOCK, len(keys) // 8)
        inside = np.repeat(frequent, sizes)
        blocks = -(-len(keys) // BLOCK)
        self.keys, self.frequent = keys, own[frequent]
        self.rows = np.zeros((blocks * BLOCK, len(self.frequent)), np.float32)
        self.rows[docs[inside], np.repeat(np.arange(len(self.frequent)), sizes[frequent])] = impacts[inside]
        self.block_max = self.rows.reshape(blocks, BLOCK, len(self.frequent)).max(1, initial=0)
        self.space = np.empty_like(self.rows)  # for the rows of one query's candidates: new memory for each would take longer than scoring them
        self.rare, self.docs, self.impacts = own[~frequent], docs[~inside], impacts[~inside]
        self.starts = np.concatenate([[0], np.cumsum(sizes[~frequent])])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the best k documents that share a term with the query; ties go to the smaller key."""
        at, known = _places(self.rare, terms)
        starts, sizes = self.starts[at[known]], self.starts[at[known] + 1] - self.starts[at[known]]
        # The postings of all rare terms are added up together: most are short, and a step for each would cost more than its work.
        taken = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        added = np.repeat(weights[known].astype(np.float32), sizes) * self.impacts[taken]
        scores = np.bincount(self.docs[taken], added, len(self.rows))
        at, known = _places(self.frequent, terms)
        asked = np.zeros(len(self.frequent))
        asked[at[known]] = weights[known]
        # No document can score more than this; those that promise most set the score to beat.
        upper = (scores.reshape(-1, BLOCK) + (self.block_max @ asked)[:, None]).ravel() * (1 + 1e-6)
        full = lambda found: scores[found] + self.rows[found] @ asked
        first = np.argpartition(-upper, min(4 * k, len(upper) - 1))[: 4 * k]
        least = np.sort(full(first))[-k] if len(first) >= k else 0.0
        found = np.flatnonzero(upper[: len(self.keys)] >= least)
        if len(found) > k:
            # Single precision tells most of them from the best; what it can't tell apart is scored in full.
            rows = np.take(self.rows, found, 0, self.space[: len(found)], "clip")
            near, slack = scores[found] + rows @ asked.astype(np.float32), 1e-6 + len(asked) * np.finfo(np.float32).eps
            found = found[near * (1 + slack) >= np.partition(near, -k)[-k] * (1 - slack)]
        total = full(found)
        found, total = found[total > 0], total[total > 0]
        best = np.lexsort((self.keys[found], -np.round(total, 9)))[:k]
        return self.keys[found[best]], total[best]


def _places(held: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each term among the sorted ``held`` ones, and whether it is there."""
    if not len(held):
        return np.zeros(len(terms), np.int64), np.zeros(len(terms), bool)
    at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
    return at, held[at] == terms


def term_counts(docs: DataFrame, asked: Column, key: str, text: str) -> DataFrame:
    """(key, asked, size, terms, counts) per row: hashed distinct lower-case words and how often each occurs."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = docs.select(F.col(key).cast("long").alias("key"), asked.alias("asked"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            flat, ends = words.flatten().to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
            found = [np.unique(flat[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]
            offsets = np.cumsum([0, *(len(t) for t, _ in found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("asked"), pa.array(np.diff(ends), pa.int32()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([t for t, _ in found]))),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([n for _, n in found]).astype(np.float32)))],
                ["key", "asked", "size", "terms", "values"])

    return rows.mapInArrow(count, "key long, asked boolean, size int, terms array<long>, values array<float>")


def _answers(rows: DataFrame, k: int, mean: float) -> DataFrame:
    """Best ``k`` of each shard for each query; a shard's documents (kind 0) stand before its queries (kind 1)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard, index = [], None, None
        for batch in batches:
            shards, kinds, keys = (batch.column(c).to_numpy() for c in ("shard", "kind", "key"))
            sizes = batch.column("size").to_numpy()
            terms, values = batch.column("terms"), batch.column("values")
            flat, weights = terms.flatten().to_numpy(), values.flatten().to_numpy()
            ends = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            found = []
            borders = [0, *(np.flatnonzero((np.diff(shards) != 0) | (np.diff(kinds) != 0)) + 1).tolist(), len(keys)]
            for a, b in zip(borders[:-1], borders[1:]):
                if shards[a] != shard:
                    held, shard, index = [], shards[a], None
                if kinds[a] == 0:
                    count = weights[ends[a] : ends[b]]
                    size = np.repeat(sizes[a:b], np.diff(ends[a : b + 1])).astype(np.float32)
                    impact = count * (K1 + 1) / (count + K1 * (1 - B + B * size / mean))
                    held.append((keys[a:b].copy(), flat[ends[a] : ends[b]].copy(), np.diff(ends[a : b + 1]), impact.astype(np.float32)))
                    continue
                if index is None and held:
                    index = Shard(held)
                if index is not None:
                    found += [(keys[q], *index.search(flat[ends[q] : ends[q + 1]], weights[ends[q] : ends[q + 1]].astype(np.float64), k)) for q in range(a, b)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(d) for _, d, _ in found])),
                     pa.array(np.concatenate([d for _, d, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    ["query_id", "key", "score"])

    dealt = rows.repartition("shard").sortWithinPartitions("shard", "kind")
    return dealt.mapInArrow(search, "query_id long, key long, score double")


def search_bm25(docs: DataFrame, is_query: Column, k: int = 10, key: str = "doc_id", text: str = "text",
                shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """The ``k`` best documents for every row of ``docs`` for which ``is_query`` holds.

    The whole text of the row is the query; the row itself is among the results. Returns ``query_id``, ``key``,
    ``score`` and ``rank`` from 1 on; equal scores are ranked by key. Rows with a NULL key, and texts without words, neither
    find nor are found. Of rows with the same key, all can be found, and each asks on its own terms together. Other columns are ignored.
    """
    shipping.ship_package(docs.sparkSession)
    spark = docs.sparkSession
    with rows_per_batch(spark, BATCH_ROWS):
        counted = storage.materialize(term_counts(docs.filter(F.col(key).isNotNull()), F.coalesce(is_query, F.lit(False)), key, text), "terms")
    n, mean, postings = counted.agg(F.count("*"), F.avg("size"), F.sum(F.size("terms"))).first()
    shards = max(1, -(-(postings or 0) // shard_postings))
    asked = counted.filter("asked").select("key", F.explode("terms").alias("term")).distinct()
    spread = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    weight = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5)).cast("float")
    weighted = asked.join(spread, "term").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("q"))
    queries = weighted.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "key",
                              F.lit(0).alias("size"), F.col("q.term").alias("terms"), F.col("q.weight").alias("values"))
    indexed = counted.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "key", "size", "terms", "values")
    with rows_per_batch(spark, BATCH_ROWS):
        best = storage.materialize(_answers(indexed.union(queries), k, mean or 1.0), "best").withColumn("score", F.round("score", 9))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key")))
    return ranked.filter(F.col("rank") <= k).select("query_id", F.col("key").alias(key), "score", "rank")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each document whose id is divisible by 100, out of all documents."""
    return search_bm25(spark.read.parquet(f"{data_dir}/documents.parquet"), F.col("doc_id") % 100 == 0, k=10)
