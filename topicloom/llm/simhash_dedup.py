"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has one bit per hash bit that is set in more than half of a text's
word shingles. Two fingerprints are linked if at most ``max_bits`` of their 64 bits
differ. To find such pairs without comparing all, the bits are laid out as a ring of
``max_bits + 1`` segments. Whatever the differing bits are, some segment starts a chain
in which the first n segments differ in at most n - 1 bits together, for every n. So a
pair is only looked at if it agrees on one segment and, within that budget, on the
next two; the full distance is computed for those pairs alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import text_slices
from topicloom.llm.components import connected_components
from topicloom.sources import shipping, storage

SEED = 42
# Fingerprints that agree on a chain are compared in one task up to this many, and in pairs of blocks beyond it.
GROUP_LIMIT = 200_000
# Groups up to this size are compared together, all at once.
SMALL_GROUP = 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:].tolist()
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)]), np.uint8)
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 2_000_000):
        total += np.unpackbits(hashes[at : at + 2_000_000]).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed long, of every row."""
    shipping.ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bits = np.array([fingerprint(t or b"", shingle_words) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(bits.view(np.int64))], ["key", "bits"])

    return rows.mapInArrow(compute, "key long, bits long").withColumnRenamed("key", key)


def _mask(start: int, stop: int) -> int:
    return (1 << stop) - (1 << start)


def chain_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree under at least one of them.

    For each start of a chain: the whole first segment, and two of the four halves of the
    next two. One bit at most differs in the first two segments and two at most in all three,
    so of the four halves either the first two agree, or one of them and one of the others.
    """
    n = max_bits + 1
    cuts = [round(64 * i / n) for i in range(n + 1)]
    segments = [(cuts[i], cuts[i + 1]) for i in range(n)]
    halves = [[_mask(a, (a + b) // 2), _mask((a + b) // 2, b)] for a, b in segments]
    masks = []
    for i, (a, b) in enumerate(segments):
        first = _mask(a, b)
        if n == 1:
            masks.append(first)
        elif n == 2:
            masks += [first | half for half in halves[1 - i]]
        else:
            near, far = halves[(i + 1) % n], halves[(i + 2) % n]
            masks += [first | x | y for x, y in combinations([*near, *far], 2) if x in near]
    return masks


def _forest(bits: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect whatever the fingerprints within ``max_bits`` connect, fewer than there are fingerprints."""
    left, right = [], []
    rest = bits
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                front += found.tolist()
                front = [np.uint64(x) for x in front]
    return left, right


def _links_in_groups(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links between fingerprints that stand beside each other under equal keys."""
    left, right = [], []
    borders = np.flatnonzero(np.diff(keys)) + 1
    starts = np.concatenate([[0], borders]).astype(np.int64)
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, int(sizes.max(initial=1)))):
        near = (keys[step:] == keys[:-step]) & small[step:] & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= max_bits)
        left.append(bits[:-step][near])
        right.append(bits[step:][near])
    for g in np.flatnonzero(sizes > SMALL_GROUP).tolist():
        a, b = _forest(bits[starts[g] : starts[g] + sizes[g]], max_bits)
        left += a
        right += b
    join = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return join(left), join(right)


def _near_pairs(rows: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """Links (a, b) among rows (key, bits) with equal keys; groups beyond ``limit`` come back as (key, NULL, bits)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(key, a, b):
            return pa.RecordBatch.from_arrays([key, pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["key", "a", "b"])

        held_keys, held_bits, over = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
            bits = np.concatenate([held_bits, batch.column("bits").to_numpy().view(np.uint64)])
            if over is not None:  # the rest of a group that is too large
                n = int(np.searchsorted(keys, over, "right"))
                if n:
                    yield out(pa.array(keys[:n]), [None] * n, bits[:n].view(np.int64))
                keys, bits = keys[n:], bits[n:]
                over = over if not len(keys) else None
            if not len(keys):
                held_keys, held_bits = keys, bits
                continue
            last = int(np.searchsorted(keys, keys[-1], "left"))
            if last:
                a, b = _links_in_groups(keys[:last], bits[:last], max_bits)
                yield out(pa.nulls(len(a), pa.int64()), a, b)
            held_keys, held_bits = keys[last:], bits[last:]
            if len(held_keys) > limit:
                over = held_keys[0]
                yield out(pa.array(held_keys), [None] * len(held_keys), held_bits.view(np.int64))
                held_keys, held_bits = held_keys[:0], held_bits[:0]
        if len(held_keys):
            a, b = _links_in_groups(held_keys, held_bits, max_bits)
            yield out(pa.nulls(len(a), pa.int64()), a, b)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(find, "key long, a long, b long")


def near_links(marks: DataFrame, max_bits: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in column ``bits`` within ``max_bits`` of each other.

    Within a group that agrees on a chain only the links of a spanning forest are made, never all
    pairs, and no connection is lost. A group beyond ``group_limit`` is dealt into blocks and every
    pair of blocks is compared as a group of its own.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - 2**64 if m >> 63 else m)))
                     for i, m in enumerate(chain_masks(max_bits))])
    found = storage.materialize(_near_pairs(marks.select(F.explode(keys).alias("key"), "bits"), max_bits, group_limit), "near")
    links = found.filter("a is not null").select("a", "b")
    large = found.filter("a is null").select("key", F.col("b").alias("bits"))
    if not large.isEmpty():
        blocks = large.groupBy("key").agg(F.ceil(F.count("*") / (group_limit / 4)).cast("int").alias("n"))
        own = large.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("bits"), "n").cast("int"))
        dealt = own.select("key", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        pairs = dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "bits")
        again = storage.materialize(_near_pairs(pairs, max_bits, 2**62), "near")
        links = links.union(again.select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text", group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    key that can be reached over links. ASCII capitals count as small letters, words are what
    white space separates, and a text with fewer words than a shingle is one shingle. NULL and
    empty texts have fingerprint zero and are linked like any other. Equal rows come back as often as they
    came in; a NULL key stays NULL and never names a component. Other columns are ignored.
    """
    marks = storage.materialize(fingerprints(docs, shingle_words, key, text).withColumnRenamed(key, "key"), "marks")
    distinct = marks.groupBy("bits").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("bits", "component_id")
    return marks.join(named, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, max_bits=4)
