"""Benchmark items that occur in training documents, with up to a given share of edits.

Pigeonhole matching: an item that may differ in k characters is cut into k + 1 pieces, one
of which must then occur unchanged. One pass of an Aho-Corasick automaton over a text finds all
hits of all pieces. Most hits of short pieces are chance, so the hit is first widened to groups of 2, 4, 8 ...
neighbouring pieces: if n pieces together have fewer than n edits, so has one of the halves of the group, so
no match is lost by giving up at a group of n pieces with n edits or more. Around the hits that are left,
Myers' bit-parallel algorithm computes the smallest edit distance between the item and any stretch of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from topicloom.llm.batches import text_slices
from topicloom.sources import shipping

# Items are sent to the tasks in blocks of about this many characters.
BLOCK_CHARS = 4_000_000
# Verified stretches remembered by a task, as many documents share passages; emptied beyond it.
KEPT_STRETCHES = 20_000


def normalised(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def best_distance(item: str, text: str, limit: int) -> int | None:
    """Smallest edit distance between ``item`` and any stretch of ``text``, or None beyond ``limit``."""
    if item in text:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    size = len(item)
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, score, best = full, 0, size, size
    for c in text:
        eq = places.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq | down
        right, left = down | ~(across | up) & full, up & across
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            best = min(best, score)
        right, left = right << 1 & full, left << 1 & full
        eq |= down
        up, down = left | ~(eq | right) & full, right & eq
    return best if best <= limit else None


def _at_word_border(text: str, at: int, reach: int) -> bool:
    """Whether a word begins or ends at most ``reach`` characters from a place; scripts without spaces have borders everywhere."""
    for i in range(max(0, at - reach), min(len(text), at + reach) + 1):
        if i in (0, len(text)) or not (text[i - 1].isalnum() and text[i].isalnum()) or max(text[i - 1], text[i]) >= "\u2e80":
            return True
    return False


class Matcher:
    """Finds the items of one block in texts, with ``whole_words`` only where words begin and end."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, whole_words: bool = False):
        self.whole_words = whole_words
        self.items = [(i, t, int(len(t) * max_edits)) for i, t in items]
        self.pieces = ahocorasick.Automaton()
        self.seen: dict[tuple[int, str], int | None] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, edits) in enumerate(self.items):
            for k in range(edits + 1):
                places.setdefault(item[self._cut(n, k) : self._cut(n, k + 1)], []).append((n, k))
        for piece, own in places.items():
            self.pieces.add_word(piece, own)
        self.pieces.make_automaton()

    def _cut(self, n: int, k: int) -> int:
        """Where piece ``k`` of an item begins."""
        return len(self.items[n][1]) * k // (self.items[n][2] + 1)

    def _neighbours_match(self, n: int, k: int, text: str, at: int) -> bool:
        """Whether every group of pieces around piece ``k`` has fewer edits than pieces, for an item that begins near ``at``."""
        item, edits = self.items[n][1:]
        size = 2
        while size <= edits:
            first = k - k % size
            last = min(first + size, edits + 1)
            a, b, limit = self._cut(n, first), self._cut(n, last), last - first - 1
            if best_distance(item[a:b], text[max(0, at + a - limit) : max(0, at + b + limit)], limit) is None:
                return False
            size *= 2
        return True

    def _stands_alone(self, n: int, text: str, at: int) -> bool:
        """Whether an item that begins near ``at`` begins and ends within its number of edits of a word border."""
        item, edits = self.items[n][1:]
        return _at_word_border(text, at, edits) and _at_word_border(text, at + len(item), edits)

    def _distance(self, n: int, stretch: str) -> int | None:
        if (n, stretch) not in self.seen:
            if len(self.seen) >= KEPT_STRETCHES:
                self.seen.clear()
            self.seen[n, stretch] = best_distance(self.items[n][1], stretch, self.items[n][2])
        return self.seen[n, stretch]

    def find(self, text: str) -> dict[int, int]:
        """The smallest distance of each item that occurs in a normalised text."""
        starts: dict[int, set[int]] = {}
        for end, own in self.pieces.iter(text):
            for n, k in own:
                at = end + 1 - self._cut(n, k + 1)
                if at not in starts.get(n, ()) and self._neighbours_match(n, k, text, at) and (
                        not self.whole_words or self._stands_alone(n, text, at)):
                    starts.setdefault(n, set()).add(at)
        best: dict[int, int] = {}
        for n, found in starts.items():
            item, edits = self.items[n][1:]
            for at in sorted(found):
                distance = self._distance(n, text[max(0, at - edits) : at + len(item) + edits])
                if distance is not None and distance < best.get(n, edits + 1):
                    best[n] = distance
                if best.get(n) == 0:
                    break
        return best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, key: str = "doc_id",
                      text: str = "text", item_key: str = "item_id", item_text: str = "text", min_chars: int = 1) -> DataFrame:
    """One row for each document and benchmark item that occurs in it.

    Returns ``key``, ``item_key``, ``edits`` (the smallest number of edited characters) and ``item_chars``.
    Texts and items are compared in lower case with single spaces; an item matches if at most the share
    ``max_edits`` of its characters is edited and it begins and ends, within that number of characters, where words do: "yes" is not
    in "eyes". Items of fewer than ``min_chars`` characters are left out, as short answers occur in any text. The corpus
    is read once for every 4 million characters of items. Keys keep their types. Items and texts without words match nothing. Equal rows and
    items come back as often as they came in, NULL keys stay NULL, other columns are ignored.
    """
    spark = docs.sparkSession
    shipping.ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    key_type, item_type = rows.schema["key"].dataType.simpleString(), to_arrow_type(items.schema["item"].dataType)
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r.item, t) for r in own if len(t := normalised(r.text)) >= max(1, min_chars)])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            if not sent.value:
                return
            matcher = Matcher(sent.value, max_edits, whole_words=True)
            for batch in batches:
                for part in text_slices(batch):
                    out = [(row, *matcher.items[n][:2], d) for row, t in enumerate(part.column("text").to_pylist())
                           for n, d in matcher.find(normalised(t)).items()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array([x[0] for x in out], pa.int64())), pa.array([x[1] for x in out], item_type),
                         pa.array([x[3] for x in out], pa.int32()), pa.array([len(x[2]) for x in out], pa.int32())],
                        ["key", "item", "edits", "item_chars"])

        part = rows.mapInArrow(search, f"key {key_type}, item {items.schema['item'].dataType.simpleString()}, edits int, item_chars int")
        found = part if found is None else found.union(part)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits", "item_chars")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
