"""A class-based n-gram language model, after Brown et al.: words belong to classes, classes follow classes.

The probability of a word is that of its class after the class before it, times that of the word within
its class. Classes come from exchange clustering: starting from an arbitrary split, each word in turn
moves to the class in which the likelihood of all neighbouring pairs of the corpus is largest. The pairs
are counted once; then each round is one pass over the pairs of each word, in parallel.

The most frequent words are clustered one by one. All others, however rare, are clustered by their ending, which
tells much about how a word is used, and keep their own counts within the class. So every word has a
class, and what is sent to the tasks has a fixed size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import rows_per_batch, text_slices
from topicloom.llm.frequent import frequent_from
from topicloom.sources import shipping, storage

CLASSES = 64
ROUNDS = 12
# Words whose counts are sent to every task, and those of them that are clustered one by one.
KNOWN_WORDS = 262_144
OWN_PLACE = 16_384
# Endings are the last two bytes of a word; the end of a text is the word without bytes.
ENDINGS = 65_536
# Distinct words or pairs that a task sums up before it passes them on.
HELD = 500_000
# How many pairs the class frequencies count for beside those seen after a class.
BACKOFF = 5.0
# Rows hold all neighbours of a unit, so few of them are passed to Python at once.
NEIGHBOUR_ROWS = 200
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, only A-Z lower-cased, and the end of the text."""
    words = (text or b"").translate(LOWER).split()
    words.append(b"")
    return words


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for part in text_slices(batch):
            yield part, part.column("text").to_pylist()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all ``text`` (binary), ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for _, texts in _texts(batches):
            for text in texts:
                held.update(words_of(text))
            if len(held) > HELD:
                yield give()
                held.clear()
        yield give()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """What is clustered: the most frequent words by their rank, and behind them the endings of all others."""

    words: dict[bytes, int]  # rank of each known word, in order
    counts: np.ndarray
    own: int  # so many ranks are units of their own

    def __post_init__(self):
        self.places = np.array([i if i < self.own else self.ending(w) for w, i in self.words.items()], np.int64)

    def ending(self, word: bytes) -> int:
        return self.own + int.from_bytes(word[-2:], "big")

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Unit and rank of each word; the rank is -1 if the word's count isn't known here."""
        get = self.words.get
        ranks = np.array([get(w, -1) for w in words], np.int64)
        rare = np.flatnonzero(ranks < 0)
        units = self.places[ranks] if len(self.places) else ranks.copy()
        units[rare] = [self.ending(words[i]) for i in rare.tolist()]
        return units, ranks


def known_units(counts: DataFrame, known: int = KNOWN_WORDS, own: int = OWN_PLACE) -> Units:
    """The most frequent words of ``counts``, at most ``known`` of them."""
    rows = counts.filter(F.col("n") >= frequent_from(counts, known)).select("word", "n").toArrow()
    ranked = sorted(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()), key=lambda r: (-r[1], r[0]))
    return Units({bytes(w): i for i, (w, _) in enumerate(ranked)}, np.array([n for _, n in ranked], np.int64), min(own, len(ranked)))


def neighbours(texts: DataFrame, units: Units) -> DataFrame:
    """For each unit, the ``others`` beside it with how often they stand ``before`` and ``after`` it.

    The end of the text before stands before the first word.
    """
    size = units.own + ENDINGS
    sent = texts.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, end = sent.value, sent.value.of([b""])[0]
        pairs, room = [], 8 * HELD
        total = lambda: np.unique(np.concatenate(pairs), return_counts=True) if pairs else (np.zeros(0, np.int64),) * 2
        give = lambda found: pa.RecordBatch.from_arrays([pa.array(found[0] // size), pa.array(found[0] % size), pa.array(found[1].astype(np.int64))], ["a", "b", "n"])
        for _, texts in _texts(batches):
            for text in texts:
                own = units.of(words_of(text))[0]
                pairs.append(np.concatenate([end, own[:-1]]) * size + own)
                room -= len(own)
            if room < 0:
                yield give(total())
                pairs, room = [], 8 * HELD
        yield give(total())

    pairs = texts.select("text").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = storage.materialize(pairs, "pairs")
    both = pairs.select(F.col("b").alias("unit"), F.struct(F.col("a").alias("other"), F.col("n").alias("before"), F.lit(0).cast("long").alias("after")).alias("p")).union(
        pairs.select(F.col("a").alias("unit"), F.struct(F.col("b").alias("other"), F.lit(0).cast("long").alias("before"), F.col("n").alias("after")).alias("p")))
    return both.groupBy("unit").agg(F.collect_list("p").alias("p")).select("unit", *(F.col(f"p.{c}").alias(c) for c in ("other", "before", "after")))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(follows: np.ndarray) -> float:
    """Log-likelihood of the class pairs ``follows[before, after]``, but for a part that no clustering changes."""
    return float(_xlogx(follows).sum() - _xlogx(follows.sum(0)).sum() - _xlogx(follows.sum(1)).sum())


def best_class(follows: np.ndarray, own: int, before: np.ndarray, after: np.ndarray, twice: int) -> tuple[int, float]:
    """The class in which a unit adds most to the likelihood, and how much more than in its ``own``.

    ``before`` and ``after`` count the classes beside the unit, ``twice`` how often it follows itself.
    """
    rest = follows.astype(np.float64)
    rest[:, own] -= before
    rest[own] -= after
    rest[own, own] -= twice
    come, go = rest.sum(0) + after, rest.sum(1) + before  # wherever the unit goes, its neighbours stay beside it
    gain = (_xlogx(rest + before[:, None]) - _xlogx(rest)).sum(0) + (_xlogx(rest + after) - _xlogx(rest)).sum(1)
    same = np.diagonal(rest)
    gain += _xlogx(same + before + after + twice) - _xlogx(same + before) - _xlogx(same + after) + _xlogx(same)
    gain -= _xlogx(come + before.sum() + twice) - _xlogx(come) + _xlogx(go + after.sum() + twice) - _xlogx(go)
    best = int(gain.argmax())
    return best, float(gain[best] - gain[own])


def exchange(around: DataFrame, n_units: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and how often each class follows each.

    In every round a half of the units, another half each time, may move; so neighbours don't swap places for ever.
    Only a class for each unit and the table of classes pass through the driver.
    """
    spark = around.sparkSession
    belongs = np.arange(n_units) % classes
    for turn in range(rounds + 1):
        sent = spark.sparkContext.broadcast(belongs)

        def follows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            belongs, total = sent.value, np.zeros(classes * classes, np.int64)
            for batch in batches:
                sizes = np.diff(batch.column("other").offsets.to_numpy())
                pairs = belongs[batch.column("other").flatten().to_numpy()] * classes + np.repeat(belongs[batch.column("unit").to_numpy()], sizes)
                total += np.bincount(pairs, batch.column("before").flatten().to_numpy(), classes * classes).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes * classes)), pa.array(total)], ["at", "n"])

        seen = np.zeros(classes * classes, np.int64)
        for r in around.select("unit", "other", "before").mapInArrow(follows, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
            seen[r.at] = r.n
        table = seen.reshape(classes, classes)
        if turn == rounds:
            return belongs, table

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            belongs = sent.value
            for batch in batches:
                moved = []
                for i, unit in enumerate(batch.column("unit").to_pylist()):
                    other, before, after = (batch.column(c)[i].values.to_numpy() for c in ("other", "before", "after"))
                    itself = other == unit
                    count = lambda n: np.bincount(belongs[other[~itself]], n[~itself], classes)
                    best, gain = best_class(table, belongs[unit], count(before), count(after), int(before[itself].sum()))
                    if gain > 1e-6:
                        moved.append((unit, best))
                yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in moved], pa.int64()), pa.array([c for _, c in moved], pa.int64())], ["unit", "class"])

        half = around.filter(F.pmod(F.xxhash64("unit"), F.lit(2)) == turn % 2)
        belongs = belongs.copy()
        for r in half.mapInArrow(move, "unit long, class long").collect():
            belongs[r.unit] = r["class"]


@dataclass
class ClassModel:
    """Known words with their classes, and what a step from class to class costs in log10, the class's size included."""

    units: Units
    belongs: np.ndarray
    steps: np.ndarray
    tokens: int
    words: int


def fit(texts: DataFrame, counts: DataFrame, classes: int = CLASSES, rounds: int = ROUNDS, known: int = KNOWN_WORDS, own: int = OWN_PLACE) -> ClassModel:
    """Cluster the words of ``texts`` (binary ``text``), whose stored ``word_counts`` are ``counts``."""
    spark = texts.sparkSession
    units = known_units(counts, known, own)
    around = storage.materialize(neighbours(texts, units), "neighbours")
    with rows_per_batch(spark, NEIGHBOUR_ROWS):
        belongs, follows = exchange(around, units.own + ENDINGS, classes, rounds)
    # Tokens and distinct words of each class; units of words with a place of their own count once.
    ending = F.coalesce(F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).cast("int"), F.lit(0))
    totals = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    size, words = np.zeros(units.own + ENDINGS, np.int64), np.zeros(units.own + ENDINGS, np.int64)
    for r in totals:
        size[units.own + r.ending], words[units.own + r.ending] = r.n, r.words
    for word, rank in islice(units.words.items(), units.own):
        size[rank], words[rank] = units.counts[rank], 1
        size[units.ending(word)] -= units.counts[rank]
        words[units.ending(word)] -= 1
    room = np.bincount(belongs, size + words, classes) + 1  # one place in each class for words never seen
    share = room / room.sum()
    after = (follows + BACKOFF * share) / (follows.sum(1, keepdims=True) + BACKOFF)
    return ClassModel(units, belongs, np.log10(after) - np.log10(room), int(size.sum()), int(words.sum()))


def text_scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", classes: int = CLASSES,
                rounds: int = ROUNDS, known: int = KNOWN_WORDS, own: int = OWN_PLACE) -> DataFrame:
    """Log10 probability of every whole text under a class model learned from the texts that aren't held out.

    Words are lower-cased in A-Z only and end at ASCII white space; the end of a text counts as a word. Returns ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts hold), ``train_tokens``, ``base_score`` (the same by word
    frequencies alone, with one added to each count), ``score`` and ``perplexity`` per token. NULL and empty texts are just an
    end; a NULL in ``held_out`` counts as held out. Equal rows are scored one by one and keys may be of any type and
    NULL. Without training texts all scores come from the smoothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    shipping.ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).cast("string").cast("binary").alias("text"))
    train = rows.filter(~F.col("held_out"))
    counts = storage.materialize(word_counts(train), "words")
    model = fit(train, counts, classes, rounds, known, own)
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        weight, end = np.log10(model.units.counts + 1.0), model.belongs[model.units.of([b""])[0]]
        for part, texts in _texts(batches):
            found, rare = [], []
            for text in texts:
                words = words_of(text)
                units, ranks = model.units.of(words)
                own = model.belongs[units]
                path = model.steps[np.concatenate([end, own[:-1]]), own].sum()
                met = ranks >= 0
                found.append((len(words), int(met.sum()), float(weight[ranks[met]].sum()), float(path)))
                rare.append(list(Counter(words[i] for i in np.flatnonzero(~met).tolist()).items()))
            n, known, counted, path = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("key"), part.column("held_out"), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(counted, pa.float64()),
                 pa.array(path, pa.float64()), pa.array([[{"word": w, "times": t} for w, t in r] for r in rare], pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
                ["row", "key", "held_out", "n_tokens", "known", "counted", "path", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = storage.materialize(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"row long, key {kind}, held_out boolean, n_tokens long, known long, counted double, path double, rare array<struct<word: binary, times: long>>"), "scored")
    # Words that are too many to send along meet their counts here; none of them is frequent.
    rare = scored.select("row", F.explode("rare").alias("w")).select("row", "w.word", "w.times").join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counted"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    out = scored.drop("rare").join(rare, "row", "left")
    return out.select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * math.log10(model.tokens + model.words + 1)).alias("base_score"),
        (counted + F.col("path")).alias("score")).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the CRC-32 of their id, is held out."""
    return text_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
