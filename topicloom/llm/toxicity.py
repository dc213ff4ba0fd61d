"""Toxicity of documents by a weighted finite-state grammar over clauses.

Words are mapped to symbols such as insult, verb of harm, target, negation and report. A first transducer
finds threats: a verb of harm together with the person it is aimed at, as in "kill you", but not in "kill time".
Small weighted transducers then each know one construction: being denied, being reported from someone
else, being aimed at somebody. Composed, they form one machine that reads a clause and gives each
insult or threat in it a factor. Which words are insults, and what they and threats weigh, is learned from
labelled documents. A document's log-odds are those of the corpus plus the weights of its
matched clauses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.batches import text_slices
from topicloom.sources import shipping, storage

# Function words of the grammar in English, German, French and Spanish.
NEGATION = "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca ni".split()
TARGET = "you your you're he she they him her them du dein ihr euch tu vous ton votre usted ustedes ellos".split()
REPORT = "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
HARM = "kill hurt destroy beat shoot stab strangle töten schlagen umbringen tuer frapper étrangler matar golpear".split()
# Persons as objects: behind the verb in English, up to three words before it in the other languages.
OBJECT_BEHIND = "you him her them".split()
OBJECT_BEFORE = "dich euch ihn te vous os".split()
OBJECT_REACH = 3
SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
# Weight of a threat before any labelled text holds one, and how many such texts it counts as much as.
THREAT_WEIGHT, THREAT_TEXTS = 1.0, 5
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
SPLIT = r"[^\p{L}]+"
# Labelled documents of each class that the lexicon is learned from, chosen by a hash of their key.
MAX_LABELLED = 8_000
STEMS = range(3, 9)


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]`` is (next state, factor); other pairs keep the factor 1 and go to ``fall[state]``."""

    moves: dict
    fall: dict
    start: object = 0

    def step(self, state, symbol: str):
        return self.moves.get((state, symbol), (self.fall[state], 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """One machine that reads a clause as both do and multiplies their factors."""
        moves, fall, todo = {}, {}, [(self.start, other.start)]
        while todo:
            a, b = state = todo.pop()
            if state in fall:
                continue
            fall[state] = (self.fall[a], other.fall[b])
            for symbol in SYMBOLS:
                (x, u), (y, v) = self.step(a, symbol), other.step(b, symbol)
                moves[state, symbol] = ((x, y), u * v)
                todo.append((x, y))
            todo.append(fall[state])
        return Transducer(moves, fall, (self.start, other.start))


def _within(trigger: str, reach: int, factor: float) -> Transducer:
    """Gives insults and threats ``factor`` if ``trigger`` stands at most ``reach`` words before them."""
    moves = {(s, trigger): (reach, 1.0) for s in range(reach + 1)}
    moves |= {(s, hit): (s - 1, factor) for s in range(1, reach + 1) for hit in ("insult", "threat")}
    return Transducer(moves, {s: max(0, s - 1) for s in range(reach + 1)})


def _threats() -> Transducer:
    """Reads words as harm, behind, before or other; the factor 2 marks the word that completes a threat.

    The state is the number of words that an object before the verb still reaches, or ``open`` right behind a verb.
    """
    counts = range(OBJECT_REACH + 1)
    moves = {(s, "before"): (OBJECT_REACH, 1.0) for s in (*counts, "open")}
    moves |= {(s, "harm"): (0, 2.0) if s in counts[1:] else ("open", 1.0) for s in (*counts, "open")}
    moves["open", "behind"] = (0, 2.0)
    return Transducer(moves, {s: max(0, s - 1) for s in counts} | {"open": 0})


THREATS = _threats()
ROLES = {w: role for role, own in (("harm", HARM), ("behind", OBJECT_BEHIND), ("before", OBJECT_BEFORE)) for w in own}


def threat_places(words: list[str]) -> list[int]:
    """Places in a clause of the words that complete a threat."""
    state, places = THREATS.start, []
    for i, word in enumerate(words):
        state, factor = THREATS.step(state, ROLES.get(word, "other"))
        if factor > 1:
            places.append(i)
    return places


GRAMMAR = _within("negation", 2, 0.6).compose(_within("report", 6, 0.8)).compose(_within("target", 4, 1.25))


def clause_weight(symbols: list[tuple[str, float]]) -> float:
    """Sum of the weights of a clause's insults and threats, times the factors of the grammar."""
    state, total = GRAMMAR.start, 0.0
    for symbol, weight in symbols:
        state, factor = GRAMMAR.step(state, symbol)
        if weight:
            total += weight * factor
    return total


def sample_labelled(labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """About ``max_rows`` of the keys of each class (key, toxic), or all if there are fewer, chosen by a hash of the key."""
    totals = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, max_rows / totals.get(1, 1)).otherwise(max_rows / totals.get(0, 1))
    return labels.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * share)


def learn_lexicon(own: DataFrame, min_contexts: int = 3, min_weight: float = 2.0) -> dict[str, float]:
    """Weights of insulting words and stems (ending in *) from labelled texts (text, toxic).

    A word counts once for each different word before it, so a passage that was copied many times counts once.
    Its weight is the lower end of the 95% interval of its log-odds ratio, so that rare words don't pass by
    chance. It is kept with ``min_contexts`` words before it in toxic texts and ``min_weight``. A stem stands for
    all its words if it passes too.
    """
    totals = {r.toxic: r.n for r in own.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    seen_bad, seen_good = totals.get(1, 0), totals.get(0, 0)
    if not seen_bad or not seen_good:
        return {}
    words = own.select("toxic", F.split(F.lower("text"), SPLIT).alias("words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("p"))
    contexts = pairs.filter("p.word <> ''").select("toxic", "p.word", F.xxhash64("p.before").alias("before")).distinct()
    counted = storage.materialize(contexts.groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "words")
    stems = counted.select(F.explode(F.array(*[F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])).alias("word"),
                           "bad", "good").filter("word is not null")
    stems = stems.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("forms")).filter("forms > 2").drop("forms")
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / seen_bad) - F.log(good / seen_good) - 2 * F.sqrt(1 / bad + 1 / good)
    found = {r.word: r.weight for r in counted.union(stems).withColumn("weight", weight)
             .filter((F.col("bad") >= min_contexts) & (F.col("weight") >= min_weight)).select("word", "weight").collect()}
    for word, weight in sorted(found.items(), key=lambda x: -len(x[0])):  # a stem that also takes in harmless words gives way
        for n in range(STEMS[0], len(word.rstrip("*")) + (word[-1] != "*")):
            if found.get(word[:n] + "*", math.inf) < weight - 0.3:
                del found[word[:n] + "*"]
    covered = lambda w: any(w[:n] + "*" in found for n in range(STEMS[0], len(w.rstrip("*")) + (w[-1] != "*")))
    return {w: x for w, x in found.items() if not covered(w)}


def holds_threat(text: str) -> bool:
    """Whether a clause of a text holds a threat."""
    text = text.lower()
    return any(verb in text for verb in HARM) and any(threat_places(WORD.findall(clause)) for clause in CLAUSE_END.split(text))


def learn_threat_weight(own: DataFrame) -> float:
    """Weight of a threat from labelled texts (text, toxic): its log-odds ratio over distinct texts, drawn towards
    ``THREAT_WEIGHT`` while few texts hold one; never below zero, and zero without labels of both kinds."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [int(holds_threat(t or "")) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(found, pa.int32())], ["toxic", "found"])

    texts = own.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("toxic", "text")
    counts = {r.toxic: r for r in texts.mapInArrow(find, "toxic int, found int").groupBy("toxic").agg(
        F.sum("found").alias("found"), F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return 0.0
    bad, good = counts[1], counts[0]
    ratio = math.log((bad.found + 0.5) / (bad.n + 1)) - math.log((good.found + 0.5) / (good.n + 1))
    seen = bad.found + good.found
    return max(0.0, (seen * ratio + THREAT_TEXTS * THREAT_WEIGHT) / (seen + THREAT_TEXTS))


class Scorer:
    """Scores whole texts with a lexicon, the weight of a threat and the grammar."""

    def __init__(self, lexicon: dict[str, float], prior: float, threat: float = 0.0):
        self.prior, self.lexicon, self.threat = prior, lexicon, threat
        self.fixed = {w: (s, 0.0) for s, own in (("negation", NEGATION), ("target", TARGET), ("report", REPORT)) for w in own}
        self.starts = ahocorasick.Automaton()
        for word in {w.rstrip("*") for w in lexicon} | set(HARM if threat else ()):
            self.starts.add_word(word, len(word))
        self.starts.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        weight = self.lexicon.get(word) or next(
            (self.lexicon[word[:n] + "*"] for n in STEMS if len(word) >= n and word[:n] + "*" in self.lexicon), 0.0)
        return ("insult", weight) if weight else self.fixed.get(word, ("other", 0.0))

    def symbols(self, words: list[str]) -> list[tuple[str, float]]:
        """Symbols and weights of a clause; the word that completes a threat stands for it."""
        found = [self.symbol(w) for w in words]
        for i in threat_places(words) if self.threat else ():
            found[i] = ("threat", found[i][1] + self.threat)
        return found

    def score(self, text: str) -> tuple[float, int]:
        """Probability of being toxic, and the number of matched clauses."""
        text = text.lower()
        total, clauses, done = 0.0, 0, 0
        for end, size in self.starts.iter(text) if len(self.starts) else ():
            at = end + 1 - size
            if at < done or (at and text[at - 1].isalpha()):
                continue
            word = WORD.match(text, at)[0]
            if self.symbol(word)[1] == 0 and not (self.threat and word in HARM):
                continue
            begin = max(done, max(text.rfind(c, done, at) for c in ".!?;:\n") + 1)
            stop = CLAUSE_END.search(text, at)
            done = stop.start() if stop else len(text)
            weight = clause_weight(self.symbols(WORD.findall(text, begin, done)))
            total += weight
            clauses += weight > 0
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.prior + total)))), clauses


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """Probability that each whole text is toxic.

    The lexicon is learned from labelled documents for which ``held_out`` (an expression over ``key``) is
    false. Returns ``key``, ``held_out``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and ``clauses``, the number
    of matched clauses. NULL and empty texts get the score of a text without matches; so do all texts if there
    are no labels of both kinds. A NULL key counts as held out. Equal rows come back as often as they came in; other columns are ignored.
    """
    shipping.ship_package(docs.sparkSession)
    away = F.coalesce(held_out, F.lit(True))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), away.alias("held_out"))
    known = labels.filter(~away & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    bad, total = known.agg(F.sum("toxic"), F.count("*")).first()
    prior = math.log(((bad or 0) + 0.5) / (total - (bad or 0) + 0.5))
    # The sample has a fixed size, so it is sent to the texts and not the other way round.
    own = storage.materialize(rows.join(F.broadcast(sample_labelled(known)), "key").select("text", "toxic"), "labelled")
    sent = docs.sparkSession.sparkContext.broadcast((learn_lexicon(own), min(prior, -1.0), learn_threat_weight(own)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*sent.value)
        for batch in batches:
            for part in text_slices(batch):
                found = [scorer.score(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("held_out"), pa.array([s for s, _ in found], pa.float64()),
                     pa.array([int(s >= 0.5) for s, _ in found], pa.int32()), pa.array([n for _, n in found], pa.int32())],
                    ["key", "held_out", "score", "predicted", "clauses"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, held_out boolean, score double, predicted int, clauses int").withColumnRenamed("key", key)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labelled ones, by the CRC-32 of their id, is held out."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
                           F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
