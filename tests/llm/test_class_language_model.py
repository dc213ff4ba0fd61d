"""The class language model against counts and likelihoods by brute force on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from topicloom.llm import class_language_model as lm

ODD = ["", None, " \t\r\n", "Ünï ÉA a\x0bb\x0cc\u00a0d", "x" * 3000, "eat eat eat eat", "a\x00b \x1c"]
SHAPE = "doc_id string, text string, n long, word int"


def made_up_texts(n, seed=2):
    """Made-up texts in which animals, verbs and fruits take turns."""
    rng = random.Random(seed)
    kinds = [[f"{k}{i}" for i in range(12)] for k in ("cat", "eats", "pear")]
    return [" ".join(rng.choice(kinds[i % 3]) for i in range(rng.randint(3, 40))) for _ in range(n)]


def test_scores_equal_brute_force_counts_and_beat_them_on_held_out_texts(spark):
    texts = made_up_texts(300) + ODD
    docs = spark.createDataFrame([(str(i), t, 1, 2) for i, t in enumerate(texts)], SHAPE)
    words = [lm.words_of(None if t is None else t.encode()) for t in texts]
    assert words[len(texts) - 4] == ["Ünï".encode(), "Éa".encode(), b"a", b"b", "c\u00a0d".encode(), b""]
    held = [i % 4 == 0 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(words, held) if not out for w in own)
    n, v = sum(counts.values()), len(counts)
    for known, own in ((lm.KNOWN_WORDS, lm.OWN_PLACE), (20, 10)):  # with few known words, most counts come from a join
        got = {r.doc_id: r for r in lm.text_scores(docs, F.col("doc_id").cast("int") % 4 == 0, classes=6, rounds=8, known=known, own=own).collect()}
        assert len(got) == len(texts)
        for i, own_words in enumerate(words):
            r = got[str(i)]
            base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own_words)
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own_words), sum(counts[w] > 0 for w in own_words), n)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        out = [got[str(i)] for i in range(0, 300, 4)]
        if own > 30:  # each class follows one other, so a word is one of 12 and not of 36
            assert sum(r.score for r in out) > 0.85 * sum(r.base_score for r in out)


def test_the_class_of_every_word_has_a_proper_distribution(spark):
    texts = spark.createDataFrame([(t.encode(),) for t in made_up_texts(60)], "text binary")
    counts = lm.word_counts(texts).cache()
    model = lm.fit(texts, counts, classes=5, rounds=3, known=25, own=12)
    seen = {bytes(r.word): r.n for r in counts.collect()}
    units, _ = model.units.of(list(seen))
    for before in range(5):
        known = sum((n + 1) * 10 ** model.steps[before, model.belongs[u]] for u, n in zip(units, seen.values()))
        new = sum(10 ** model.steps[before, c] for c in range(5))  # one word never seen in each class
        assert math.isclose(known + new, 1, rel_tol=1e-9)
    assert (model.tokens, model.words) == (sum(seen.values()), len(seen))


def test_gain_of_a_move_equals_the_difference_in_likelihood():
    rng = np.random.default_rng(4)
    text, classes = rng.integers(0, 15, 900), 4
    belongs = rng.integers(0, classes, 15)

    def table(belongs):
        pairs = np.zeros((classes, classes), np.int64)
        np.add.at(pairs, (belongs[np.roll(text, 1)], belongs[text]), 1)
        return pairs

    pairs = list(zip(np.roll(text, 1).tolist(), text.tolist()))
    for unit in range(15):
        before = np.bincount([belongs[a] for a, b in pairs if b == unit != a], minlength=classes)
        after = np.bincount([belongs[b] for a, b in pairs if a == unit != b], minlength=classes)
        best, gain = lm.best_class(table(belongs), belongs[unit], before, after, pairs.count((unit, unit)))
        moved = []
        for c in range(classes):
            changed = belongs.copy()
            changed[unit] = c
            moved.append(lm.likelihood(table(changed)))
        assert math.isclose(max(moved), moved[best], abs_tol=1e-6)
        assert math.isclose(gain, max(moved) - moved[belongs[unit]], abs_tol=1e-6)


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([("a", "one two", 1, 1), (None, None, 1, 1)], SHAPE)
    rows = lm.text_scores(docs, F.lit(True), rounds=1).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert lm.text_scores(docs.limit(0), F.lit(False), rounds=1).count() == 0
