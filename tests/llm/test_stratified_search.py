"""Ranked search against scores of all documents by brute force on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from topicloom.llm import stratified_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, queries, k):
    held = [(key, Counter(terms(t))) for key, t in docs]
    held = [(key, c, sum(c.values())) for key, c in held if c]
    count, length = len(held), sum(n for *_, n in held)
    spread = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        found = []
        for key, c, n in held:
            m = 10 + 90 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * spread[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score:
                found.append((-score, key is not None, key or "", key))
        out += [(item, rank + 1, key, -s) for rank, (s, _, _, key) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


def made_up_texts(n, seed, longest=60):
    rng = random.Random(seed)
    words = [rng.choice("aeé龘ns") + rng.choice("XYéz1") * rng.randint(0, 3) for _ in range(70)]
    return [rng.choice([" ", "-", "\n"]).join(rng.choices(words, range(1, 71), k=rng.randint(1, longest))) for _ in range(n)]


def test_ranks_equal_brute_force(spark):
    texts = made_up_texts(400, 1) + ["", None, "..", "É É é", "a " * 5000] + ["same text here"] * 15
    docs = [(f"{i % 300:03}", t) for i, t in enumerate(texts)] + [(None, texts[3])]
    queries = [(f"q{i}", t) for i, t in enumerate([*made_up_texts(25, 2, 12), "same TEXT", "unheard", "", None])] + [("q1", texts[0])] * 2
    frame = spark.createDataFrame([(k, t, 5, "m") for k, t in docs], "doc_id string, text string, score int, m string")
    asked = spark.createDataFrame([(k, t, 5) for k, t in queries], "item_id string, text string, rank int")
    want = by_brute_force(docs, queries, 10)
    for shard_postings, pass_queries in ((10**6, 10**6), (500, 10)):
        got = search.ranked_search(frame, asked, shard_postings=shard_postings, pass_queries=pass_queries).collect()
        assert sorted(map(tuple, got), key=repr) == want


def test_strata_out_of_reach_are_not_read():
    rng = np.random.default_rng(1)
    m = np.sort(rng.integers(10, 400, 20_000))
    counts = np.full(len(m), 2)
    held = np.tile([0, 1], len(m)) + 2 * (rng.random(2 * len(m)) < 0.5)
    tfs = rng.integers(1, 4, 2 * len(m))
    index = search.StratifiedIndex(m, counts, held, tfs)
    asked, weights = np.array([0, 3]), np.array([900, 2000])
    found, scores, read = index.search(asked, weights, 10, np.arange(len(m)))
    each = np.where(held == 0, 900, np.where(held == 3, 2000, 0)) * search.impact(tfs, np.repeat(m, 2))
    total = each.reshape(-1, 2).sum(1)
    assert found.tolist() == np.lexsort((np.arange(len(m)), -total))[:10].tolist() and scores.tolist() == total[found].tolist()
    assert read < len(np.unique(m)) / 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), asked).count() == 0
    assert search.ranked_search(docs, asked.limit(0)).count() == 0
    assert [r.rank for r in search.ranked_search(docs, asked).collect()] == [1]
