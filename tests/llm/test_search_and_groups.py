"""Near duplicates, repeated lines and BM25 search against brute force on small made-up texts."""

import math
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash

from topicloom.llm import bm25_search, line_dedup, simhash_dedup
from topicloom.llm.components import connected_components

DOCS = "doc_id long, text string, bits string, key string"


def made_up_texts(n, seed=1):
    """Made-up texts with exact copies, near copies, empty texts and NULLs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiklmnrst", k=rng.randint(2, 6))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(n)]
    for _ in range(n):
        t = rng.choice(texts).split(" ")
        if rng.random() < 0.6:
            t[rng.randrange(len(t))] = rng.choice(words).upper()
        texts.append(" ".join(t))
    return [*texts, None, "", " \t\n"]


def brute_components(marks, keys, max_bits):
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if bin(a ^ b).count("1") <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(k for k, h in zip(keys, group) if h == g) for g in group]


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts(150)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    marks = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    want = [(i, f"{m:016x}", c) for i, (m, c) in enumerate(zip(marks, brute_components(marks, range(len(texts)), 4)))]
    for limit in (simhash_dedup.GROUP_LIMIT, 20):  # with the small one, groups are compared in blocks
        got = simhash_dedup.near_duplicates(docs, 4, 4, group_limit=limit)
        assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("max_bits", [0, 1, 2, 4, 7])
def test_chain_masks_miss_no_pair(max_bits):
    rng = random.Random(max_bits)
    masks = simhash_dedup.chain_masks(max_bits)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_bits)))
        assert any(differing & m == 0 for m in masks)


def test_components_of_chains_and_empty_graphs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_line_dedup(texts, min_words):
    """Delete every line that lies in a run of enough words which also starts at an earlier place, passing over blank lines."""
    whole = [(t or "").split("\n") for t in texts]
    at = [[i for i, x in enumerate(own) if x.split()] for own in whole]
    lines = [[own[i] for i in numbers] for own, numbers in zip(whole, at)]
    places = [(d, i) for d, own in enumerate(lines) for i in range(len(own))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            size = 0
            while (i + size < len(lines[d]) and j + size < len(lines[e]) and lines[d][i + size] == lines[e][j + size]):
                size += 1
            if sum(len(x.split()) for x in lines[d][i : i + size]) >= min_words:
                gone |= {(d, k) for k in range(i, i + size)}
    away = {(d, at[d][i]) for d, i in gone}
    away |= {(d, k) for d, i in gone if (d, i + 1) in gone for k in range(at[d][i], at[d][i + 1])}
    return [None if t is None else "\n".join(x for i, x in enumerate(whole[d]) if (d, i) not in away) for d, t in enumerate(texts)]


@pytest.mark.parametrize("min_words", [1, 6, 25])
def test_repeated_lines_equal_brute_force(spark, min_words):
    rng = random.Random(min_words)
    pool = [" ".join(rng.choices("abcdef", k=rng.randint(0, 5))) for _ in range(12)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(40)]
    texts += [texts[3] + "\n" + texts[5], texts[7], None, "", texts[3] + "\nnew\n" + texts[3]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, gone string, at string")
    got = line_dedup.drop_repeated_lines(docs, min_words).orderBy("doc_id").collect()
    assert [r.text for r in got] == brute_line_dedup(texts, min_words)
    assert got[0].gone == "x" and got[0].at == "y"


def test_a_passage_of_paragraphs_is_one_run(spark):
    first, second = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    texts = [f"one\n\n{first}\n\n{second}\n\nend", f"two\n\n{first}\n \n\n{second}\n\nstop", f"{first}\n{second}", f"{first}\n\nalone"]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == [(texts[0], 0), ("two\n\n\nstop", 4), ("", 2), (texts[3], 0)]


def test_line_dedup_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "e f g h")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "e f g h"), (1, "a b c d"), (1, "a b c d"), (2, "")]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


def test_search_equals_brute_force(spark):
    texts = made_up_texts(120, seed=5)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "lost", "", "")], DOCS)
    counts = [Counter(re.findall(r"\w+", (t or "").lower())) for t in texts]
    n, mean = len(counts), np.mean([sum(c.values()) for c in counts])
    spread = Counter(w for c in counts for w in c)
    got = {}
    for r in bm25_search.search_bm25(docs, docs.doc_id % 10 == 0, k=5, shard_postings=3000).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for q in range(0, n, 10):
        score = lambda c: sum(math.log(1 + (n - spread[w] + 0.5) / (spread[w] + 0.5)) * c[w] * 2.2
                              / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in counts[q] if w in c)
        all_scores = sorted((score(c) for c in counts), reverse=True)
        want = [s for s in all_scores[:5] if s > 0]
        assert [s for _, s in got.get(q, [])] == pytest.approx(want, rel=1e-4)
        assert all(score(counts[d]) == pytest.approx(s, rel=1e-4) for d, s in got.get(q, []))


def test_search_of_a_shard_takes_few_steps_however_many_terms_a_query_has():
    rng = np.random.default_rng(3)
    n, vocabulary = 600, 3_000
    held = [np.unique(np.concatenate([rng.choice(vocabulary, 40), np.arange(20)])) for _ in range(n)]
    impacts = [rng.uniform(0.1, 2, len(t)).astype(np.float32) for t in held]
    shard = bm25_search.Shard([(np.arange(n), np.concatenate(held), np.array([len(t) for t in held]), np.concatenate(impacts))])
    terms, weights = np.arange(vocabulary), rng.uniform(1, 5, vocabulary).astype(np.float32).astype(float)

    steps = []

    def follow(frame, event, _):
        if frame.f_code.co_name == "search":
            steps.append(event)
            return follow

    sys.settrace(follow)
    try:
        keys, scores = shard.search(terms, weights, 10)
    finally:
        sys.settrace(None)
    want = np.array([weights[t] @ i for t, i in zip(held, impacts)])
    assert keys.tolist() == np.argsort(-want)[:10].tolist()
    assert scores == pytest.approx(np.sort(want)[::-1][:10], rel=1e-6)
    assert len(steps) < 100
