"""Alignment of two tokenizers against the libraries' own tokens, matched up by brute force."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from topicloom.llm import token_alignment
from topicloom.llm.frequent import frequent_from

# Made up: odd spaces, characters of several tokens, the models' own marks and control strings.
TEXTS = ["Hello  world\n\nfoo bar", "  a", " ", "\n", "", None, "é x\t\r\n ﬁ ① 龘龘 🙂🙃 end", "a b▁c d", "the <|endoftext|> of </s> <s>",
         "x" * 700 + " 1 2", "nul \x00 \x1c here", "don't  stop   now ", "日本語 текст é <0x41>", "same words same words"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_brute_force(text, files):
    """(ids of A, ids of B, groups, linked pairs) from whole texts and decoded bytes alone."""
    a_lib, b_lib = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_lib.encode_special_tokens = True
    own = token_alignment.byte_level_characters()
    found = a_lib.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(own[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = [(i, bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode()) for i in b_lib.encode(text)]
    whole = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return 0, 0, "", []
    ends = []
    for side in (a, b):
        at, held = 0, {}
        for i, t in side:
            at += len(t)
            held[at] = i
        ends.append(held)
    common, groups = sorted(ends[0].keys() & ends[1].keys()), []
    start = 0
    for stop in common:
        groups.append("|".join(",".join(str(i) for at, i in side.items() if start < at <= stop) for side in ends))
        start = stop
    return len(a), len(b), ";".join(groups), [(ends[0][at], ends[1][at]) for at in common]


def test_groups_and_link_counts_equal_brute_force(spark, files):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiknrstéü", k=rng.randint(1, 9))) for _ in range(150)]
    texts = TEXTS + [rng.choice([" ", "  ", ".\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    want = [by_brute_force(t or "", files) for t in texts]
    counts = Counter(p for *_, links in want for p in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    docs = spark.createDataFrame([(str(i), t, "x", 7) for i, t in enumerate(texts)], "doc_id string, text string, links string, n int")
    aligned = token_alignment.aligned_tokens(docs, *files)
    for frequent in (token_alignment.FREQUENT_LINKS, 30, 0):  # with fewer, links are looked up by a shuffle
        got = {r.doc_id: r for r in token_alignment.link_support(aligned, frequent).collect()}
        assert len(got) == len(texts)
        for i, (n_a, n_b, groups, links) in enumerate(want):
            r = got[str(i)]
            assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(links)), texts[i]
            assert (r.n_links, r.n_best, r.count_sum) == (
                len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_support(token_alignment.aligned_tokens(docs, *files)).count() == 0


def test_frequent_rows_fit_the_limit(spark):
    counts = spark.createDataFrame([(i, i % 50 + 1) for i in range(1000)], "id long, n long").cache()
    for limit in (0, 10, 100, 999, 1000):
        least = frequent_from(counts, limit)
        assert counts.filter(F.col("n") >= least).count() <= limit
    assert frequent_from(counts, 1000) == 1 and frequent_from(counts.filter("n > 99"), 5) == 1


def test_forgotten_words_are_encoded_again(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "MEMORY_CHARS", 120)
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    for text in [f"some words stay {i} others go{i} {'é' * i}" for i in range(30)] * 2 + ["some words stay"]:
        a, b, groups, links = aligner.align([text])[0]
        want = by_brute_force(text, files)
        assert (a, b, groups, [(x >> 32, x & 0xFFFFFFFF) for x in links.tolist()]) == want
