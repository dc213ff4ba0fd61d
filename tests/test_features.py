import math
import re
from collections import Counter

import pyarrow as pa

from topicloom.operators import features as ft

DOCS = [
    (1, "кот кот пёс дом"),
    (2, "кот пёс а дом дом"),
    (3, "пёс кот дом"),
    (4, ""),
    (5, "дом кот x y кот"),
    (6, None),
]


def _terms(text):
    toks = re.findall(r"[\w]{2,}", (text or "").lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_tfidf_matches_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, lemmatized_text string")
    terms = ft.ngram_terms(docs)
    vocab = ft.tfidf_fit(terms, len(DOCS), min_df=2, max_features=4)
    got_vocab = {r["term"]: (r["idx"], r["df"]) for r in vocab.collect()}

    counts = {d: Counter(_terms(t)) for d, t in DOCS}
    df = Counter(t for c in counts.values() for t in c)
    total = Counter()
    for c in counts.values():
        total.update(c)
    kept = [t for t in df if 2 <= df[t] <= 0.7 * len(DOCS)]
    top = sorted(kept, key=lambda t: (-total[t], t))[:4]
    want_vocab = {t: (i, df[t]) for i, t in enumerate(sorted(top))}
    assert got_vocab == want_vocab

    idf = {t: math.log((1 + len(DOCS)) / (1 + df[t])) + 1 for t in top}
    weights = ft.tfidf_transform(terms, vocab)
    got = {(r["doc_id"], r["idx"]): r["weight"] for r in weights.collect()}
    want = {}
    for d, c in counts.items():
        raw = {t: c[t] * idf[t] for t in top if c[t]}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(d, want_vocab[t][0])] = v / norm
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_terms_are_counted_and_weighted_where_the_document_lies(spark, capsys):
    docs = spark.createDataFrame(DOCS, "doc_id long, lemmatized_text string")
    terms = ft.ngram_terms(docs)
    vocab = spark.createDataFrame([("дом", 0, 4, 1.5), ("кот", 1, 4, 1.0)], "term string, idx int, df long, idf double")
    assert "Exchange" not in _plan(ft.term_counts(terms), capsys)
    assert "Exchange" not in _plan(ft.tfidf_transform(terms, vocab), capsys)
    counts = {(r.doc_id, r.term): r.n for r in ft.term_counts(terms).collect()}
    assert counts == {(d, t): n for d, text in DOCS for t, n in Counter(_terms(text)).items()}


def test_long_documents_stand_alone_in_slices():
    batch = pa.RecordBatch.from_pydict({"tokens": [["a"] * n for n in (3, 0, 9, 1, 1)]})
    parts = [p.column("tokens").to_pylist() for p in ft.list_slices(batch.slice(1), "tokens", 4)]
    assert [[len(t) for t in p] for p in parts] == [[0, 9], [1, 1]]


def test_documents_are_pooled_without_copying_vectors_between_tasks(spark, capsys):
    docs = spark.createDataFrame([(1, "a b zz"), (2, None)], "doc_id long, lemmatized_text string")
    emb = spark.createDataFrame([(0, "<PAD>", [1.0, 0.0]), (1, "<UNK>", [0.0, 8.0]), (2, "a", [2.0, 2.0]), (3, "b", [4.0, 0.0])],
                                "idx int, word string, vector array<float>")
    pooled = ft.mean_pool(ft.encode_sequences(docs, emb, max_len=4), emb, 2, 4)
    assert "Exchange" not in _plan(pooled, capsys)
    assert {r.doc_id: r.pooled for r in pooled.collect()} == {1: [1.75, 2.5], 2: [1.0, 0.0]}


def test_labels_travel_with_the_pooled_vectors(spark, capsys):
    from topicloom.plans import training

    docs = spark.createDataFrame([(1, "a b", 0.0, "train"), (2, None, 1.0, "val")], "doc_id long, lemmatized_text string, label double, split string")
    emb = spark.createDataFrame([(0, "<PAD>", [0.0]), (1, "<UNK>", [8.0]), (2, "a", [200.0])], "idx int, word string, vector array<float>")
    pooled = training.pooled_vectors(docs, emb, keep=("label", "split"))
    assert "Exchange" not in _plan(pooled, capsys)
    assert sorted((r.doc_id, r.label, r.split, r.features[0]) for r in pooled.collect()) == [(1, 0.0, "train", 1.04), (2, 1.0, "val", 0.0)]
