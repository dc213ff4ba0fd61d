"""Vocabulary profile, metrics, sequences and model stores, on hand-worked rows."""

import pytest
from topicloom.operators import features as ft
from topicloom.operators import scoring as sc
from topicloom.operators import vocab as vb


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_vocabulary_profile(spark):
    texts = spark.createDataFrame([(1, "b a b"), (2, "a news.ru c"), (3, "")], "doc_id long, lemmatized_text string")
    counts = vb.word_counts(texts)
    assert sorted(_rows(counts)) == [("a", 2, 1, 1), ("b", 2, 1, 0), ("c", 1, 2, 2), ("news.ru", 1, 2, 1)]
    assert _rows(vb.vocab_totals(counts)) == [(4, 6)]
    assert _rows(vb.top_words(counts, 3)) == [(1, "b", 2), (2, "a", 2), (3, "news.ru", 1)]
    assert _rows(vb.rare_words(counts, 1)) == [(1, "news.ru", 2)]
    assert _rows(vb.stopword_candidates(counts, min_freq=0)) == [(1, "news.ru", 1)]
    probes = spark.createDataFrame([("a",), ("zz",)], "word string")
    assert sorted(_rows(vb.word_lookup(counts, probes))) == [("a", 2), ("zz", 0)]


def test_sequences_and_mean_vectors(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "")], "doc_id long, lemmatized_text string")
    vocab = ft.index_vocab(docs)
    assert sorted(_rows(vocab.select("idx", "word"))) == [(0, "<PAD>"), (1, "<UNK>"), (2, "a")]
    ids = ft.encode_sequences(docs, vocab, max_len=4)
    assert sorted(_rows(ids)) == [(1, [2, 2, 1, 0]), (2, [0, 0, 0, 0])]
    emb = spark.createDataFrame([(0, [0.0, 4.0]), (1, [4.0, 0.0]), (2, [1.0, 2.0])], "idx int, vector array<float>")
    assert sorted(_rows(ft.mean_pool(ids, emb, 2, 4))) == [(1, [1.5, 2.0]), (2, [0.0, 4.0])]


def test_probabilities_survive_large_margins(spark):
    s = spark.createDataFrame([([1000.0, 0.0, float("-inf")],)], "scores array<double>")
    assert _rows(s.select(sc.softmax("scores"), sc.argmax_label("scores"))) == [([1.0, 0.0, 0.0], 0)]
