"""Corpus preprocessing: stop words, lemmas and the clean-corpus projection.

Lemmatisation looks tokens up in a (form, lemma) dictionary. Every task gets the
dictionary and replaces the tokens of its documents where they lie, so the text
pipeline neither shuffles nor copies a row per token. Only a dictionary too large
for that is joined: tokens are exploded with their positions and regrouped per
document in position order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions import text as tx
from topicloom.operators.bounded import BROADCAST_MAX_ROWS, broadcast_if_small, count_upto
from topicloom.operators.features import map_slices

# Every Python worker holds a dictionary of up to this many forms.
LOOKUP_MAX_FORMS = 500_000


def lemma_dictionary(lemma_forms: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """One lemma per form: a form listed with several lemmas takes the smallest
    by code point."""
    return (lemma_forms.where(F.col(form).isNotNull())
            .groupBy(F.col(form).alias("_lx_form"))
            .agg(F.min(lemma).alias("_lx_lemma")))


def lemmatize(df: DataFrame, key: str, tokens: Column | str, dictionary: DataFrame, out: str,
              carry: list[str] = (), max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Replace each token by its lemma, keeping positions; unlisted forms stay.

    ``dictionary`` is the output of :func:`lemma_dictionary`. Returns ``key``,
    the ``carry`` columns (small per-row values) and ``out`` as array<string>.
    Rows with no tokens survive with an empty list.
    """
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    lemmas = _lookup(dictionary, max_broadcast)
    if lemmas is None:
        return _lemmatize_by_join(df, key, tok, dictionary, out, carry, max_broadcast)
    return _replace_tokens(df, [key, *carry], tok, lambda w: lemmas.get(w, w), lambda lists: lists, f"`{out}` array<string>")


def _lookup(dictionary: DataFrame, max_broadcast: int) -> dict[str, str] | None:
    """The lemmas that differ from their form, or None if they are too many for every task to hold."""
    bound = min(max_broadcast, LOOKUP_MAX_FORMS)
    rows = dictionary.where(F.col("_lx_lemma") != F.col("_lx_form")).limit(bound + 1).toArrow()
    return None if rows.num_rows > bound else dict(zip(rows["_lx_form"].to_pylist(), rows["_lx_lemma"].to_pylist()))


def _replace_tokens(df: DataFrame, kept: list[str], tok: Column, new: Callable[[str], str | None],
                    finish: Callable[[pa.ListArray], pa.Array], made: str) -> DataFrame:
    """The columns ``kept`` and ``finish`` of the token lists, each token replaced by ``new`` or, for None, left out."""
    def replace(part: pa.RecordBatch) -> list:
        tokens = part.column("_lx_tokens")
        coded = tokens.flatten().dictionary_encode()
        words = pa.array([new(w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
        ends = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        ends = np.concatenate([[0], np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))])[ends]
        return [*(part.column(c) for c in kept), finish(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.drop_null()))]

    staged = df.select(*kept, F.coalesce(tok, F.array().cast("array<string>")).alias("_lx_tokens"))
    return map_slices(staged, "_lx_tokens", replace, made, kept)


def _lemmatize_by_join(df: DataFrame, key: str, tok: Column, dictionary: DataFrame, out: str,
                       carry: list[str], max_broadcast: int) -> DataFrame:
    """:func:`lemmatize` for a dictionary too large to be held by every task."""
    exploded = df.select(key, *carry, F.posexplode_outer(tok).alias("_lx_pos", "_lx_tok"))
    if count_upto(dictionary, max_broadcast) > max_broadcast:
        # Too large to broadcast: keep only forms the texts use. The distinct
        # collapses frequent tokens map-side, so no task sees one word's
        # occurrences, and the corpus vocabulary is usually small enough to
        # broadcast where the whole dictionary was not.
        used = exploded.select(F.col("_lx_tok").alias("_lx_form")).where(F.col("_lx_form").isNotNull()).distinct()
        dictionary = dictionary.join(used, "_lx_form", "left_semi")
    d = broadcast_if_small(dictionary, max_broadcast)
    joined = exploded.join(d, exploded["_lx_tok"] == d["_lx_form"], "left")
    entry = F.when(F.col("_lx_pos").isNotNull(),
                   F.struct(F.col("_lx_pos").alias("p"),
                            F.coalesce(F.col("_lx_lemma"), F.col("_lx_tok")).alias("w")))
    grouped = joined.groupBy(key).agg(*[F.first(c).alias(c) for c in carry],
                                      F.array_sort(F.collect_list(entry)).alias("_lx_pairs"))
    return (grouped.withColumn(out, F.transform("_lx_pairs", lambda e: e["w"]))
            .drop("_lx_pairs"))


def clean_tokens(df: DataFrame, title: str = "title", description: str = "description") -> Column:
    """Tokens of the cleaned composed text of each row."""
    return tx.tokenize(tx.clean_text(tx.compose_text(title, description)))


def preprocess(df: DataFrame, key: str, dictionary: DataFrame, stopwords: list[str],
               text: Column, carry: list[str] = (), out: str = "lemmatized_text") -> DataFrame:
    """Clean text -> tokens -> drop stop words -> lemmas -> drop stop words -> join.

    ``text`` is the composed raw text column. With an empty ``stopwords`` list
    this is the serving profile, which keeps stop words.
    """
    tokens, kept, stop = tx.tokenize(tx.clean_text(text)), [key, *carry], frozenset(stopwords)
    lemmas = _lookup(dictionary, BROADCAST_MAX_ROWS)
    if lemmas is not None:
        lemma = lambda w: None if w in stop or lemmas.get(w, w) in stop else lemmas.get(w, w)
        return _replace_tokens(df, kept, tokens, lemma, lambda lists: pc.binary_join(lists, " "), f"`{out}` string")
    tokens = tx.drop_words(tokens, stopwords)
    staged = df.select(key, *carry, tokens.alias("_pp_tokens"))
    lem = lemmatize(staged, key, "_pp_tokens", dictionary, "_pp_lemmas", carry=list(carry))
    return lem.select(key, *carry, tx.join_tokens(tx.drop_words("_pp_lemmas", stopwords)).alias(out))


def clean_corpus(archive: DataFrame, dictionary: DataFrame, stopwords: list[str]) -> DataFrame:
    """Clean corpus of an article archive: doc_id, lemmatized_text, category (raw)."""
    docs = archive.select(F.col("id").alias("doc_id"), "category",
                          tx.compose_text("title", "description").alias("_raw"))
    return preprocess(docs, "doc_id", dictionary, stopwords, F.col("_raw"), carry=["category"])


def unlisted_forms(archive: DataFrame, dictionary: DataFrame, stopwords: list[str]) -> DataFrame:
    """Tokens (after cleaning and the first stop-word pass) missing from the
    lemma dictionary: form, n, n_docs, first_doc."""
    toks = archive.select(F.col("id").alias("doc_id"),
                          tx.drop_words(clean_tokens(archive), stopwords).alias("t"))
    occ = toks.select("doc_id", F.explode("t").alias("form"))
    forms = dictionary.select(F.col("_lx_form").alias("form"))
    missing = occ.join(broadcast_if_small(forms), "form", "left_anti")
    per_doc = missing.groupBy("form", "doc_id").agg(F.count(F.lit(1)).alias("k"))
    return per_doc.groupBy("form").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_docs"),
                                       F.min("doc_id").alias("first_doc"))
