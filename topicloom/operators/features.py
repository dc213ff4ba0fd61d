"""Features: n-gram terms, TF-IDF, index vocabularies, id sequences, word
vectors, embedding tables and mean pooling.

A document stays one row from its text to its TF-IDF vector: its terms are
counted and weighted where the row lies, a bounded number of tokens at a time,
so neither shuffles nor memory grow with the number of terms. Only the
vocabulary's counts are shuffled, and those are summed per task before.
Vocabularies are capped (10,000 terms, 50,000 words) and so are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions import text as tx
from topicloom.operators.bounded import broadcast_bounded, collect_bounded
from topicloom.sources.shipping import ship_package

# Runs of two or more Unicode letters, digits or underscores (a word-char run).
TERM_TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"

PAD, UNK = "<PAD>", "<UNK>"

# The unigram and bigram terms of :func:`ngram_terms`, as an MLlib
# SQLTransformer statement over a text column (``{text}``).
TERMS_SQL = (
    "SELECT *, concat(_t, transform(slice(_t, 2, greatest(size(_t), 1)), "
    "(x, i) -> concat(_t[i], ' ', x))) AS terms FROM ("
    "SELECT *, regexp_extract_all(lower(coalesce({text}, '')), '[\\\\p{{L}}\\\\p{{N}}_]{{2,}}', 0) AS _t "
    "FROM __THIS__)"
)


def term_tokens(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TERM_TOKEN_PATTERN), 0)


def ngram_terms(docs: DataFrame, doc: str = "doc_id", text: str = "lemmatized_text", keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns to ``keep`` and ``tokens`` per document.

    The terms of a document are its tokens and the pairs 'a b' of neighbouring ones. Pairs are formed where
    terms are counted, so that texts don't travel twice.
    """
    return docs.select(F.col(doc).alias("doc_id"), *keep, term_tokens(text).alias("tokens"))


# List elements (tokens, weights) of documents that are worked on at once; a longer document stands alone.
SLICE_ELEMENTS = 250_000


def list_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_ELEMENTS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices that begin at most ``limit`` elements of the list ``column`` apart, or hold one row."""
    starts = batch.column(column).offsets.to_numpy()[:-1]
    cuts = np.flatnonzero(np.diff((starts - starts[:1]) // limit)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and code of every term of the ``tokens``, repeats included, and the distinct terms that the codes stand for.

    Pairs are told apart by the codes of their tokens, so that only the text of distinct ones is put together.
    """
    tokens = batch.column("tokens")
    coded = tokens.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets.to_numpy()))
    same = rows[1:] == rows[:-1]
    pairs = pa.array(codes[:-1][same] * len(words) + codes[1:][same]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1))
    texts = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), " ")
    return np.concatenate([rows, rows[1:][same]]), np.concatenate([codes, pairs.indices.to_numpy() + len(words)]), pa.concat_arrays([words, texts])


def _counts(rows: np.ndarray, codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, code, number) of each distinct pair of row and code, in order; codes are below ``width``."""
    cells, n = np.unique(rows * width + codes, return_counts=True)
    return cells // max(width, 1), cells % max(width, 1), n


def map_slices(docs: DataFrame, column: str, fun: Callable[[pa.RecordBatch], list], made: str, keep: list[str] = (),
               limit: int = SLICE_ELEMENTS) -> DataFrame:
    """Rows made by ``fun``, which gets ``docs`` in slices by the list ``column`` and returns the columns
    to ``keep``, then those that the schema ``made`` names."""
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(made).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in list_slices(batch, column, limit):
                yield pa.RecordBatch.from_arrays(fun(part), names)

    return docs.mapInArrow(run, schema)


def term_counts(terms: DataFrame) -> DataFrame:
    """doc_id, term, n: the distinct terms of each document."""
    def count(part: pa.RecordBatch) -> list:
        rows, codes, terms = _terms(part)
        rows, codes, n = _counts(rows, codes, len(terms))
        return [part.column("doc_id").take(pa.array(rows)), terms.take(pa.array(codes)), pa.array(n, pa.int32())]

    return map_slices(terms.select("doc_id", "tokens"), "tokens", count, "term string, n int", ["doc_id"])


def term_totals(terms: DataFrame) -> DataFrame:
    """term, df, total: documents that hold each term, and how often all of them do."""
    def count(part: pa.RecordBatch) -> list:
        rows, codes, terms = _terms(part)
        width = len(terms)
        return [terms, pa.array(np.bincount(_counts(rows, codes, width)[1], minlength=width)), pa.array(np.bincount(codes, minlength=width))]

    partial = map_slices(terms.select("tokens"), "tokens", count, "term string, df long, total long")
    return partial.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))


def tfidf_fit(train_terms: DataFrame, n_docs: int | Column, min_df: int = 3, max_df: Fraction = Fraction(7, 10),
              max_features: int = 10_000) -> DataFrame:
    """term, idx, df, idf fitted on training documents.

    Keep 3 <= df <= 0.7 n, then the ``max_features`` terms with the largest
    total count (ties to the smaller term), numbered in code-point order.
    idf = ln((1 + n) / (1 + df)) + 1, with n counting empty documents too.
    """
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    kept = term_totals(train_terms).where((F.col("df") >= min_df) &
                                          (F.col("df") * max_df.denominator <= n * max_df.numerator))
    top = kept.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    w = Window.orderBy("term")
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("idx"), "df",
                      (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))


def tfidf_vectors(terms: DataFrame, vocab: DataFrame, vocab_bound: int = 10_000) -> DataFrame:
    """The rows of ``terms`` with ``idx`` and ``val`` in place of the tokens: n x idf of each known term, L2-normalised.

    Documents without known terms get empty arrays. ``vocab_bound`` is the fitted vocabulary's size cap."""
    known = sorted(collect_bounded(vocab.select("idx", "term", "idf"), vocab_bound, "TF-IDF vocabulary"))
    names, idf = pa.array([r.term for r in known], pa.string()), np.array([r.idf for r in known], np.float64)
    idx = np.array([r.idx for r in known], np.int32)
    kept = [c for c in terms.columns if c != "tokens"]

    def weigh(part: pa.RecordBatch) -> list:
        rows, codes, texts = _terms(part)
        places = pc.fill_null(pc.index_in(texts, value_set=names), -1).to_numpy()[codes]
        found = places >= 0
        rows, places, n = _counts(rows[found], places[found], len(names))
        raw = n * idf[places]
        norm = np.sqrt(np.bincount(rows, raw * raw, minlength=part.num_rows))
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (idx[places], raw / norm[rows])]
        return [*(part.column(c) for c in kept), *lists]

    return map_slices(terms, "tokens", weigh, "idx array<int>, val array<double>", kept)


def tfidf_rows(vectors: DataFrame) -> DataFrame:
    """doc_id, idx, weight: the non-zero weights of :func:`tfidf_vectors`, one a row."""
    cells = vectors.select("doc_id", F.explode(F.arrays_zip("idx", "val")).alias("_c"))
    return cells.select("doc_id", F.col("_c.idx").alias("idx"), F.col("_c.val").alias("weight")).where(F.col("weight") != 0)


def tfidf_transform(terms: DataFrame, vocab: DataFrame, vocab_bound: int = 10_000) -> DataFrame:
    """doc_id, idx, weight: n x idf, L2-normalised per document over known terms."""
    return tfidf_rows(tfidf_vectors(terms, vocab, vocab_bound))


def index_vocab(train_docs: DataFrame, doc: str = "doc_id", text: str = "lemmatized_text",
                min_count: int = 2, max_size: int = 50_000) -> DataFrame:
    """word, idx, n: '<PAD>' 0, '<UNK>' 1, then frequent training words from 2."""
    occ = train_docs.select(F.col(doc).alias("doc_id"), F.posexplode(tx.split_words(text)).alias("pos", "word"))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "pos")).alias("_f"))
    order = [F.col("n").desc(), F.col("_f").asc()]
    top = counts.where(F.col("n") >= min_count).orderBy(*order).limit(max_size)
    words = top.select("word", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int").alias("idx"),
                       F.col("n").cast("long").alias("n"))
    spark = train_docs.sparkSession
    special = spark.createDataFrame([(PAD, 0, None), (UNK, 1, None)], "word string, idx int, n bigint")
    return special.unionByName(words)


def encode_sequences(docs: DataFrame, vocab: DataFrame, doc: str = "doc_id", text: str = "lemmatized_text",
                     max_len: int = 200, vocab_bound: int = 50_002, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns to ``keep`` and ids: first ``max_len`` words as ids (unknown 1), right-padded with 0."""
    real = collect_bounded(vocab.where(~F.col("word").isin(PAD, UNK)).select("word", "idx"), vocab_bound, "index vocabulary")
    # The last place stands for unknown words.
    names, places = pa.array([r.word for r in real], pa.string()), np.array([*(r.idx for r in real), 1], np.int32)

    def encode(part: pa.RecordBatch) -> list:
        words = part.column("words")
        sizes = np.diff(words.offsets.to_numpy())
        ids = np.zeros((part.num_rows, max_len), np.int32)
        ids[np.arange(max_len) < sizes[:, None]] = places[pc.fill_null(pc.index_in(words.flatten(), value_set=names), -1).to_numpy()]
        ends = pa.array(np.arange(part.num_rows + 1) * max_len, pa.int32())
        return [*(part.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array(ids.ravel()))]

    kept = ["doc_id", *keep]
    words = docs.select(F.col(doc).alias("doc_id"), *keep, F.slice(tx.split_words(text), 1, max_len).alias("words"))
    return map_slices(words, "words", encode, "ids array<int>", kept)


def parse_word_vectors(lines: DataFrame) -> DataFrame:
    """word, vector array<float> from the text form; line 0 (count, dim) skipped."""
    body = lines.where(F.col("line_no") > 0)
    parts = body.select("line_no", F.split(F.col("line"), " ").alias("f"))
    header = lines.where(F.col("line_no") == 0).select(F.split("line", " ")[1].cast("int").alias("d"))
    dim = header.scalar()
    return parts.select(F.col("f")[0].alias("word"),
                        F.slice("f", 2, dim).cast("array<float>").alias("vector"), "line_no")


def uniform_noise(seed: int, word: Column, dim: int, low: float = -0.05, high: float = 0.05) -> Column:
    """Deterministic uniform values in [low, high) from (seed, word, position)."""
    def one(i):
        h = F.xxhash64(F.lit(seed), word, F.lit(i))
        u = (F.shiftrightunsigned(h, 11).cast("double")) / float(1 << 53)
        return (F.lit(low) + u * (high - low)).cast("float")
    return F.array(*[one(i) for i in range(dim)])


def embedding_table(vocab: DataFrame, vectors: DataFrame, dim: int, seed: int = 42,
                    vocab_bound: int = 50_002) -> DataFrame:
    """idx, word, pretrained, vector: the pretrained vector, else seeded noise."""
    # Cut to the vocabulary first: a pretrained table can hold gigabytes of vectors.
    known = vectors.join(broadcast_bounded(vocab.select("word"), vocab_bound), "word", "left_semi")
    v = known.groupBy("word").agg(F.min_by("vector", "line_no").alias("_v"))
    j = vocab.select("idx", "word").join(v, "word", "left")
    return j.select("idx", "word", F.col("_v").isNotNull().alias("pretrained"),
                    F.coalesce(F.col("_v"), uniform_noise(seed, F.col("word"), dim)).alias("vector"))


# Numbers of gathered word vectors that a task holds at once.
POOL_NUMBERS = 5_000_000


def mean_pool(sequences: DataFrame, embeddings: DataFrame, dim: int, max_len: int = 200,
              vocab_bound: int = 50_002) -> DataFrame:
    """The rows of ``sequences`` with ``pooled``, the mean of the embedding rows over all ``max_len`` positions, in place of the ids.

    Every task gets the capped table of vectors and sums up its own documents, so no vector is ever
    copied per document. Padding is counted, not gathered.
    """
    rows = collect_bounded(embeddings.select("idx", "vector"), vocab_bound, "embedding table")
    table = np.zeros((max((r.idx for r in rows), default=0) + 1, dim), np.float32)
    for r in rows:
        table[r.idx] = r.vector

    def pool(part: pa.RecordBatch) -> list:
        ids = part.column("ids")
        flat, docs = ids.flatten().to_numpy(), np.repeat(np.arange(part.num_rows), np.diff(ids.offsets.to_numpy()))
        word = flat != 0
        total = np.bincount(docs[~word], minlength=part.num_rows)[:, None] * table[0].astype(np.float64)
        held, starts = np.unique(docs[word], return_index=True)
        if len(held):
            total[held] += np.add.reduceat(table[flat[word]], starts, dtype=np.float64)
        ends = pa.array(np.arange(part.num_rows + 1) * dim, pa.int32())
        return [*(part.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array((total / max_len).ravel()))]

    kept = [c for c in sequences.columns if c != "ids"]
    return map_slices(sequences, "ids", pool, "pooled array<double>", kept, POOL_NUMBERS // dim)
