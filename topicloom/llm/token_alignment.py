"""Alignment of two tokenizers on the same texts: a byte-level BPE and a SentencePiece model.

Both tokenizers report where in the text their tokens lie, which gives coarse cuts: the one by
characters, the other by bytes. A token that ends inside a character, or that stands for a single
byte of one, is placed by the bytes that it decodes to. Where tokens of both end at the same byte, the
text is cut into groups, and the two tokens that end there are linked. How often the corpus links two
ids shows which token of one vocabulary stands for which of the other.

Neither tokenizer joins a word with the space behind it, so a text can be cut before single spaces. Each
distinct word is then encoded once for many texts, however often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm.batches import ranges, text_slices
from topicloom.llm.frequent import frequent_from
from topicloom.sources import shipping, storage

# Words are remembered until they hold this many characters together, and encoded this many characters at once.
MEMORY_CHARS = 5_000_000
ENCODE_CHARS = 20_000
# Links whose counts are sent to every task; others are looked up by a shuffle.
FREQUENT_LINKS = 1_000_000
WORD_START = re.compile(r"(?<=\S)(?= \S)")


def byte_level_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _refined(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``coarse``, but for those ``inside`` a character the decoded ``sizes`` since the last sure end."""
    if not inside.any():
        return coarse
    decoded = np.cumsum(sizes)
    sure = np.maximum.accumulate(np.where(inside, -1, np.arange(len(coarse))))
    start = np.where(sure >= 0, coarse[sure] - decoded[sure], 0)
    return np.where(inside, start + decoded, coarse)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens; remembers words that it has seen."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        """``byte_vocabulary``: the JSON of a byte-level BPE. ``piece_model``: a SentencePiece model."""
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        own = byte_level_characters()
        a_bytes = [b""] * (1 + max(self.a.get_vocab().values()))
        for token, i in self.a.get_vocab().items():
            a_bytes[i] = bytes(own[c] for c in token) if all(c in own for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_byte = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(pieces, self.b_byte)]
        self.a_bytes, self.b_bytes = np.array(a_bytes, object), np.array(b_bytes, object)
        self.a_size, self.b_size = (np.array(list(map(len, side))) for side in (a_bytes, b_bytes))
        # Each id as it stands in a list of groups: before another of its kind, and as the last one in its group.
        self.names = np.array([f"{i}{mark}" for size, last in ((len(a_bytes), "|"), (len(b_bytes), ";")) for i in range(size) for mark in (",", last)], object)
        self.places: dict[str, int] = {}  # of words in the lists below; -1 for those that tokens don't give back
        self.groups: list[str] = []
        self.sizes = np.zeros((3, 0), np.int64)  # tokens of A, tokens of B and links of each word
        self.links = np.zeros(0, np.int64)
        self.room = MEMORY_CHARS

    def _forget(self) -> None:
        """Make room: of the words seen first, which are mostly frequent ones, a third of the memory stays."""
        kept, self.room = {}, MEMORY_CHARS
        for word, at in self.places.items():
            if at == len(kept) and self.room > MEMORY_CHARS * 2 // 3:
                kept[word] = at
                self.room -= len(word)
        self.places, self.groups, self.sizes = kept, self.groups[: len(kept)], self.sizes[:, : len(kept)]
        self.links = self.links[: self.sizes[2].sum()]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers for a text that starts with a space; None if tokens don't give back the text."""
        whole = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        pieces = self.b.encode(whole[1:], return_type="offset_mapping")
        b = np.array(pieces["ids"], np.int64)
        if b"".join(self.a_bytes[a].tolist()) != whole or b"".join(self.b_bytes[b].tolist()) != whole:
            return None
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(a))
        at = spans[1::2]
        inside = np.append(spans[2::2] < at[:-1], False)
        if len(whole) != len(text):
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.cumsum(np.concatenate([[0], 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)]))[at]
        b_ends = np.fromiter(chain.from_iterable(pieces["offsets"]), np.int64, 2 * len(b))[1::2] + 1  # the model puts the first space there itself
        return a, _refined(at, inside, self.a_size[a]), b, _refined(b_ends, self.b_byte[b], self.b_size[b])

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` as one text and remember the groups and links of each."""
        found = self.tokens("".join(words))
        if found is None:
            if len(words) == 1:
                self.places[words[0]] = -1
            else:  # narrow it down to the words that can't be given back
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        a, a_ends, b, b_ends = found
        at = np.minimum(np.searchsorted(b_ends, a_ends), len(b_ends) - 1)
        last_a = np.flatnonzero(b_ends[at] == a_ends)
        last_b = at[last_a]
        # In the list of groups, the tokens of A in a group stand behind all tokens of the groups before, and before those of B.
        a_cuts, b_cuts = np.append(0, last_a + 1), np.append(0, last_b + 1)
        order = np.zeros(len(a) + len(b), np.int64)
        a_codes, b_codes = 2 * a, 2 * (b + len(self.a_bytes))
        a_codes[last_a] += 1
        b_codes[last_b] += 1
        order[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a_codes
        order[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b_codes
        names = self.names[order].tolist()
        ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words])
        cuts = np.append(0, np.searchsorted(a_ends[last_a], ends) + 1)
        self.sizes = np.concatenate([self.sizes, [np.diff(a_cuts[cuts]), np.diff(b_cuts[cuts]), np.diff(cuts)]], axis=1)
        self.links = np.concatenate([self.links, a[last_a] << 32 | b[last_b]])
        borders = (a_cuts + b_cuts)[cuts].tolist()
        self.places.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(names[x:y]) for x, y in zip(borders[:-1], borders[1:])]

    def _learn_all(self, words: list[str]) -> None:
        batch, held = [], 0
        for word in words:
            if "▁" in word:  # the mark for a space; it would come back as one
                self.places[word] = -1
            elif word[-1].isspace() or word[1].isspace():  # only a word between single spaces can stand beside others
                self._learn([word])
            else:
                batch.append(word)
                held += len(word)
                if held > ENCODE_CHARS:
                    self._learn(batch)
                    batch, held = [], 0
        if batch:
            self._learn(batch)

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, np.ndarray]]:
        """Per text: tokens of each tokenizer, groups as in ``a,a|b;a|b,b``, and the links, A's id in the upper 32 bits."""
        split = [WORD_START.split(" " + t) if t else [] for t in texts]
        words = set(chain.from_iterable(split))
        new = [w for w in words if w not in self.places]
        if sum(map(len, new)) > self.room:
            self._forget()
            new = [w for w in words if w not in self.places]
        self.room -= sum(map(len, new))
        self._learn_all(new)
        starts, out = np.cumsum(self.sizes[2]) - self.sizes[2], []
        for words in split:
            at = list(map(self.places.__getitem__, words))
            if not at or min(at) < 0:
                out.append((0, 0, "", self.links[:0]))
                continue
            a, b, _ = self.sizes[:, at].sum(1).tolist()
            out.append((a, b, "".join(map(self.groups.__getitem__, at))[:-1], self.links[ranges(starts[at], starts[at] + self.sizes[2, at])]))
        return out


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of two tokenizers for every text, cut into groups where both end.

    ``byte_vocabulary`` and ``piece_model`` are paths of files that the driver can read. A text is encoded without special
    tokens and with a space before it. Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``, ids
    in order) and the distinct linked id pairs as ``links``: ``pair`` (first id times 2^32 plus the second) and ``times``.
    NULL and empty texts have no tokens, nor have texts that the tokens of either tokenizer don't give back, such as
    those that hold U+2581. Any type of key will do, NULL and repeated ones too; other columns are ignored.
    """
    shipping.ship_package(docs.sparkSession)
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        sent = docs.sparkSession.sparkContext.broadcast({"files": (f.read(), g.read())})
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "aligner" not in sent.value:  # one for all tasks of this Python process, so that words stay known
            sent.value["aligner"] = Aligner(*sent.value["files"])
        aligner = sent.value["aligner"]
        for batch in batches:
            for part in text_slices(batch):
                a, b, groups, links = zip(*aligner.align(part.column("text").to_pylist()))
                distinct = [np.unique(x, return_counts=True) for x in links]
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([p for p, _ in distinct])), pa.array(np.concatenate([n for _, n in distinct]).astype(np.int32))], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(list(map(len, links)), pa.int64()), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p) for p, _ in distinct)]), pa.int32()), pairs)],
                    ["key", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: int>>").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n``, how many links of the corpus hold it, and ``best``, whether no pair with the same second id has more."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.pair").agg(F.sum("l.times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    return counts.withColumn("best", F.col("n") == most)


def link_support(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` instead of ``links``: how well the corpus supports a text's links.

    ``n_best`` counts the links that are their second id's most frequent ones, ties included; ``count_sum`` adds up how often
    each link occurs in the corpus.
    """
    rows = storage.materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = storage.materialize(link_counts(rows), "links")
    least = frequent_from(counts, frequent)
    links = rows.select("_row", F.explode("links").alias("l")).select("_row", "l.pair", "l.times")
    met = links.join(F.broadcast(counts.filter(F.col("n") >= least)), "pair", "left")

    def support(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = support(met.filter("n is not null"))
    if least > 1:
        rare = met.filter("n is null").drop("n", "best").join(counts.filter(F.col("n") < least), "pair")
        sums = sums.union(support(rare)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.withColumn("n_links", F.col("n_groups")).drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links of two public tokenizers over all documents; their files lie in the folder TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
