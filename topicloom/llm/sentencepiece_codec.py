"""SentencePiece encoding and decoding with a batched numpy Viterbi search.

Distinct words of equal length form a matrix and advance through the search
together, one end position at a time. Rolling hashes of all substrings ending
there probe the sorted hashes of the pieces, and vectorised maxima keep the best
piece and the back-pointer of every word.

Both model kinds of the SentencePiece format are supported:

* unigram: the path with the largest sum of piece scores wins;
* BPE: the result must equal the one that merging by piece rank gives. A path
  is that result exactly when merging would leave each of its neighbouring
  pieces apart, so a step is admissible only if that holds for the piece before
  it. One admissible path reaches each position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from topicloom.llm.batches import text_slices
from topicloom.sources import shipping

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
# Score distance of an unknown character below the worst piece.
UNKNOWN_PENALTY = 10.0
# A longer word is first cut wherever no piece can join two neighbouring characters.
LONG_WORD = 48
# Word encodings kept for reuse inside one task; the store is emptied beyond it.
KEPT_WORDS = 400_000
# Model files are shipped to every task, so larger ones are refused.
MAX_MODEL_BYTES = 64_000_000
# Leading bits of a hash that are looked up first; most substrings end there.
LEADING = 20
# Answers kept about neighbouring pieces: a table with one place per trailing hash.
KEPT_PAIRS = 1 << 21


@dataclass
class Pieces:
    """Lookup tables of a model, small enough to ship to every task."""

    kind: int
    hashes: np.ndarray  # sorted hashes of the searchable pieces
    ids: np.ndarray  # piece id of each hash
    score: np.ndarray  # by id
    rank: np.ndarray  # by id: order in which merging prefers pieces; characters come first
    own_hash: np.ndarray  # by id
    length: np.ndarray  # by id, in characters
    left: np.ndarray  # by id: the two pieces whose merge made this one
    right: np.ndarray
    bytes_id: np.ndarray  # id of each of the 256 byte pieces, or -1
    unknown: int
    longest: int
    joined: frozenset = field(default_factory=frozenset)  # character pairs inside pieces
    text: list = field(default_factory=list)  # bytes of each piece for decoding
    present: np.ndarray | None = None  # which leading hash bits occur among the pieces
    encoder: Encoder | None = None


def _hash(codes: np.ndarray) -> int:
    h = 0
    for c in codes:
        h = (h * int(BASE) + int(c) + 1) % 2**64
    return h


def _merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last two parts when ``piece`` is merged by rank, or None if it never becomes one piece."""
    parts = list(piece)
    while len(parts) > 2:
        found = [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
        if not found:
            return None
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def load_pieces(model: bytes) -> Pieces:
    """Build the lookup tables from the bytes of a SentencePiece model file."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    norm = proto.normalizer_spec
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError("only models with identity normalisation and a leading space are supported")
    if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
        raise ValueError("pieces that span several words are not supported")
    if any(p.type == USER_DEFINED for p in proto.pieces):
        raise ValueError("user-defined pieces are not supported")
    kind = proto.trainer_spec.model_type
    if kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    n = len(proto.pieces)
    score = np.array([p.score for p in proto.pieces], dtype=np.float64)
    texts = [p.piece for p in proto.pieces]
    usable = [i for i, p in enumerate(proto.pieces) if p.type == NORMAL]
    order = sorted(usable, key=lambda i: (len(texts[i]) > 1, -score[i], i))
    rank = np.zeros(n, np.int64)
    rank[order] = np.arange(len(order))
    left, right = np.arange(n), np.arange(n)
    if kind == BPE:
        ids = {texts[i]: i for i in usable}
        merged = {texts[i]: int(rank[i]) for i in usable if len(texts[i]) > 1}
        kept = []
        for i in usable:
            if len(texts[i]) == 1:
                kept.append(i)
            elif (parts := _merge(texts[i], merged)) and parts[0] in ids and parts[1] in ids:
                left[i], right[i] = ids[parts[0]], ids[parts[1]]
                kept.append(i)
        usable = kept
    own = np.zeros(n, np.uint64)
    for i in usable:
        own[i] = _hash(map(ord, texts[i]))
    by_hash = np.array(sorted(usable, key=lambda i: own[i]), dtype=np.int64)
    as_byte = np.full(256, -1, np.int64)
    out = []
    for i, p in enumerate(proto.pieces):
        if p.type == BYTE:
            as_byte[int(p.piece[3:5], 16)] = i
            out.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type == NORMAL:
            out.append(p.piece.replace(SPACE, " ").encode())
        else:
            out.append(" ⁇ ".encode() if p.type == UNKNOWN else b"")
    present = np.zeros(1 << LEADING, bool)
    present[(own[by_hash] >> np.uint64(64 - LEADING)).astype(np.int64)] = True
    return Pieces(
        kind, own[by_hash], by_hash, score, rank, own, np.array([len(t) for t in texts]), left, right, as_byte,
        next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN), max(len(texts[i]) for i in usable),
        frozenset(t[i : i + 2] for t in (texts[i] for i in usable) for i in range(len(t) - 1)), out, present)


def _probe(p: Pieces, hashes: np.ndarray) -> np.ndarray:
    """Piece id of each hash, or -1."""
    out = np.full(len(hashes), -1, np.int64)
    maybe = np.flatnonzero(p.present[(hashes >> np.uint64(64 - LEADING)).astype(np.int64)])
    at = np.minimum(np.searchsorted(p.hashes, hashes[maybe]), len(p.hashes) - 1)
    out[maybe] = np.where(p.hashes[at] == hashes[maybe], p.ids[at], -1)
    return out


def _stay_apart(p: Pieces, a: np.ndarray, b: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Whether merging by rank leaves the neighbouring pieces ``a`` and ``b`` as they are.

    The last merges of both pieces are undone, latest first. If at some moment the
    two parts that meet at the border form a piece that ranks before the next merge,
    merging would have joined them.
    """
    a, b = a.copy(), b.copy()
    ok = np.ones(len(a), bool)
    limit = np.full(len(a), np.iinfo(np.int64).max)
    live = np.arange(len(a))
    with np.errstate(over="ignore"):
        while len(live):
            x, y = a[live], b[live]
            both = _probe(p, p.own_hash[x] * power[p.length[y]] + p.own_hash[y])
            joined = (both >= 0) & (2 * p.rank[both] < limit[live])
            ok[live[joined]] = False
            undo_a = ((p.rank[x] > p.rank[y]) | (p.length[y] == 1)) & (p.length[x] > 1)
            undo_b = ~undo_a & (p.length[y] > 1)
            limit[live] = np.where(undo_a, 2 * p.rank[x], 2 * p.rank[y] + 1)
            a[live] = np.where(undo_a, p.right[x], x)
            b[live] = np.where(undo_b, p.left[y], y)
            live = live[~joined & (undo_a | undo_b)]
    return ok


class Neighbours:
    """Remembers which neighbouring pieces merging leaves apart; a new pair takes the place of an old one."""

    def __init__(self, p: Pieces):
        self.pieces = p
        self.kept = np.full(KEPT_PAIRS, -1, np.int64)

    def apart(self, a: np.ndarray, b: np.ndarray, power: np.ndarray) -> np.ndarray:
        pair = a * len(self.pieces.length) + b
        place = (pair * 0x9E3779B1 >> 11) % KEPT_PAIRS
        held = self.kept[place]
        out = (held & 1).astype(bool)
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            out[new] = _stay_apart(self.pieces, a[new], b[new], power)
            self.kept[place[new]] = pair[new] * 2 + out[new]
        return out


def encode_words(p: Pieces, words: list[str], neighbours: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words of one length: a flat array and the number of ids per word."""
    n, size = len(words), len(words[0])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size)
    with np.errstate(over="ignore"):
        power = np.ones(max(p.longest, size) + 1, np.uint64)
        for i in range(1, len(power)):
            power[i] = power[i - 1] * BASE
        prefix = np.zeros((size + 1, n), np.uint64)
        for j in range(size):
            prefix[j + 1] = prefix[j] * BASE + codes[:, j] + np.uint64(1)
        worst = p.score[p.ids].min() - UNKNOWN_PENALTY
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        last = np.full((size + 1, n), -1, np.int64)  # the piece that ends here; -1: unknown character
        back = np.zeros((size + 1, n), np.int32)
        for j in range(1, size + 1):
            for i in range(max(0, j - p.longest), j):
                piece = _probe(p, prefix[j] - prefix[i] * power[j - i])
                found = np.flatnonzero((piece >= 0) & (best[i] > -np.inf))
                if p.kind == BPE:
                    found = found[best[j, found] == -np.inf]
                    if i and len(found):
                        before = last[i, found]
                        known = before >= 0
                        apart = np.ones(len(found), bool)
                        apart[known] = neighbours.apart(before[known], piece[found[known]], power)
                        found = found[apart]
                    total = np.zeros(len(found))
                else:
                    total = best[i, found] + p.score[piece[found]]
                    better = total > best[j, found]
                    found, total = found[better], total[better]
                best[j, found], last[j, found], back[j, found] = total, piece[found], i
            # A character without a piece of its own stands alone.
            alone = np.flatnonzero((_probe(p, prefix[j] - prefix[j - 1] * power[1]) < 0) & (best[j - 1] > -np.inf))
            total = best[j - 1, alone] + (worst if p.kind == UNIGRAM else 0)
            better = total > best[j, alone]
            alone = alone[better]
            best[j, alone], last[j, alone], back[j, alone] = total[better], -1, j - 1
    ends, at = np.full((n, size), -2, np.int64), np.full(n, size)
    rows = np.arange(n)
    while len(rows):
        ends[rows, at[rows] - 1] = last[at[rows], rows]
        at[rows] = back[at[rows], rows]
        rows = rows[at[rows] > 0]
    if p.bytes_id[0] >= 0:
        short = (ends == -1) & (codes < 128)
        ends[short] = p.bytes_id[codes[short]]
    taken = ends >= 0
    odd = np.flatnonzero((ends == -1).any(1))
    if not len(odd):
        return ends[taken], taken.sum(1)
    counts = taken.sum(1)
    ids = np.split(ends[taken], np.cumsum(counts)[:-1])
    for r in odd.tolist():
        own = []
        for j in np.flatnonzero(ends[r] > -2):
            if ends[r, j] >= 0:
                own.append(ends[r, j])
            elif p.bytes_id[0] >= 0:
                own += p.bytes_id[list(words[r][j].encode("utf-8", "replace"))].tolist()
            elif not own or own[-1] != p.unknown:
                own.append(p.unknown)
        ids[r] = np.array(own, np.int64)
        counts[r] = len(own)
    return np.concatenate(ids), counts


class Encoder:
    """Encodes texts, keeping the ids of words already seen by this task."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # No piece has a space mark behind another character, so words can be cut before one;
        # where no piece joins a line break to anything, they are cut there too.
        line = "" if any("\n" in pair for pair in pieces.joined) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + (f"|{line}" if line else ""))
        self.neighbours = Neighbours(pieces)
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.flat, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _cut(self, word: str) -> list[str]:
        joined, cuts = self.pieces.joined, [0]
        cuts += [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])]

    def _learn(self, words: list[str]) -> None:
        first = len(self.starts)
        by_length: dict[int, list[int]] = {}
        for k, w in enumerate(words):
            by_length.setdefault(len(w), []).append(k)
        starts, counts, flat, base = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [self.flat], len(self.flat)
        for members in by_length.values():
            step = max(1, 400_000 // len(words[members[0]]))
            for at in range(0, len(members), step):
                part = members[at : at + step]
                ids, n = encode_words(self.pieces, [words[k] for k in part], self.neighbours)
                starts[part] = base + np.cumsum(n) - n
                counts[part] = n
                flat.append(ids.astype(np.int32))
                base += len(ids)
        self.flat = np.concatenate(flat)
        self.starts = np.concatenate([self.starts, starts])
        self.counts = np.concatenate([self.counts, counts])
        for k, w in enumerate(words):
            self.seen[w] = first + k

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if len(self.seen) > KEPT_WORDS:
            self._forget()
        words, sizes = [], []
        for t in texts:
            own = self.word.findall(SPACE + t.replace(" ", SPACE)) if t else []
            if own and len(max(own, key=len)) > LONG_WORD:
                own = [x for w in own for x in (self._cut(w) if len(w) > LONG_WORD else [w])]
            words += own
            sizes.append(len(own))
        if new := [w for w in dict.fromkeys(words) if w not in self.seen]:
            self._learn(new)
        which = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        counts = self.counts[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.flat[np.repeat(self.starts[which] - ends[:-1], counts) + np.arange(ends[-1])]
        borders = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
        return ids, np.diff(ends[borders])


def decode(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """Texts of consecutive id sequences; bytes that form no character become U+FFFD."""
    out, at = [], 0
    text = pieces.text
    for n in counts.tolist():
        joined = b"".join([text[i] for i in ids[at : at + n].tolist()]).decode("utf-8", "replace")
        out.append(joined[1:] if joined.startswith(" ") else joined)
        at += n
    return out


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, with a check of the way back.

    Returns ``key``, ``tokens`` (array<int>), ``n_tokens`` and ``restored``: whether
    decoding the ids gives the text again. It does not where the text itself holds the
    format's space mark U+2581, which decodes to a space. A NULL or empty text has no
    tokens. Rows with the same or a NULL key are encoded one by one; other columns are ignored.
    The model file is read once, where the job is started, and sent to the tasks.
    """
    if os.path.getsize(model_path) > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to send to every task")
    with open(model_path, "rb") as f:
        pieces = load_pieces(f.read())
    spark = docs.sparkSession
    shipping.ship_package(spark)
    sent = spark.sparkContext.broadcast(pieces)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        if pieces.encoder is None:  # one for all tasks of this Python process
            pieces.encoder = Encoder(pieces)
        encoder = pieces.encoder
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids, counts = encoder.encode(texts)
                back = decode(encoder.pieces, ids, counts)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                     pa.array(counts, pa.int32()), pa.array([a == b for a, b in zip(texts, back)])],
                    ["key", "tokens", "n_tokens", "restored"])

    key_type = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"key {key_type}, tokens array<int>, n_tokens int, restored boolean")
            .withColumnRenamed("key", key))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of all documents; the model defaults to the 32k BPE file in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
