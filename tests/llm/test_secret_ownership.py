"""Secrets against plain Python patterns, and how copies of texts bear on live-looking values. All credentials are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from topicloom.llm import secret_scan

BASE = {"assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile(r"[0-9a-f]+"), 0, 32)}
LIVE, EXAMPLE, SHARED = "qX7vR2mK9tLw4Zp8Yb", "aB3dE5fG7hJ9kL1mN2", "zT6yU8iO0pA2sD4fG6"


def by_hand(text):
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(BASE.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    counts = [sum(kind == k for *_, k in spans) for kind in BASE]
    return *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)).encode()).hexdigest()


def test_base_finds_and_ownership(spark):
    texts = [(f"my key is {LIVE} ok", "a"), (f"my key is {LIVE} ok", "b"), *[(f"page {i} shows {EXAMPLE}", "a") for i in range(5)],
             (f"one {SHARED}", "a"), (f"two {SHARED}", "b"), ("é🙂 PassWord = 'abc.def-12' token:short AKIA" + "B2" * 8 + " " + "0af" * 12, "a"),
             ("secret=" + "0a" * 20, "b"), (None, "a"), ("", None), ("0a" * 15 + "g" + "0a" * 16, "a"), ("x " * 50_000 + "api_key: 12345678", "b")]
    docs = spark.createDataFrame([(str(i), t, s, 1) for i, (t, s) in enumerate(texts)], "doc_id string, text string, source string, spans int")
    rows = {int(r.doc_id): r for r in secret_scan.scan_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert len(rows) == len(texts)
    for i, (text, _) in enumerate(texts):
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex, rows[i].base_sha256) == by_hand(text), text
    assert all(rows[i].spans == "other:10:28" for i in (0, 1))  # a copy of the whole text in another source hides nothing
    assert all((rows[i].spans, rows[i].n_copied) == ("", 1) for i in range(2, 9))  # many pages of one source, and two sources
