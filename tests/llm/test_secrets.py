"""Secrets in made-up texts; every credential here is invented for the test."""

from __future__ import annotations

import base64
import os
import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kibble.llm.secrets import _sums_before, document_secrets, find_secrets, randomness

_FORMS = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]+"), 0, 16),
]


def _plain(text: str | None) -> list[tuple[int, int, int]]:
    return sorted(
        (m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(_FORMS) for m in form.finditer(text or "")
        if len(m[group]) >= least)


def _check(spark, data_dir, texts: dict):
    for r in document_secrets(spark, data_dir).collect():
        want = _plain(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, k, _ in want) for kind in range(3)]
        shown = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in want)
        assert r.base_sha256 == sha256(shown.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == [s for s in shown.split(",") if s]


def test_forms_in_made_up_texts(spark, scratch):
    rng = random.Random(5)
    parts = [
        "token", "TOKEN", "api_key", "ApiKey", "ſecret", "secret", "password", "=", ":", " ", " = ", '"', "'", "AKIA", "AKIAAKIA", "AB12",
        "ABCDEFGH1234567", "0123456789abcdef", "deadbeef", "漢字", "🙂", "é", "\n", "\t", "x", "some.value/1+2=", ".", "g",
    ]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 30))) for i in range(1500)}
    texts |= {5000: None, 5001: "", 5002: "🙂0123456789abcdef " * 3000 + "token=abcdefghijkl"}
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string").write.parquet(f"{scratch}/documents.parquet")
    _check(spark, scratch, texts)


def test_forms_in_a_whole_table(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    _check(spark, sf001, dict(zip(table["doc_id"], table["text"], strict=True)))


def test_sums_before(spark):
    sizes = [[], [4], [1, 2, 3], list(range(50))]
    got = spark.createDataFrame([(s,) for s in sizes], "s array<long>").select(_sums_before(F.col("s")).alias("b")).collect()
    assert [r.b for r in got] == [[sum(s[:i]) for i in range(len(s))] for s in sizes]


def test_random_strings_differ_from_language(spark):
    """Nearly all random strings pass; words, paths, patterns and numbers don't reach the same levels."""
    rng = random.Random(6)
    random_ones = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)] + [rng.randbytes(24).hex() for _ in range(300)]
    words = "international agreement settings default document transport electricity information management".split()
    others = ["-".join(rng.choices(words, k=4)) for _ in range(300)] + ["0123456789" * 4, "abcdefghijklmnopqrstuvwxyz0123456789", "ab" * 20, "x" * 40]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(random_ones + others)], "i int, s string")
    levels = [r.level for r in df.select("i", randomness(F.col("s")).alias("level")).orderBy("i").collect()]
    assert sum(n >= 8 for n in levels[:600]) >= 570
    assert sum(n >= 8 for n in levels[600:]) <= 3 and levels[-4:] == [-1] * 4


def test_unnamed_secrets_are_found(spark):
    rng = random.Random(7)
    secret = base64.b64encode(rng.randbytes(45)).decode()
    rows = [(i, f"see internationalisation-guidelines-{i % 7} and electromagnetically") for i in range(300)]
    rows += [(1000 + i, f"🙂 use {base64.b64encode(rng.randbytes(45)).decode()} here") for i in range(20)] + [(2000, f"é {secret}"), (None, secret)]
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2000] == [(2, 3, 2 + len(secret))] and found[None] == [(0, 3, len(secret))]
    assert sum(bool(found[1000 + i]) for i in range(20)) >= 18 and not any(found[i] for i in range(300))
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
