"""Phrases against a plain count, over made-up texts and a given table."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kibble.llm import phrases
from kibble.llm.phrases import document_phrases

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """All counts in dictionaries, every longer candidate compared with every part of it."""
    total, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        held = set()
        for longer, n in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * n >= 100 * counts[longer[i : i + size]]:
                        held.add(longer[i : i + size])
        scored = []
        for p, a in candidates.items():
            if p in held:
                continue
            score, _, left, right = min(
                (1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))
            )
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _write(spark, scratch, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")


def test_made_up_texts(spark, scratch, monkeypatch):
    """Frequent and rare words, all signs, missing values; counted in small parts."""
    monkeypatch.setattr(phrases, "MIN_COUNT", 5)
    monkeypatch.setattr(phrases, "TOP_PHRASES", 40)
    monkeypatch.setattr(phrases, "COUNTED_WORDS", 3000)
    monkeypatch.setattr(phrases, "SPLIT_BYTES", 500)
    rng = random.Random(4)
    words = ["New", "new", "York", "é", "É", "a b", "x\x00", "the", "of", "\x1c", *[f"w{i}" for i in range(60)]]
    rows = []
    for i in range(900):
        text = "".join(
            rng.choice(["new york city hall now", rng.choice(words), rng.choice(words[:9])]) + rng.choice([" ", " ", " ", "\t", "  ", ".", ",\r\n", "\x0b"])
            for _ in range(rng.randint(0, 40)))
        rows.append((["en", None, "und", "fr"][i % 4], text))
    rows += [("en", None), ("xx", ""), ("de", "one two " * 50)] + [("en", "copied line of text\n")] * 30
    _write(spark, scratch, rows)
    got = sorted(map(tuple, document_phrases(spark, scratch).collect()))
    assert got == _plain(rows, 5, 40) and len(got) > 100


def test_whole_table(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["lang", "text"]).to_pydict()
    want = _plain(list(zip(table["lang"], table["text"], strict=True)), 100, 2000)
    assert sorted(map(tuple, document_phrases(spark, sf001).collect())) == want and want


@pytest.mark.parametrize("rows", [[], [("en", None)]])
def test_no_words(spark, scratch, rows):
    _write(spark, scratch, rows)
    assert document_phrases(spark, scratch).count() == 0
