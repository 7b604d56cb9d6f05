"""Packing: exact ids, whole sequences and the sequence count of plain best fit decreasing."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kibble.llm.best_fit_packing import pack_documents, pack_pieces, plan_packing, token_pieces
from kibble.llm.word_ids import WORD_VOCABULARY, vocabulary_path, word_encoder


def plain_best_fit(lengths, capacity):
    """Sequences that best fit decreasing opens when it places one piece at a time."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at == len(rooms):
            room, opened = capacity, opened + 1
        else:
            room = rooms.pop(at)
        insort(rooms, room - length)
    return opened


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_opens_as_many_sequences_as_placing_one_by_one(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = plan_packing(counts, 30)
    used = {}
    for row in plan.itertuples():
        later = plan[(plan.length == row.length) & (plan["rank"] > row.rank)]["rank"]
        for k in range((later.min() if len(later) else counts[row.length]) - row.rank):
            used.setdefault(row.first + k // row.each, []).append((row.filled + k % row.each * row.length, row.length))
    for spans in used.values():
        ends = [0]
        for start, length in sorted(spans):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] <= 30
    assert sum(map(len, used.values())) == len(lengths)
    assert len(used) == plain_best_fit(lengths, 30)


def test_word_wise_ids_equal_the_library(spark):
    """Made-up strings of letters, marks, spaces and special tokens that stress the split pattern."""
    path = vocabulary_path(None, WORD_VOCABULARY)
    library, random_ = Tokenizer.from_file(path), random.Random(5)
    parts = ["a", "Z", "É", "é", " ", " ", "'s", "'LL", "1", "ß", "Σ", "İ", "\n", "\x1c", "漢", "🙂", "\x00",
             "<|endoftext|>", "</w>", "_", "$$", "-", "The", "ing"]
    for _ in range(3000):
        text = "".join(random_.choices(parts, k=random_.randint(0, 12)))
        ids = np.frombuffer(word_encoder(path).encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_hold_whole_documents(spark):
    """Made-up rows: NULL and empty texts, a repeated row, a missing id, a long text, clashing columns."""
    rows = [(1, "One two three", 7), (1, "One two three", 7), (2, None, 7), (3, "", 7), (None, "no id", 7),
            (4, "word " * 300, 7), (5, "x" * 3000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    library = Tokenizer.from_file(vocabulary_path(None, WORD_VOCABULARY))
    want = sorted(((d or -1), [*library.encode(t or "", add_special_tokens=False).ids, 1]) for d, t, _ in rows)
    pieces = token_pieces(docs, capacity=64).collect()
    packed = pack_documents(docs, capacity=64).collect()
    assert len(pieces) == len(packed)
    checks = {(p.doc_id, p.piece): zlib.crc32(p.ids) for p in pieces}
    assert all(checks[p.doc_id, p.piece] == p.ids_crc32 for p in packed)
    assert sum(len(ids) for _, ids in want) == sum(p.length for p in packed)
    got = {}
    for p in sorted(pieces, key=lambda p: p.start):
        got.setdefault(p.doc_id or -1, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert got[4] == dict(want)[4] and got[-1] == dict(want)[-1] and got[2] == [1]
    filled = {}
    for p in sorted(packed, key=lambda p: p.offset):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64 and len(filled) == plain_best_fit([p.length for p in packed], 64)


def test_no_pieces_pack_into_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, piece int, start long, length long")
    assert pack_pieces(empty).count() == 0


def test_packing_keeps_other_columns(spark):
    """Made-up rows whose further columns are named like those that packing works with."""
    rows = [(i, 0, 0, 1 + i % 5, f"n{i}", f"p{i}", i, -1, f"r{i}") for i in range(40)]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, start long, length long, nth_of_length string, place string, block int, offset int, row string")
    packed = pack_pieces(pieces, 10)
    assert packed.columns == [c for c in pieces.columns if c != "offset"] + ["sequence_id", "offset"]
    kept = sorted(tuple(r)[:-2] for r in packed.collect())
    assert kept == [(*r[:7], r[8]) for r in rows]
    assert packed.agg({"offset": "min"}).first()[0] == 0
