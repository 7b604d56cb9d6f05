"""Shards, piece encoding, token totals and URL lists over made-up rows."""

from __future__ import annotations

import random
import zlib
from datetime import datetime

from sentencepiece import SentencePieceProcessor

from kibble.llm.balanced_shards import best_fit, fit_into, shard_documents
from kibble.llm.piece_encoding import PIECE_MODEL, decode_documents, encode_documents, piece_encoder
from kibble.llm.token_rollups import commit_changes, count_tokens, distinct_text_totals, token_totals
from kibble.llm.url_lists import check_captures
from kibble.llm.word_ids import vocabulary_path


def test_best_fit_takes_the_tightest_shard():
    assert best_fit([7, 6, 3, 3, 1], 10) == [0, 1, 0, 1, 1]
    assert best_fit([7, 6, 5], 10, most=2) is None and best_fit([11], 10) is None
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 500) for _ in range(3000)), reverse=True)
    sums = [0] * 24
    for size, shard in zip(sizes, fit_into(sizes, 24), strict=True):
        sums[shard] += size
    assert max(sums) <= 1.003 * sum(sizes) / 24 and min(sums) > 0.9 * sum(sizes) / 24


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = ["w" * rng.randint(0, 900) + str(i) for i in range(3000)] + ["copy " * 20] * 200 + [None, "", "é"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, "no id", "x")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)).collect()
    assert len(got) == len(rows)
    by, copies = {}, set()
    for r in got:
        by.setdefault(r.shard, []).append(r)
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        if text.startswith("copy"):
            copies.add(r.shard)
    assert len(copies) == 1 and sorted(by) == list(range(24))
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by.values())
    sums = [sum(r.size for r in rows) for rows in by.values()]
    assert max(sums) < 1.05 * sum(sums) / 24
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pieces_equal_the_library(spark):
    """Made-up strings of spaces, marks, unknown characters and spelt-out control pieces."""
    library = SentencePieceProcessor(model_file=vocabulary_path(None, PIECE_MODEL))
    rng = random.Random(3)
    parts = ["a", "Z", "é", " ", "   ", "the", "ing", "'s", "12", "\n", "漢", "🙂", "▁", "</s>", "<0x41>", "\x00", "....", "-----", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + [" " * 50 + "x", "aeiou" * 5000]
    encoder = piece_encoder(None)
    assert all(encoder.encode(t) == library.encode(t) for t in texts)
    rows = list(enumerate(texts[:200])) + [(None, None), (3, texts[3])]
    got = decode_documents(encode_documents(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    want = sorted((str(i), [*library.encode(t or ""), 2]) for i, t in rows)
    assert sorted((str(r.doc_id), list(r.ids)) for r in got) == want
    assert all(r.text == library.decode(list(r.ids)) for r in got)


def test_totals_follow_changes_and_repeated_commits(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame([(*r[:2], "v1", *r[2:]) for r in rows],
                                     "source string, lang string, tokenizer string, before long, after long")

    commit_changes(batch(("a", "en", None, 10), ("a", "en", None, 5), ("b", None, None, 7)), scratch, "1")
    for _ in range(2):
        commit_changes(batch(("a", "en", 10, None), ("a", "en", 5, 6), ("b", None, 7, None), ("c", "de", None, None)), scratch, "2")
    assert [tuple(r) for r in token_totals(spark, scratch).collect()] == [("a", "en", "v1", 1, 6)]
    docs = spark.createDataFrame([(1, "Two words", "s", None), (None, None, None, "en")], "doc_id long, text string, source string, lang string")
    assert sorted(r.n_tokens for r in count_tokens(docs).collect()) == [0, 2]


def test_repeated_rows_and_rows_without_id_count_once(spark, scratch):
    rows = [(1, "two words", "a", "en"), (1, "two words", "a", "en"), (None, "two words", "b", "en"), (None, "no id", "b", "en"), (None, "no id", "b", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted((r.source, r.documents, r.tokens) for r in distinct_text_totals(spark, scratch).collect()) == [("a", 1, 2), ("b", 1, 2)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(month, number=1):
        return datetime(2024, month, number)

    changes = [("bad.org", day(2), True), ("bad.org", day(4), False), ("BAD.org", day(6), True), ("bad.org", day(7), True),
               ("x.bad.org", day(3), True), (None, day(1), True), ("ok.org", None, True)]
    cases = [("http://bad.org/a", day(1), None), ("http://bad.org:80/a", day(2), "bad.org"), ("https://u@A.bad.org?q", day(3), "bad.org"),
             ("http://x.bad.org.", day(3, 2), "x.bad.org"), ("http://bad.org", day(4), None), ("http://bad.org", day(8), "bad.org"),
             ("http://notbad.org", day(3), None), ("no url", day(3), None), (None, day(3), None), ("http://bad.org", None, None)]
    captures = spark.createDataFrame([(i, u, t, "x") for i, (u, t, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp, entry string")
    got = check_captures(captures, spark.createDataFrame(changes, "domain string, changed_at timestamp, listed boolean"))
    assert {r.page_id: r.entry for r in got.collect()} == {i: e for i, (*_, e) in enumerate(cases)}
    assert got.where("blocked != (entry is not null)").count() == 0
