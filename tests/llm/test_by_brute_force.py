"""Token totals and URL lists against plain recomputation, and operators over empty tables.  All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tokenizers import Tokenizer

import corpus_pipeline
from kibble.llm.piece_encoding import encode_documents
from kibble.llm.token_rollups import distinct_text_totals
from kibble.llm.url_lists import check_captures
from kibble.llm.word_ids import WORD_VOCABULARY, vocabulary_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_totals_equal_a_recount_of_distinct_texts(spark, scratch):
    rng = random.Random(1)
    texts = [None, "", *[" ".join(rng.choices(["some", "words", "étrange", "12", "..."], k=rng.randint(1, 9))) for _ in range(60)]]
    rows = [(i, rng.choice(texts), rng.choice(["en", None]), rng.choice(["web", "", None]), 1) for i in range(400)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary_path(None, WORD_VOCABULARY))
    firsts, want = set(), defaultdict(Counter)
    for _, text, lang, source, _ in rows:  # in order of doc_id
        if text not in firsts:
            firsts.add(text)
            want[source, lang] += Counter(documents=1, tokens=len(tokenizer.encode(text or "", add_special_tokens=False).ids))
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in distinct_text_totals(spark, scratch).collect()}
    assert got == {group: (n["documents"], n["tokens"]) for group, n in want.items()}


def test_captures_equal_a_replay_of_the_changes(spark):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    domains = ["a.org", "b.a.org", "c.b.a.org", "org", "x.net", "y.x.net"]
    changes = [(rng.choice(domains), start + timedelta(days=rng.randint(0, 30)), rng.random() < 0.5) for _ in range(60)]
    captures = [(i, f"http://{rng.choice([*domains, 'z.a.org', 'other.com'])}/p", start + timedelta(days=rng.randint(-1, 32))) for i in range(500)]

    def entry(host: str, when: datetime) -> str | None:
        parts = host.split(".")
        for domain in (".".join(parts[i:]) for i in range(len(parts))):  # most specific first
            past = [(at, on) for of, at, on in changes if of == domain and at <= when]
            if past and max(past)[1]:  # an addition counts before a removal at the same time
                return domain
        return None

    got = check_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "domain string, changed_at timestamp, listed boolean")).collect()
    want = {i: entry(url.split("/")[2], when) for i, url, when in captures}
    assert {r.page_id: r.entry for r in got} == want and 50 < sum(e is not None for e in want.values()) < 450


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], DOCUMENTS)
    none.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert distinct_text_totals(spark, scratch).count() == 0 and encode_documents(none).count() == 0
    captures = spark.createDataFrame([(1, "http://a.org", datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([], "domain string, changed_at timestamp, listed boolean")
    assert check_captures(captures.limit(0), changes).count() == 0
    assert [r.blocked for r in check_captures(captures, changes).collect()] == [False]
    assert corpus_pipeline.run(spark, scratch).count() == 0
