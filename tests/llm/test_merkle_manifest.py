"""Merkle manifests against a plain tree, over made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from kibble.llm.merkle_manifest import ROW_FIELDS, addresses, build_subtree, document_proofs, fold, ways_up


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Root, and for each leaf the digests beside its way with True for those on the left."""
    ways, spans, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for i, span in enumerate(spans):
            if i ^ 1 < len(level):
                for leaf in span:
                    ways[leaf].append((level[i ^ 1], bool(i & 1)))
            else:
                for leaf in span:
                    ways[leaf].append(("", False))
        spans = [sum(spans[i : i + 2], []) for i in range(0, len(spans), 2)]
        level = [_h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def _leaf(row: dict) -> str:
    return _h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in ROW_FIELDS])


def test_addresses_are_a_permutation_with_the_root_first():
    for levels in range(1, 12):
        places = addresses(levels)
        assert sorted(p for level in places for p in level) == list(range(2**levels - 1)) and places[0][0] == 0
    # Four levels: the upper two hold places 0 to 2, each subtree below them three neighbouring places.
    assert [list(p) for p in addresses(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13])
def test_subtree_equals_plain_tree(n):
    leaves = [sha256(bytes([i])).digest() for i in range(n)]
    height = (n - 1).bit_length()
    nodes = build_subtree(leaves, height)
    root, _ = _tree([leaf.hex() for leaf in leaves])
    assert nodes[:32].hex() == root
    assert all(fold(leaf, way).hex() == root for leaf, way in zip(leaves, ways_up(nodes, n, height), strict=True))


def _check(spark, scratch, rows: list[dict]):
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame([(*[r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")], "x") for r in rows], schema).repartition(
        5).write.parquet(f"{scratch}/documents.parquet")
    got = document_proofs(spark, scratch).collect()
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r["lang"], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for rs in by_lang.values():
        rs.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
    trees = [_tree([_leaf(r) for r in by_lang[lang]]) for lang in langs]
    root, above = _tree([t[0] for t in trees]) if trees else ("", [])
    want = []
    for lang, (subroot, ways), top in zip(langs, trees, above, strict=True):
        for r, way in zip(by_lang[lang], ways, strict=True):
            from zlib import crc32

            tampered = r["doc_id"] is not None and crc32(str(r["doc_id"]).encode()) % 7 == 0 and r["n_chars"] is not None
            folded = _leaf(r | {"n_chars": r["n_chars"] + 1}) if tampered else _leaf(r)
            for beside, left in way + top:
                folded = _h(beside, folded) if left else _h(folded, beside)
            proof = _h(*[beside for beside, _ in way + top])
            want.append((r["doc_id"], _leaf(r), subroot, root, proof, folded, not tampered))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_proofs_equal_plain_trees(spark, scratch):
    """Languages of one row and of several subtrees, missing values, a repeated row and a repeated id."""
    rows = [
        {"doc_id": i * 3, "text": f"text {i} é", "lang": ["en", "fr", "EN"][0 if i > 20 else i % 3], "source": "web", "n_chars": i}
        for i in range(700)
    ]
    rows += [{"doc_id": 2**60, "text": None, "lang": None, "source": None, "n_chars": None}]
    rows += [{"doc_id": None, "text": "", "lang": "en", "source": "", "n_chars": 0}] * 2
    rows += [{"doc_id": 9, "text": "other " * 9000, "lang": "en", "source": "a", "n_chars": 5}, {"doc_id": 7, "text": "x", "lang": "漢", "source": "a", "n_chars": 5}]
    _check(spark, scratch, rows)


def test_one_row_and_no_rows(spark, scratch):
    _check(spark, f"{scratch}/one", [{"doc_id": 1, "text": "a", "lang": "en", "source": "web", "n_chars": 1}])
    _check(spark, f"{scratch}/none", [])
