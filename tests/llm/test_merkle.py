"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from remitledger.llm import merkle

SCHEMA = "doc_id bigint, lang string, text string, range int, tree string, bits int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def above(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain(rows: dict[int, tuple], changed) -> dict[int, tuple]:
    """doc_id to (leaf, subroot, root, proof, folded root)."""
    trees = {}
    for lang in sorted({r[0] for r in rows.values()}, key=lambda v: (v is not None, (v or "").encode())):
        trees[lang] = [i for i in sorted(rows) if rows[i][0] == lang]
    levels = {lang: above([leaf(i, *rows[i]) for i in ids]) for lang, ids in trees.items()}
    top = above([levels[lang][-1][0] for lang in trees])
    out = {}
    for t, (lang, ids) in enumerate(trees.items()):
        for at, i in enumerate(ids):
            node, siblings = leaf(i, rows[i][0], changed(i, rows[i][1])), ""
            for place, tree in ((at, levels[lang]), (t, top)):
                for level in tree[:-1]:
                    start = place // 8 * 8
                    left, right = "".join(level[start:place]), "".join(level[place + 1:start + 8])
                    node, siblings, place = digest(left + node + right), siblings + left + right, place // 8
            out[i] = (levels[lang][0][at], levels[lang][-1][0], top[-1][0], digest(siblings), node)
    return out


def changed(i: int, text: str | None) -> str | None:
    return text and text.lower() if i % 3 == 0 else text


def proved(spark, rows):
    table = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA)
    now = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    return merkle.proofs(table.select("*", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"),
                                      merkle.leaf_digest(F.col("doc_id"), F.col("lang"), now).alias("presented"))).collect()


@pytest.mark.parametrize("count", [150, 9000])
def test_manifest_matches_plain_trees(spark, count):
    """Nine thousand rows give one language more than a block of leaves."""
    langs = ["en"] * 6 + ["de", None, "é", ""]
    rows = {i * 37 - 900: (langs[i % 10] if i else "one", None if i % 11 == 0 else f"Text {i} É") for i in range(count)}
    rows |= {2 ** 60: ("en", "Far"), -2 ** 62: ("en", ""), 2 ** 63 - 1: (None, "last")}
    found = proved(spark, [(i, *row) for i, row in rows.items()])
    expected = plain(rows, changed)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof, r.folded_root) == expected[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    assert {r.doc_id for r in found if not r.verified} == {i for i, (_, text) in rows.items() if changed(i, text) != text}


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    found = proved(spark, [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "other"), (None, "en", "c")])
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (1, True), (1, True), (2, False), (2, True)]
    assert proved(spark, []) == []
    only = proved(spark, [(5, None, None)])[0]
    assert only.root == only.leaf == only.subroot == only.folded_root == leaf(5, None, None) and only.proof == digest("")
