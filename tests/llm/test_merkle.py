"""The manifest tree against one built directly from lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kiln.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and for each leaf its siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % fanout
            proofs[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
            at[leaf] = i // fanout
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 2, "a": 3, "b": 77, "\u00e9": 8, "z": 9}
    rows = [(lang, i * 7 % 1000, sha(f"{lang}{i}"), "kept") for lang, n in sizes.items() for i in range(n)]
    rows.append((None, None, sha("no key"), None))
    # "pos" and "row" clash with names that the operator uses itself
    table = spark.createDataFrame(rows, "lang string, id long, leaf string, pos string").withColumn("row", F.lit(1))
    subroots, proofs = {}, {}
    for lang in sizes:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1]))
        subroots[lang], found = tree([r[2] for r in own], fanout)
        proofs |= {r[2]: p for r, p in zip(own, found)}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    root, above = tree([subroots[x] for x in langs], fanout)
    out = merkle.merkle_proofs(table, "lang", "id", fanout)
    out = out.withColumns({"folded": merkle.fold_proof(F.col("leaf"), F.col("proof")), "siblings": merkle.proof_digest(F.col("proof"))})
    out = out.collect()
    assert len(out) == len(rows) and out[0].row == 1
    for r in out:
        expected = proofs[r.leaf] + above[langs.index(r.lang)]
        assert (r.subroot, r.root, r.folded) == (subroots[r.lang], root, root)
        assert [tuple(s) for s in r.proof] == expected
        assert r.siblings == sha(*[x + y for x, y in expected])


def test_records_and_small_tables(spark):
    table = spark.createDataFrame([(1, "\u00e9", None), (1, "\u00e9", None)], "id long, text string, n int")
    leaves = table.select("id", "text", merkle.record_digest(*map(F.col, table.columns)).alias("leaf"))
    out = merkle.merkle_proofs(leaves, "text", "id").collect()
    assert {r.leaf for r in out} == {sha("1:1", "2:\u00e9", "-")}
    assert {r.root for r in out} == {sha(out[0].leaf, out[0].leaf)}
    lone = merkle.merkle_proofs(leaves.limit(1), "text", "id").first()
    assert lone.root == lone.leaf and lone.proof == []
    assert merkle.merkle_proofs(leaves.limit(0), "text", "id").count() == 0
