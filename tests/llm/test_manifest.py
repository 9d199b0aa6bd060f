"""Merkle manifests against a plain recursive version over made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adpulse.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, size string, proof int, digest string"


def plain_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and every leaf's siblings, level by level."""
    proofs: list[list] = [[] for _ in leaves]
    below, nodes = [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i, leaf in ((i, x) for i, some in enumerate(below) for x in some):
            low = i // 16 * 16
            proofs[leaf].append(("".join(nodes[low:i]), "".join(nodes[i + 1:low + 16])))
        below = [sum(below[i:i + 16], []) for i in range(0, len(below), 16)]
        nodes = [plain_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    frame = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    sources: dict = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf = plain_digest(*map(frame, (doc_id, source, lang, n_chars, text)))
        sources.setdefault(source, []).append((doc_id is not None, doc_id, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(sources[s])]) for s in order]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    return sorted(((doc_id, leaf, subroot, root, proof + above) for s, (subroot, proofs), above in zip(order, trees, upper)
                   for (_, doc_id, leaf), proof in zip(sorted(sources[s]), proofs)), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 1}, {"a": 17, None: 3, "": 1, "é": 16, "z": 257},
                                   {"big": 4500, **{f"s{i}": 1 + i % 3 for i in range(20)}}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 5003, f"Text {i}" if i % 9 else None, "en" if i % 4 else None, s, i, "clash", 1, "clash")
            for s, n in sizes.items() for i in range(n)]
    if len(rows) > 2:
        rows += [(None, "no id", None, "a", None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    proved = manifest.proved_documents(docs).withColumns({"folded": manifest.folded_root("leaf"), "digest": manifest.proof_digest()})
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["proof"]], r["folded"], r["digest"]) for r in proved.collect()]
    want = plain_manifest(rows)
    assert sorted([x[:5] for x in got], key=str) == want
    assert all(x[5] == x[3] and x[6] == plain_digest(*(a + b for a, b in x[4])) for x in got)


def test_an_altered_copy_fails(spark):
    rows = [(i, f"Text {i}", "en", "a", 6, None, None, None) for i in range(40)]
    copy = F.when(F.col("doc_id") == 7, manifest.document_digest({"text": F.lower("text")})).otherwise(manifest.document_digest())
    proved = manifest.proved_documents(spark.createDataFrame(rows, COLUMNS), copy)
    assert [r["doc_id"] for r in proved.where(manifest.folded_root("copy") != F.col("root")).collect()] == [7]


def test_no_documents(spark):
    assert manifest.proved_documents(spark.createDataFrame([], COLUMNS)).count() == 0
