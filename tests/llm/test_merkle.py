"""The manifest against trees built plainly in memory; all rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from brassworks.llm.merkle import DOCUMENT_COLUMNS, build_manifest, check_documents, children_positions, level_width, log_positions

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree string, digest string, row string, found string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and for each leaf its siblings before and behind it on every level."""
    proofs, nodes, step = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            at = i // step
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            proof.append((run[: at % 16], run[at % 16 + 1 :]))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        step *= 16
    return nodes[0], proofs


def plain_check(rows):
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources]
    trees = [plain_tree([leaf(r[0], r[2], r[3], r[4], r[1]) for r in group]) for group in groups]
    root, top = plain_tree([subroot for subroot, _ in trees])
    result = []
    for group, (subroot, proofs), upper in zip(groups, trees, top):
        for r, proof in zip(group, proofs):
            folded = leaf(r[0], r[2], r[3], r[4], r[8])
            for left, right in proof + upper:
                folded = digest(*left, folded, *right)
            siblings = digest(*(d for left, right in proof + upper for d in left + right))
            result.append((r[0], leaf(r[0], r[2], r[3], r[4], r[1]), subroot, root, siblings, folded, folded == root))
    return result


def document(i, text, source, found=None):
    return (i, text, source, None if i and i % 7 == 0 else "en", len(text or ""), "clash", "clash", "clash", found or text)


def test_proofs_equal_plain_trees(spark):
    """One source fills more than one builder's part; others have a single row, no name or no text."""
    rows = [document(i, f"Text {i}", "large", "Text ?" if i % 5 == 0 else None) for i in range(5000, 300, -1)]
    rows += [document(i, f"é {i}", f"s{i % 20}") for i in range(300)] + [document(9001, None, None), document(None, "", None), document(9002, "x" * 300_000, "one")]
    got = [tuple(r) for r in check_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), "found").collect()]
    assert sorted(got, key=str) == sorted(plain_check(rows), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_a_proof_can_be_read_from_the_log_by_position(spark):
    docs = spark.createDataFrame([document(i, f"t{i}", "a") for i in range(4400)], SCHEMA)
    manifest = build_manifest(docs, DOCUMENT_COLUMNS, "source", "doc_id", {"doc_id": F.col("doc_id")})
    log = {r.position: r.digest.hex() for r in manifest.log().filter("tree = '+a'").collect()}
    assert sorted(log) == list(range(4400 + 275 + 18 + 2 + 1))
    place, level, own = 4321, 0, log[int(log_positions(0, np.array([4321]), 4400)[0])]
    while level_width(level, 4400) > 1:
        run = [log[p] for p in children_positions(level + 1, place >> 4, 4400).tolist()]
        assert run[place % 16] == own
        own, place, level = digest(*run), place >> 4, level + 1
    assert own == log[max(log)]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([document(1, "same", "a")] * 40, SCHEMA)
    assert [r.verified for r in check_documents(docs).collect()] == [True] * 40
    assert check_documents(docs.limit(0)).count() == 0
