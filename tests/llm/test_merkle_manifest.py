"""Merkle manifests against a tree built in plain Python. All rows are made up."""

import hashlib

import pytest

from ledgerlens.llm import merkle_manifest

SCHEMA = "doc_id long, source string, text string, tree string, digest string, size long"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]])


def climb(nodes):
    """Root of a list of digests, and the siblings that each one meets on its way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            siblings[k] += run[:place % 16] + run[place % 16 + 1:]
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda x: (x[1] is not None, (x[1] or "").encode(), x[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [(members, *climb([leaf(x) for x in members])) for members in groups.values()]
    root, upper = climb([subroot for _, subroot, _ in trees])
    return {row[0]: (leaf(row), subroot, root, digest(*siblings, *top))
            for (members, subroot, proofs), top in zip(trees, upper)
            for row, siblings in zip(members, proofs)}


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 3) for row in rows], SCHEMA)


CASES = {
    "one row": [(5, "a", "text")],
    "one group": [(k, "a", f"text {k}") for k in range(16)],
    "one long group": [(k * 7 % 300, None, None if k % 9 == 0 else f"t{k}") for k in range(300)],
    "single rows": [(k, f"host{k}", "same") for k in range(20)],
    "mixed": [(k, [None, "", "é", "Z", "a", "host"][min(k % 23, 5)] if k % 40 else f"only{k}", "É" * (k % 5))
              for k in range(700)],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_a_plain_tree(spark, case):
    rows, want = CASES[case], expected(CASES[case])
    docs = table(spark, rows)
    manifest = merkle_manifest.build(docs, COLUMNS)
    found = merkle_manifest.verify(manifest, docs, COLUMNS).collect()
    assert len(found) == len(rows) and all(x.verified and x.folded_root == x.root for x in found)
    assert {x.doc_id: (x.leaf, x.subroot, x.root, x.proof_digest) for x in found} == want


def test_changed_and_missing_rows_fail(spark):
    rows = CASES["mixed"]
    manifest = merkle_manifest.build(table(spark, rows), COLUMNS)
    now = [(i, s, t + "!" if i == 8 else t) for i, s, t in rows if i != 9]
    found = {x.doc_id: x for x in merkle_manifest.verify(manifest, table(spark, now), COLUMNS).collect()}
    assert {i for i, x in found.items() if not x.verified} == {8, 9}
    assert found[9].folded_root is None and found[8].folded_root not in (None, manifest.root)


def test_empty_table_and_repeated_rows(spark):
    empty = table(spark, [])
    manifest = merkle_manifest.build(empty, COLUMNS)
    assert manifest.root is None and merkle_manifest.verify(manifest, empty, COLUMNS).count() == 0
    twice = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y")]
    found = merkle_manifest.proofs(merkle_manifest.build(table(spark, twice), COLUMNS)).collect()
    assert len(found) == 3 and len({x.root for x in found}) == 1
