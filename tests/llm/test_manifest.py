"""Merkle proofs against trees that are built at once in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from claimframes.llm import manifest

SCHEMA = "doc_id long, tree string, leaf string, shown string, n int, pos string"  # the last two clash with names in use


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def walked(tree, i, node, siblings):
    for level in tree[:-1]:
        run = level[i // 2 * 2:i // 2 * 2 + 2]
        siblings += [s for k, s in enumerate(run) if k != i % 2]
        run[i % 2], i = node, i // 2
        node = digest(*run)
    return node


def plain_proofs(rows):
    names = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = [sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for name in names]
    trees = [levels([r[2] for r in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    for at, (group, tree) in enumerate(zip(groups, trees)):
        for i, (doc_id, _, leaf, shown) in enumerate(group):
            siblings = []
            folded = walked(top, at, walked(tree, i, shown, siblings), siblings)
            yield doc_id, leaf, tree[-1][0], top[-1][0], digest(*siblings), folded


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_whole_trees(spark, height):
    sizes = {"en": 21, "é": 4, "z": 1, "": 5, None: 3, "fr": 9 if height > 1 else 2}
    rows = [(100 * k + i, name, digest(str(name), str(i))) for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[0], (None, "en", digest("x")), (2**60 + 1, "en", digest("y"))]
    rows = [(*row, digest("changed") if row[0] and row[0] % 7 == 0 else row[2]) for row in rows]
    made = spark.createDataFrame([(*row, 5, "x") for row in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in manifest.prove(made, height).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root").collect()]
    assert sorted(got, key=str) == sorted(plain_proofs(rows), key=str)
    assert manifest.prove(made.limit(0)).count() == 0


def test_one_row_is_its_own_root(spark):
    row = manifest.prove(spark.createDataFrame([(1, "en", "ab", "ab", 1, "x")], SCHEMA)).first()
    assert (row.leaf, row.subroot, row.root, row.folded_root, row.proof_sha256) == ("ab", "ab", "ab", "ab", digest(""))


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, ""), (12, None)], "a long, b string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:1", "2:é"), digest("-", "0:"), digest("2:12", "-")]
