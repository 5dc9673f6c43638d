"""The hash tree against a plain Python one on small made-up tables."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import lower_ascii, verify_rows

SCHEMA = "doc_id long, source string, text string, key string, leaf int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbs(hashes):
    """The last node over the hashes, and for each of them the (before, after) siblings level by level."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[k : k + 16] for k in range(0, len(hashes), 16)]
        for path, k in zip(paths, at, strict=True):
            run = runs[k // 16]
            path.append(("".join(run[: k % 16]), "".join(run[k % 16 + 1 :])))
        at, hashes = [k // 16 for k in at], [digest(*run) for run in runs]
    return hashes[0], paths


def plain_manifest(rows, changed):
    def order(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, leaf_of(*row[:3]))

    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: r[1])]
    trees = [climbs([leaf_of(*r[:3]) for r in g]) for g in groups]
    root, tops = climbs([t[0] for t in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf_of(row[0], row[1], changed(row))
            for k, (left, right) in enumerate(path + top):
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in path + top))
            yield row[0], leaf_of(*row[:3]), subroot, root, proof, folded, folded == root


def lowered(row):
    if row[0] is None or row[0] % 5 or row[2] is None:
        return row[2]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in row[2])


def some_rows(sizes):
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + k, source, f"Text É {k}" if k % 3 else "low", "x", 1) for k in range(size)]
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        some_rows({"hot": 600, "é": 17, "b": 16, "a/1": 1, "": 2, None: 33}),
        some_rows({f"s{k}": 1 + k % 3 for k in range(40)}),
        [(5, "one", "Text", None, None)],
        [(5, None, None, None, None), (None, "a", "", None, None), (None, "a", "B", None, None), (10, "a", "C", None, None)] * 2,
    ],
    ids=["hot group", "many groups", "one row", "nulls and repeated rows"],
)
def test_proofs_equal_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = F.when(F.col("doc_id") % 5 == 0, lower_ascii("text")).otherwise(F.col("text"))
    found = verify_rows(table, "doc_id", "source", [F.col(c) for c in ("doc_id", "source", "text")], [F.col("doc_id"), F.col("source"), changed])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = list(plain_manifest(rows, lowered))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert verify_rows(table, "doc_id", "source", [F.col("text")], [F.col("text")]).count() == 0
