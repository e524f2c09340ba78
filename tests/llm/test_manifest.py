import hashlib

import pytest
from pyspark.sql import functions as F

from terracell.llm.manifest import dataset_manifest, fold_proof, record_digest

SCHEMA = "id long, source string, text string, root string, kept string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The top of a tree and, for every leaf, its siblings level by level, formed with lists."""
    proofs, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, own in enumerate(place):
            run = digests[own // 3 * 3:own // 3 * 3 + 3]
            proofs[i].append(("".join(run[:own % 3]), "".join(run[own % 3 + 1:])))
            place[i] = own // 3
        digests = [sha(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], proofs


def plain_manifest(rows):
    leaf = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]])
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(leaf(r))
    trees = {source: plain_tree(leaves) for source, leaves in groups.items()}
    root, outer = plain_tree([top for top, _ in trees.values()])
    return sorted((digest, top, root, tuple(inner + above)) for (source, (top, proofs)), above in zip(trees.items(), outer)
                  for digest, inner in zip(groups[source], proofs))


def manifest(spark, rows):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return dataset_manifest(df, record_digest(F.col("id"), F.col("source"), F.col("text")), "source", "id", ["id", "kept"])


@pytest.mark.parametrize("rows", [
    [(1, "a", "only")],
    [(i, "a", f"text {i}") for i in range(28)],
    [(i * 7 % 41, f"s{i % 4}" if i % 4 else None, "é\n" * i) for i in range(41)] + [(None, None, None), (None, "s1", ""), (5, "s1", "again"), (5, "s1", "again")],
])
def test_manifest_equals_plain_tree(spark, rows):
    found = manifest(spark, rows).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == plain_manifest(rows)
    assert {r.kept for r in found} == {"y"}


def test_changed_record_does_not_fold_to_the_root(spark):
    made = manifest(spark, [(i, f"s{i % 5}", f"text {i}") for i in range(50)])
    changed = F.when(F.col("id") == 17, F.sha2(F.lit("another"), 256)).otherwise(F.col("leaf"))
    wrong = made.where(fold_proof(changed, F.col("proof")) != F.col("root")).collect()
    assert [r.id for r in wrong] == [17]


def test_manifest_of_an_empty_table(spark):
    assert manifest(spark, []).count() == 0
