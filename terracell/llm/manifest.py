"""Merkle manifest of a dataset: one root hash that fixes every record, and a short proof for each of them.

The records of a group (a source) are the leaves of one tree, in the order of their key; the tops of all groups are the
leaves of the last tree. Going up, a slot pivot forms each level: conditional aggregates spread a parent's children
over one column per slot, and the columns joined together are hashed. Going down, all slot columns but a child's own are
its siblings. So no group is ever collected: a level is one aggregation, a third the size of the level below it.

Missing values count as such in a record's hash. Records without a key come first in their group, records without a
group form the first group, and repeated records are separate leaves. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracell.llm.ordering import number_rows
from terracell.operators.scratch import Scratch

FANOUT = 3
PROOF = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over the siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def tree_levels(nodes: DataFrame, fanout: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """The inner nodes of many trees, level by level, each with its children's hashes in ``slot0, slot1, ...``.

    ``nodes`` are the leaves: ``tree``, ``pos`` (from 0), ``width`` (nodes of that tree at this level) and ``digest``.
    """
    levels, width = [], nodes.agg(F.max("width")).first()[0] or 0
    slots = [f"slot{i}" for i in range(fanout)]
    while width > 1:
        own = F.col("pos") % fanout
        pivot = [F.max(F.when(own == i, F.col("digest"))).alias(slot) for i, slot in enumerate(slots)]
        parents = (nodes.where("width > 1")
                   .groupBy("tree", F.expr(f"pos div {fanout}").alias("pos"), F.expr(f"(width + {fanout - 1}) div {fanout}").alias("width"))
                   .agg(*pivot).withColumn("digest", F.sha2(F.concat_ws("", *slots), 256)))
        nodes = scratch.save(parents, f"{name}-{len(levels)}")
        levels.append(nodes)
        width = -(-width // fanout)
    return levels


def tree_tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the one node left of every tree."""
    tops = leaves.where("width = 1").select("tree", "digest")
    for level in levels:
        tops = tops.union(level.where("width = 1").select("tree", "digest"))
    return tops


def leaf_proofs(levels: list[DataFrame], fanout: int) -> DataFrame | None:
    """``tree``, ``pos`` and ``proof`` of every leaf that has a parent; None if no leaf has one."""
    known = None
    for level in reversed(levels):
        above = F.array().cast(PROOF)
        if known is not None:
            level, above = level.join(known, ["tree", "pos"], "left"), F.coalesce("proof", above)
        slots = [f"slot{i}" for i in range(fanout)]
        children = [F.struct((F.col("pos") * fanout + i).alias("pos"), F.col(slot).isNotNull().alias("present"),
                             F.struct(F.concat_ws("", *slots[:i]).alias("left"), F.concat_ws("", *slots[i + 1:]).alias("right")).alias("step"))
                    for i, slot in enumerate(slots)]
        known = (level.select("tree", above.alias("above"), F.inline(F.array(*children))).where("present")
                 .select("tree", "pos", F.concat(F.array("step"), "above").alias("proof")))
    return known


def with_proofs(leaves: DataFrame, levels: list[DataFrame], fanout: int, name: str) -> DataFrame:
    """``leaves`` with their proof in the column ``name``, empty for a leaf that is its own tree."""
    proofs, none = leaf_proofs(levels, fanout), F.array().cast(PROOF)
    if proofs is None:
        return leaves.withColumn(name, none)
    return leaves.join(proofs, ["tree", "pos"], "left").withColumn(name, F.coalesce("proof", none)).drop("proof")


def dataset_manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: Sequence[str] = (),
                     fanout: int = FANOUT) -> DataFrame:
    """The columns ``keep`` of every row with ``leaf``, ``subroot`` (top of its group), ``root`` and ``proof``.

    ``proof`` lists the siblings to the left and right at each level from the leaf to the root; ``fold_proof`` checks a
    record against the root with it.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    kept = F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    hashed = scratch.save(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), kept,
                                      F.monotonically_increasing_id().alias("row")), "hashed")
    ordered = number_rows(hashed, ["group", "key", "digest", "row"], scratch, "ordered")
    sizes = scratch.save(ordered.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("width")), "sizes")
    trees = number_rows(sizes, ["group"], scratch, "trees").select(F.col("group").alias("_group"), "start", "width", F.col("position").alias("tree"))
    leaves = ordered.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("position") - F.col("start")).alias("pos"), "width", "digest", "kept")

    levels = tree_levels(leaves.drop("kept"), fanout, scratch, "level")
    tops = scratch.save(tree_tops(leaves, levels).select(
        F.lit(0).alias("tree"), F.col("tree").alias("pos"), F.lit(sizes.count()).alias("width"), "digest"), "tops")
    top_levels = tree_levels(tops, fanout, scratch, "top")
    root = tree_tops(tops, top_levels).first()
    groups = with_proofs(tops, top_levels, fanout, "outer").select(F.col("pos").alias("tree"), F.col("digest").alias("subroot"), "outer")
    return with_proofs(leaves, levels, fanout, "inner").join(groups, "tree").select(
        *[F.col(f"kept.{name}").alias(name) for name in keep], F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), F.concat("inner", "outer").alias("proof"))
