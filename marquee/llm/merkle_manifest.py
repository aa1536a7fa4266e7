"""A Merkle tree over the records of a dataset, with a proof for every record.

Every record is a leaf, the SHA-256 of its fields. In each part of the dataset the leaves are
put in order, and runs of eight get a parent, the hash of their digests, until one node is
left: the subroot of the part. The subroots have the same kind of tree, which ends in the root.
Who knows the root can check a single record with the digests of its siblings on the way up.

A level is built by a pivot: one aggregate per place spreads the children of a parent over
eight columns. The columns together are what the parent hashes, and the columns without a
child's own are its siblings. The proofs are then handed down from the root, parent by parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.operators.common import broadcast_if_small
from marquee.operators.keys import assign_keys

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
PATH = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256, in lower-case hex, of the fields one after another. A field is written as its
    length in bytes, a colon and its text, and a NULL as ``-``, so no two records read alike."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _joined(slots: list[str]) -> str:
    """The digests of the given columns in one, as a SQL expression."""
    return f"concat('', {', '.join(f"coalesce({slot}.digest, '')" for slot in slots)})" if slots else "''"


def _grown(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, place from 0, total, node) and the top node of every
    tree with its height. ``total`` is the number of a tree's nodes, ``largest`` the greatest."""
    levels: list[DataFrame] = []
    lone = F.col("total") == 1
    tops = nodes.where(lone).select("tree", "node", F.lit(0).alias("height"))
    no_record = F.lit(None).cast(nodes.schema["node"].dataType["record"].dataType)
    while largest > 1:
        children = nodes.where(~lone).withColumn("slot", F.col("place") % FANOUT)
        pivot = [F.expr(f"max(CASE WHEN slot = {i} THEN node END) AS {slot}") for i, slot in enumerate(SLOTS)]
        parents = children.groupBy(
            "tree", F.expr(f"place div {FANOUT}").alias("place"), F.expr(f"(total + {FANOUT - 1}) div {FANOUT}").alias("total")
        ).agg(*pivot)
        levels.append(stored(parents.withColumn("digest", F.expr(f"sha2({_joined(SLOTS)}, 256)")), "merkle_level"))
        nodes = levels[-1].select(
            "tree", "place", "total", F.struct("digest", no_record.alias("record")).alias("node")
        )
        tops = tops.unionByName(nodes.where(lone).select("tree", "node", F.lit(len(levels)).alias("height")))
        largest = -(-largest // FANOUT)
    return levels, tops


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes of all trees with their ``path``: for every step up, the digests before
    and after their own. ``tops`` has the paths of the top nodes; its other columns stay."""
    nodes = None
    for height in reversed(range(len(levels) + 1)):
        ended = tops.where(F.col("height") == height).drop("height").withColumn("place", F.lit(0).cast("long"))
        nodes = ended if nodes is None else nodes.unionByName(ended)
        if height == 0:
            return nodes
        # One entry per child: its place, the child, and its siblings before and after it.
        run = ", ".join(
            f"struct({i} AS slot, {slot} AS node, struct({_joined(SLOTS[:i])} AS before, {_joined(SLOTS[i + 1 :])} AS after) AS step)"
            for i, slot in enumerate(SLOTS)
        )
        kept = [c for c in nodes.columns if c not in ("tree", "place", "node", "path")]
        nodes = (
            levels[height - 1]
            .join(nodes.drop("node"), ["tree", "place"])
            .select("tree", "place", "path", *kept, F.expr(f"explode(array({run})) AS child"))
            .where("child.node IS NOT NULL")
            .select(
                "tree",
                (F.col("place") * FANOUT + F.col("child.slot")).alias("place"),
                "child.node",
                F.concat(F.array("child.step"), "path").alias("path"),
                *kept,
            )
        )


def prove_records(leaves: DataFrame) -> DataFrame:
    """The manifest of records given as (part, id, leaf, held).

    ``leaf`` is the digest that the tree is built from; ``held`` is that of the record as it is
    held now, NULL where it is not to be checked against another copy. Returns id, leaf,
    subroot (of the record's part), root, proof (the digests of all siblings on the way up, put
    together), folded_root (the root that follows from ``held``, or else ``leaf``, and the
    siblings) and verified, whether that is the root.

    Leaves of a part are in the order of id, NULL first, then of their digest; equal rows have a
    leaf each. The records without a part are one too, and come first. An empty table has no
    root and gives no rows. Other columns are ignored.
    """
    leaves = stored(leaves.select("part", "id", "leaf", "held"), "merkle_leaves")
    sizes = leaves.groupBy("part").agg(F.count(F.lit(1)).alias("total"))
    parts = stored(
        assign_keys(sizes, ["part"], "tree", -1).select(F.col("part").alias("named"), "tree", "total"), "merkle_parts"
    )
    n_parts, largest = parts.agg(F.count(F.lit(1)), F.max("total")).first()

    placed = leaves.join(broadcast_if_small(parts), F.col("part").eqNullSafe(F.col("named")))
    placed = assign_keys(placed.drop("part", "named"), ["tree", "id", "leaf"], "number")
    first = stored(placed.groupBy("tree").agg(F.min("number").alias("first")), "merkle_parts")
    nodes = placed.join(broadcast_if_small(first), "tree").select(
        "tree",
        (F.col("number") - F.col("first")).alias("place"),
        "total",
        F.struct(F.col("leaf").alias("digest"), F.struct("id", "held").alias("record")).alias("node"),
    )
    levels, tops = _grown(nodes, largest or 0)

    # The tree over the subroots; its leaves remember which part they stand for.
    subroots = tops.select(
        F.lit(0).cast("long").alias("tree"),
        F.col("tree").alias("place"),
        F.lit(n_parts).cast("long").alias("total"),
        F.struct("node.digest", F.struct("tree", "node", "height").alias("record")).alias("node"),
    )
    upper, root = _grown(subroots, n_parts)
    root = root.select("tree", "node", "height", F.col("node.digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _handed_down(upper, root).select(
        "node.record.tree", "node.record.node", "node.record.height", F.col("node.digest").alias("subroot"), "root", "path"
    )

    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    start = F.coalesce("node.record.held", "node.digest")
    folded = F.aggregate("path", start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
    return (
        _handed_down(levels, tops)
        .select("node.record.id", F.col("node.digest").alias("leaf"), "subroot", "root",
                siblings.alias("proof"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
