"""A Merkle manifest of a dataset: one digest for all records, and a proof of each record's place in it.

Every group of records has a hash tree over its records in order, and the groups' roots have one
above them. A step of the build puts `LEVELS` levels of a tree into one row: conditional aggregates
spread the nodes under one ancestor into slot columns. Hashing runs of neighbouring columns gives the
levels above, and a node's siblings are the other columns of its run. On the way back down each row
hands its siblings and those above it to the nodes in its slots, so no record is joined with a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.llm.staging import stage

# Levels of a tree that one step builds.
LEVELS = 3
STEP = "struct<left:string,right:string>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the concatenated parts, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column | str) -> Column:
    """A digest that no other record shares: each value's UTF-8 length, `:` and text, or `-` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf's level upwards and left to right."""
    return digest(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with `position` (0, 1, … in order within each `tree`) and the tree's `nodes`.

    Rows are sorted over all partitions, and each partition adds the rows that earlier ones hold of
    the same tree, so a tree of any size is numbered by many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stage(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest_order")
    ranged = ranged.withColumn("part", F.shiftright("row", 33))
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree").alias("of"), F.col("part").alias("at"), "first", F.sum("n").over(whole).alias("nodes"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    placed = ranged.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return placed.withColumn("position", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "of", "at", "first", "before")


def _levels(slots: list[Column], fanout: int) -> list[list[Column]]:
    """The hashes of the slots and of the levels above them; absent nodes are null."""
    levels = [slots]
    while len(levels[-1]) > 1:
        below = levels[-1]
        runs = [below[i : i + fanout] for i in range(0, len(below), fanout)]
        levels.append([F.when(run[0].isNotNull(), F.sha2(F.concat_ws("", *run), 256)) for run in runs])
    return levels


def _pivot(nodes: DataFrame, fanout: int, carried: Sequence[str]) -> DataFrame:
    """One row for the nodes under one ancestor: their slots, all hashes above them, and what is carried along."""
    slots = fanout**LEVELS
    slot = F.col("position") % slots
    spread = [F.max(F.when(slot == i, F.struct("hash", *carried))).alias(f"slot_{i}") for i in range(slots)]
    rows = nodes.groupBy("tree", F.expr(f"position div {slots}").alias("position"), "nodes").agg(*spread)
    for level, hashes in enumerate(_levels([F.col(f"slot_{i}.hash") for i in range(slots)], fanout)):
        rows = rows.withColumns({f"hash_{level}_{i}": h for i, h in enumerate(hashes)})
    # Levels of this step that the tree has: the last one is the first that holds a single node.
    height = sum((F.col("nodes") > fanout**level).cast("int") for level in range(LEVELS))
    top = F.element_at(F.array(*[F.col(f"hash_{level}_0") for level in range(LEVELS + 1)]), height + 1)
    return rows.withColumn("height", height).withColumn("hash", top)


def _children(rows: DataFrame, fanout: int, carried: Sequence[str]) -> DataFrame:
    """The nodes in the slots of `rows`, each with its proof: its siblings in these levels, then its ancestor's proof."""

    def siblings(slot: int, level: int) -> Column:
        own = slot // fanout**level
        first = own - own % fanout
        side = [F.concat_ws("", *[F.col(f"hash_{level}_{i}") for i in run]) if run else F.lit("") for run in (range(first, own), range(own + 1, first + fanout))]
        return F.struct(side[0].alias("left"), side[1].alias("right"))

    slots = fanout**LEVELS
    nodes = [
        F.struct(
            (F.col("position") * slots + i).alias("position"),
            F.concat(F.slice(F.array(*[siblings(i, level) for level in range(LEVELS)]), F.lit(1), F.col("height")), F.col("proof")).alias("proof"),
            F.col(f"slot_{i}").alias("node"),
        )
        for i in range(slots)
    ]
    found = rows.select("tree", F.explode(F.array(*nodes)).alias("child")).where("child.node is not null")
    return found.select("tree", "child.position", "child.proof", *[f"child.node.{c}" for c in ("hash", *carried)])


def _grow(nodes: DataFrame, fanout: int, carried: Sequence[str]) -> list[DataFrame]:
    """The rows of every step from the leaves up; the last holds one row, with the root, for each tree."""
    steps, most, slots = [], nodes.agg(F.max("nodes")).first()[0] or 0, fanout**LEVELS
    while most > 1 or not steps:
        steps.append(stage(_pivot(nodes, fanout, carried if not steps else ()), "manifest_nodes"))
        most = -(-most // slots)
        nodes = steps[-1].select("tree", "position", F.expr(f"(nodes + {slots - 1}) div {slots}").alias("nodes"), "hash")
    return steps


def _descend(steps: list[DataFrame], above: DataFrame, fanout: int, carried: Sequence[str]) -> DataFrame:
    """All leaves with their proofs, given the proof of each tree's root in `above`."""
    for i in reversed(range(len(steps))):
        above = above.select(F.col("tree").alias("of"), F.col("position").alias("at"), "proof")
        rows = steps[i].join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")))
        above = _children(rows, fanout, carried if i == 0 else ())
    return above


def build_manifest(records: DataFrame, group: str, order: str, leaf: str, carried: Sequence[str] = (), fanout: int = 2) -> DataFrame:
    """`order`, `leaf`, `subroot`, `root`, `proof` and the carried columns for every record.

    The records of a group are hashed in the order of `order`, `fanout` neighbours at a time, until its
    `subroot` is left; the subroots, ordered by group (null first), are hashed likewise into the `root`.
    A `proof` lists what stands left and right of the record's node on every level up to the root.
    Null groups form one group, null order values come first, ties are ordered by leaf, and repeated
    records keep a place each. No records give no rows. Other columns are not read.
    """
    extra = [f"extra_{i}" for i in range(len(carried) + 1)]
    values = [F.col(f"`{c}`").alias(name) for c, name in zip([order, *carried], extra, strict=True)]
    leaves = records.select(F.col(f"`{group}`").alias("tree"), F.col(f"`{leaf}`").alias("hash"), *values)
    trees = _grow(_numbered(leaves, [extra[0], "hash"]), fanout, extra)
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash")
    forest = _grow(_numbered(subroots, ["group"]), fanout, ["group"])

    root = forest[-1].select("tree", "position", F.array().cast(f"array<{STEP}>").alias("proof"))
    tops = stage(_descend(forest, root, fanout, ["group"]).select(F.col("group").alias("tree"), F.lit(0).alias("position"), "proof", "hash"), "manifest_groups")
    found = _descend(trees, tops, fanout, extra).withColumnRenamed("hash", "leaf")
    roots = tops.select(F.col("tree").alias("of"), F.col("hash").alias("subroot"), fold_proof(F.col("hash"), F.col("proof")).alias("root"))
    joined = found.join(roots, F.col("tree").eqNullSafe(F.col("of")))
    return joined.select(F.col(extra[0]).alias(order), "leaf", "subroot", "root", "proof", *[F.col(e).alias(c) for e, c in zip(extra[1:], carried, strict=True)])


def check_received(records: DataFrame, group: str, order: str, leaf: str, received: str, fanout: int = 2) -> DataFrame:
    """The manifest of `records`, and whether what was received of each record belongs to it.

    `received` is the digest of the record as it arrived. `folded_root` is the root it leads to with
    the record's proof, and `verified` says that this is the manifest's root; a null digest isn't.
    """
    manifest = build_manifest(records, group, order, leaf, [received], fanout)
    folded = fold_proof(F.col(received), F.col("proof"))
    checked = manifest.select(order, "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
