"""A Merkle manifest of a table, kept as a postorder append log.

Rows are the leaves of one tree per source; the roots of these trees are the leaves of a tree
above them, whose root stands for the whole table. Sixteen consecutive nodes have one parent, the
digest of their digests (a last run may be shorter), until a single node is left.

A log lists nodes in the order in which they are completed: children before their parent. The place
of a node in this order follows from the number of leaves alone (`position`). So builders, each with an
aligned block of nodes three levels deep, write their parts of the log without knowing each other,
and the siblings that prove a leaf are addressed by their positions, without links between nodes.

Rows with the same id are leaves of their own, in order of their digests, and null ids come first.
Null sources form a tree of their own, before all others. A table without rows has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.corpus import saved

#: Children of a node, and levels that one builder adds above its nodes.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS
#: Characters of a digest.
DIGEST = 64
#: Name of the tree above the sources' trees, whose names are never empty.
TOP = ""

LOG = "tree string, leaves long, level int, place long, position long, digest string"
#: One level of a proof: the digests of a run before and after the node itself, each joined.
STEPS = "array<struct<before: string, after: string>>"


def field(value: Column | str) -> Column:
    """A value as a leaf's digest sees it: length and text, or a dash for null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column | str) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def tree_name(source: str) -> Column:
    """Name of a source's tree: names sort as sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))


def level_sizes(leaves: int) -> list[int]:
    """Nodes on each level of a tree, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def position(level: int, place: np.ndarray, leaves: int) -> np.ndarray:
    """Position in its tree's log of the node at `place` on `level`.

    Nodes before it: on its level and below, all that begin before its last leaf ends; above, all that
    are complete before its first leaf begins.
    """
    first = place * FANOUT**level
    end = np.minimum(first + FANOUT**level, leaves)
    before = sum(-(-end // FANOUT**k) for k in range(level + 1))
    return before + sum(first // FANOUT**k for k in range(level + 1, len(level_sizes(leaves)))) - 1


def numbered(leaves: DataFrame, name: str) -> DataFrame:
    """Leaves (tree, key, digest, row) with their `place` in the tree and its number of `leaves`.

    Ranges of rows are sorted on their own and then offset by the sizes of the ranges before, so no task
    orders a whole tree.
    """
    order = ["tree", "key", "digest"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this id number the range, the lower ones its rows in order.
    ranges = saved(ranges.withColumn("nth", F.monotonically_increasing_id()), name)
    ranges = ranges.withColumn("part", F.shiftright("nth", 33))
    sizes = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    tree = Window.partitionBy("tree")
    upto = F.sum("n").over(tree.orderBy("part"))
    offsets = sizes.select("tree", "part", (upto - F.col("n") - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("leaves"))
    return ranges.join(offsets, ["tree", "part"]).select("tree", "leaves", (F.col("nth") + F.col("offset")).alias("place"), "digest", "row")


def build_block(base: int) -> Callable[[pa.Table], pa.Table]:
    """Builder of one aligned block: returns its nodes on level `base` and those above, in the order of their completion."""

    def build(block: pa.Table) -> pa.Table:
        tree, leaves = block["tree"][0].as_py(), block["leaves"][0].as_py()
        block = block.sort_by("place")
        digests, first, nodes = block["digest"].to_pylist(), block["place"][0].as_py(), []
        for level in range(base, min(base + LEVELS + 1, len(level_sizes(leaves)))):
            if level > base:
                runs = ["".join(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT)]
                digests, first = [hashlib.sha256(run.encode()).hexdigest() for run in runs], first // FANOUT
            places = np.arange(first, first + len(digests))
            nodes += zip(position(level, places, leaves).tolist(), [level] * len(places), places.tolist(), digests)
        positions, levels, places, digests = zip(*sorted(nodes))
        columns = {"tree": pa.array([tree] * len(nodes)), "leaves": pa.array([leaves] * len(nodes)), "level": pa.array(levels, pa.int32())}
        return pa.table(columns | {"place": places, "position": positions, "digest": digests})

    return build


def handed_on(base: int) -> Column:
    """Whether a node that a builder for `base` completed is one of several on the level where the next builders begin."""
    return (F.col("level") == base + LEVELS) & (F.col("leaves") > FANOUT ** (base + LEVELS))


def append_log(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The log of all trees over numbered leaves: one table for every three levels, the lowest first.

    Nodes that a builder hands on are listed again by the next one.
    """
    nodes, parts = leaves.select("tree", "leaves", "place", "digest"), []
    while not parts or not nodes.isEmpty():
        base = len(parts) * LEVELS
        built = nodes.groupBy("tree", F.expr(f"place DIV {BLOCK}")).applyInArrow(build_block(base), LOG)
        parts.append(saved(built, name))
        nodes = parts[-1].filter(handed_on(base)).select(*nodes.columns)
    return parts


def roots(parts: list[DataFrame]) -> DataFrame:
    """Every tree with its number of leaves and its root, the last node of its log."""
    last = [p.filter(F.col("place") == 0).select("tree", "leaves", F.struct("level", "digest").alias("node")) for p in parts]
    top = reduce(DataFrame.unionByName, last).groupBy("tree", "leaves").agg(F.max("node").alias("node"))
    return top.select("tree", "leaves", F.col("node.digest").alias("root"))


def prove_block(base: int) -> Callable[[pa.Table], pa.Table]:
    """Proofs of the nodes on level `base` that are `asked` for: their siblings in the block, then the block's own proof.

    The rows of a block are its part of the log, the nodes asked for, and one with the `steps` above it.
    """

    def prove(block: pa.Table) -> pa.Table:
        nodes = block.filter(pc.is_valid(block["digest"])).sort_by("position")
        asked, above = block.filter(pc.is_valid(block["asked"])), block.filter(pc.is_valid(block["steps"]))
        positions, digests = np.asarray(nodes["position"]), nodes["digest"].to_pylist()
        sizes, places, levels = level_sizes(block["leaves"][0].as_py()), np.asarray(asked["place"]), []
        for level in range(base, min(base + LEVELS, len(sizes) - 1)):
            runs = {}
            for run in np.unique(places // FANOUT).tolist():
                members = np.arange(run * FANOUT, min((run + 1) * FANOUT, sizes[level]))
                runs[run] = "".join([digests[k] for k in np.searchsorted(positions, position(level, members, sizes[0]))])
            cuts = [(runs[place // FANOUT], place % FANOUT * DIGEST) for place in places.tolist()]
            levels.append([(run[:cut], run[cut + DIGEST :]) for run, cut in cuts])
            places = places // FANOUT
        levels += [[(step["before"], step["after"])] * len(places) for step in above["steps"][0].as_py()]
        steps = [step for proof in zip(*levels) for step in proof]
        pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
        bounds = pa.array(np.arange(len(places) + 1) * len(levels), pa.int32())
        root = pa.array([above["root"][0].as_py()] * len(places), pa.string())
        columns = {c: asked[c] for c in ("tree", "leaves", "place", "row")}
        return pa.table(columns | {"steps": pa.ListArray.from_arrays(bounds, pairs), "root": root})

    return prove


def proofs(parts: list[DataFrame], wanted: DataFrame, above: DataFrame, name: str) -> DataFrame:
    """The `wanted` leaves (tree, leaves, place, row), each with the `steps` of its proof and its tree's `root`.

    `above` holds every tree (tree, leaves, root) with the steps to add after its root. From the highest
    table of the log down, blocks pass on the steps above them, so each proof is put together in one block.
    """
    above = above.withColumn("place", F.lit(0).cast("long"))
    row = wanted.schema["row"].dataType
    schema = wanted.select("tree", "leaves", "place", "row").schema.add("steps", T.DataType.fromDDL(STEPS)).add("root", "string")
    for k in reversed(range(len(parts))):
        base = k * LEVELS
        nodes = parts[k].filter(F.col("level") < base + LEVELS)
        asked = wanted.select("tree", "leaves", "place", "row")
        if base:
            asked = nodes.filter(F.col("level") == base).select("tree", "leaves", "place", F.lit(None).cast(row).alias("row"))
        reached = F.lit(True) if not base else F.col("leaves") > FANOUT**base
        # The block of a node: the place of its ancestor where the next table begins.
        rows = nodes.withColumn("block", F.expr(f"place DIV CAST(power({FANOUT}, {base + LEVELS} - level) AS BIGINT)"))
        rows = rows.unionByName(asked.withColumns({"block": F.expr(f"place DIV {BLOCK}"), "asked": F.lit(True)}), allowMissingColumns=True)
        rows = rows.unionByName(above.filter(reached).withColumn("block", F.col("place")), allowMissingColumns=True)
        found = rows.groupBy("tree", "block").applyInArrow(prove_block(base), schema)
        if base:
            above = saved(found.drop("row").unionByName(above.filter(~reached)), name)
    return found


def folded(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(steps: Column | str) -> Column:
    """Digest of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def proven(leaves: DataFrame, source: str, key: str, digest: str) -> DataFrame:
    """All rows with their proofs in the manifest of the whole table: `row`, `leaf`, `subroot`, `root` and `steps`.

    `digest` names the column of leaf digests (see `leaf_digest`), `key` the one that orders a source's rows.
    """
    rows = leaves.select(tree_name(source).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    placed = numbered(saved(rows, "manifest_rows"), "manifest_leaves")
    log = append_log(placed, "manifest_log")
    trees = saved(roots(log), "manifest_trees")
    top = numbered(trees.select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct("*").alias("row")), "manifest_trees")
    top_log = append_log(top, "manifest_log")
    end = roots(top_log).withColumn("steps", F.array().cast(STEPS))
    root = end.first()
    above = proofs(top_log, top, end, "manifest_steps").select("row.*", "steps")
    found = proofs(log, placed, saved(above, "manifest_steps"), "manifest_steps")
    whole = F.lit(root["root"] if root else None).cast("string")
    return found.select("row", F.col(f"row.{digest}").alias("leaf"), F.col("root").alias("subroot"), whole.alias("root"), "steps")


def checked_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    `docs` holds doc_id, source, lang, n_chars and text, and in `received` the text that arrived. A copy is
    `verified` if its leaf, folded with the proof of the original, gives the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, "text").alias("original"), leaf_digest(*fields, received).alias("arrived"))
    checked = proven(leaves, "source", "doc_id", "original").select(
        "row.doc_id", "leaf", "subroot", "root", proof_digest("steps").alias("proof_sha256"), folded("row.arrived", "steps").alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
