"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one tree for each group, in the order of their ids; the
groups' roots are the leaves of the tree above.  In a tree every two consecutive
nodes become the digest of both, a last single one the digest of itself, until
one node is left.

A tree is worked on in superblocks of ``BLOCK`` consecutive nodes.  Each is first
reduced to one node, which belongs to a table of its own; that table is cut into
superblocks again until every tree has a single node.  Then proofs are made from
the top down: a superblock's nodes and the nodes that it needs from outside meet
in one cogrouped task, which reduces the block again, joins both parts of every
proof and folds the row as received up to the root.  No task ever holds more than
a superblock.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.ranking import number_rows
from rowcraft.session import work_path

# Nodes of a superblock, and the levels that it spans.
LEVELS = 10
BLOCK = 1 << LEVELS

NODE = "tree long, at long, n long, node string"
PROOF = "proof string, sides string, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or a dash if it is null."""
    text = [c.cast("string") for c in columns]
    named = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.sha2(F.concat(*named), 256)


def levels(nodes: list[str], n: int) -> list[list[str]]:
    """A superblock's nodes and those above them, up to its single node.  ``n``: how many nodes the whole tree has here."""
    out = [nodes]
    while n > 1 and len(out) <= LEVELS:
        out.append([digest("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
        n = -(-n // 2)
    return out


def siblings(above: list[list[str]], at: int) -> tuple[str, str]:
    """The digests needed beside node ``at`` on the way to its superblock's node, and the side each stands on.

    Sides are L, R, or a dash where a node is alone.
    """
    proof, sides = [], []
    for level in above[:-1]:
        other = at ^ 1
        alone = other >= len(level)
        proof.append("" if alone else level[other])
        sides.append("-" if alone else "L" if other < at else "R")
        at >>= 1
    return "".join(proof), "".join(sides)


def folded(node: str, proof: str, sides: str) -> str:
    """The root that ``node`` leads to by its ``proof`` and ``sides``."""
    used = 0
    for side in sides:
        other = "" if side == "-" else proof[used : used + 64]
        used += len(other)
        node = digest(other + node if side == "L" else node + other)
    return node


def _reduced(nodes: DataFrame) -> DataFrame:
    """``nodes`` [tree, at, n, node] with each superblock replaced by its one node."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        n = int(block["n"].iloc[0])
        top = levels(block.sort_values("at")["node"].tolist(), n)[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "n": [-(-n // BLOCK)], "node": top})

    return nodes.groupBy("tree", F.shiftright("at", LEVELS).alias("block")).applyInPandas(reduce, NODE)


def _proven(nodes: DataFrame, outer: DataFrame, kept: str) -> DataFrame:
    """``nodes`` with proof, sides, subroot and root; ``kept`` is the schema of the columns to keep.

    ``outer`` has the same for each superblock's node, under its [tree, at].  Where
    ``nodes`` have ``received``, ``folded_root`` is what the row as received leads to.
    """
    names, folds = [c.split()[0] for c in kept.split(", ")], "received" in nodes.columns

    def prove(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block, out = block.sort_values("at"), outside.iloc[0]
        above = levels(block["node"].tolist(), int(block["n"].iloc[0]))
        proofs = [siblings(above, i) for i in range(len(block))]
        made = block[names].assign(
            proof=[p + out["proof"] for p, _ in proofs],
            sides=[s + out["sides"] for _, s in proofs],
            subroot=out["subroot"],
            root=out["root"],
        )
        if folds:
            received = block["received"].fillna(block["node"])
            made["folded_root"] = list(map(folded, received, made["proof"], made["sides"]))
        return made

    blocks = nodes.groupBy("tree", F.shiftright("at", LEVELS)).cogroup(outer.groupBy("tree", "at"))
    return blocks.applyInPandas(prove, f"{kept}, {PROOF}" + ", folded_root string" * folds)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tables(nodes: DataFrame, largest: int, path: str) -> list[DataFrame]:
    """``nodes`` and the tables of their superblocks' nodes, up to one node for each tree."""
    tables = [nodes]
    while len(tables) == 1 or largest > 1:
        tables.append(_stored(_reduced(tables[-1].select("tree", "at", "n", "node")), f"{path}={len(tables)}"))
        largest = -(-largest // BLOCK)
    return tables


def manifest(spark: SparkSession, rows: DataFrame, group: str, order: str) -> DataFrame:
    """[``order``, leaf, subroot, root, proof, sides, folded_root]: the manifest's entry of every row.

    ``rows`` needs the columns ``group``, ``order``, ``leaf`` and ``received``: the
    digest of each row, and that of the row as it was received from elsewhere, null
    if it is the same.  A row arrived whole if ``folded_root`` equals ``root``.
    ``proof`` joins the digests that a row needs, bottom up; ``sides`` says where each
    stands.  Trees follow the bytes of their groups, a null group first.  Rows with
    equal or null ids are leaves of their own, ordered by their digests.  An empty
    table has no entries.
    """
    path, long = work_path(spark, "merkle"), lambda value: F.lit(value).cast("long")
    leaves = _stored(rows.select(F.col(group).alias("_group"), F.col(order).alias("_id"), "leaf", "received"), f"{path}/leaves")
    by = [F.asc_nulls_first("_group"), F.asc_nulls_first("_id"), F.asc("leaf"), F.asc("received")]
    placed = number_rows(leaves, by, "_place")
    trees = placed.groupBy("_group").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("n"))
    trees = _stored(number_rows(trees, [F.asc_nulls_first("_group")], "tree"), f"{path}/trees")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("n")).first()
    at = (F.col("_place") - F.col("_first")).alias("at")
    nodes = placed.join(trees, placed["_group"].eqNullSafe(trees["_group"])).select(
        "tree", at, "n", F.col("leaf").alias("node"), "received", "_id"
    )

    lower = _tables(_stored(nodes, f"{path}/nodes"), largest or 0, f"{path}/lower")
    subroots = lower[-1].select(long(0).alias("tree"), (F.col("tree") - 1).alias("at"), long(n_trees).alias("n"), "node")
    upper = _tables(subroots, n_trees, f"{path}/upper")

    none = F.lit("")
    known = upper[-1].select("tree", "at", none.alias("proof"), none.alias("sides"), none.alias("subroot"), F.col("node").alias("root"))
    for table in reversed(upper[:-1]):
        known = _proven(table, known, "tree long, at long, node string")
    known = known.select((F.col("at") + 1).alias("tree"), long(0).alias("at"), "proof", "sides", F.col("node").alias("subroot"), "root")
    for table in reversed(lower[1:-1]):
        known = _proven(table, known, "tree long, at long")
    proven = _proven(lower[0], _stored(known, f"{path}/known"), f"_id {leaves.schema['_id'].dataType.simpleString()}, node string")
    return proven.select(F.col("_id").alias(order), F.col("node").alias("leaf"), "subroot", "root", "proof", "sides", "folded_root")
