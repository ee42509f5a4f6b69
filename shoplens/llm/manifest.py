"""Merkle manifest of a dataset: one hash for all of it, and a proof for every row.

The rows of each group are leaves in the order of their ids.  Every eight
neighbours become one node, again and again, until one node is left for the
group, and the groups' nodes become one root in the same way.  A leaf and its
proof, the hashes beside its path, give the root back, so any row can be
checked alone.

A leaf's place in the octal system names its path.  Nodes are handled in
blocks of three octal digits (512 nodes).  Within a block one digit after the
other is grouped away, which nests children in their parent, and unfolding the
nested block gives each child its siblings without a join.  Blocks then are
the nodes of the next round, and only they look up their own path: one row in
512.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shoplens.llm.staging import if_small, numbered, stage

#: Binary digits of a node's place among its siblings, and levels in a block.
DIGIT, LEVELS = 3, 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: Sequence[str | Column]) -> Column:
    """Hash of some values in order, each with its length in bytes; null differs from every text."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(F.concat(*parts))


def path_digest(path: str) -> Column:
    """Hash of all siblings on a path, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def fold(leaf: str, path: str) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def _leaves(rows: DataFrame, key: Column, order: list[str], node: str) -> DataFrame:
    """Nodes (key, i, n, node, row): the i-th of n in its group."""
    flat = stage(rows.select(key.alias("key"), F.struct(*order).alias("order"), F.col(node).alias("node"),
                             F.struct(*rows.columns).alias("row")), "leaves")
    placed = numbered(flat, ["key", "order", "node"], "place", "ordered-leaves").withColumn("part", F.shiftright("place", 33))
    # One row for each part of a group: a group's parts follow each other.
    parts = placed.groupBy("key", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    group = W.partitionBy("key")
    earlier = F.coalesce(F.sum("size").over(group.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("key", "part", (F.col("first") - earlier).alias("shift"), F.sum("size").over(group).alias("n"))
    return placed.join(if_small(stage(starts, "parts")), ["key", "part"]).select(
        "key", (F.col("place") - F.col("shift")).alias("i"), "n", "node", "row")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes in blocks: (key, block, n, node, inner), with n the nodes that the group had."""
    nodes = nodes.withColumn("block", F.shiftright("i", DIGIT * LEVELS)).repartition("key", "block")
    inner = "row"
    for level in range(LEVELS):
        children = F.sort_array(F.collect_list(F.struct("i", "node", inner)))
        nodes = (nodes.groupBy("key", "block", "n", F.shiftright("i", DIGIT).alias("up")).agg(children.alias("inner"))
                 # A group's last node is its top and is not hashed again.
                 .select("key", "block", "n", F.col("up").alias("i"), F.when(
                     F.col("n") > 1 << DIGIT * level, digest(F.array_join("inner.node", ""))).otherwise(
                     F.col("inner")[0]["node"]).alias("node"), "inner"))
        inner = "inner"
    return stage(nodes.drop("i"), "blocks")


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all rounds, from the leaves up to one block for each group."""
    rounds = [_blocks(leaves)]
    while (rounds[-1].agg(F.max("block")).first()[0] or 0) > 0:
        nodes = rounds[-1].select("key", F.col("block").alias("i"), F.ceil(F.col("n") / (1 << DIGIT * LEVELS)).alias("n"),
                                  "node", F.lit(None).cast("struct<none:int>").alias("row"))
        rounds.append(_blocks(nodes))
    return rounds


def _with_siblings(child: Column, at: Column) -> Column:
    """A node's child with the hashes of the children before and after it."""
    hashes = F.col("inner.node")
    return F.struct(child.alias("child"), F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(hashes, at + 2, F.lit(1 << DIGIT)), "").alias("after"))


def _unfold(rounds: list[DataFrame], tops: DataFrame, given: list[str]) -> DataFrame:
    """Rows of the leaves with their path, for ``tops`` (key, path and the ``given`` columns)."""
    paths = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = blocks.drop("node").join(paths, ["key", "block"])
        for level in reversed(range(LEVELS)):
            nodes = nodes.select("key", "n", "path", *given, F.explode(F.transform("inner", _with_siblings)).alias("s"))
            path = F.when(F.col("n") > 1 << DIGIT * level, F.concat(
                F.array(F.struct("s.before", "s.after")), F.col("path"))).otherwise(F.col("path"))
            nodes = nodes.select("key", "n", path.alias("path"), *given, "s.child.*")
        paths = nodes.select("key", F.col("i").alias("block"), "path", *given)
    return nodes.select("row", "path", *given)


def inclusion_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Append ``subroot`` (of the row's group), ``root`` and ``path`` to rows that hold their hash in ``leaf``.

    Groups are ordered by their text in UTF-8, a null group first.  Rows with
    equal ids, or null ones (which come first), are ordered by their hash.
    Rows travel with their columns, so pass few and short ones; columns named
    like a result are replaced.  An empty table has no root and gives no rows.
    """
    rows = rows.drop("subroot", "root", "path")
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    lower = _tree(_leaves(rows, key, list(order), leaf))
    upper = _tree(_leaves(lower[-1].select(F.col("key").alias("group"), "node"), F.lit(""), ["group"], "node"))
    start = upper[-1].select("key", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _unfold(upper, start, ["root"]).select(
        F.col("row.group").alias("key"), F.col("row.node").alias("subroot"), "root", "path")
    return _unfold(lower, tops, ["subroot", "root"]).select("row.*", "subroot", "root", "path")


def checked_copy(documents: DataFrame, received: dict[str, str | Column], fields: Sequence[str] = FIELDS,
                 group: str = "lang") -> DataFrame:
    """Manifest of documents, and whether a copy of each still leads to the root.

    ``received`` names the columns that hold what arrived, by field; other
    fields arrived as they were.  Returns doc_id, leaf, subroot, root, path,
    folded_root (of the copy, with the original's path) and verified.
    """
    rows = documents.select("doc_id", F.col(group).alias("lang"), row_digest(fields).alias("leaf"),
                            row_digest([received.get(f, f) for f in fields]).alias("arrived"))
    proofs = inclusion_proofs(rows).withColumn("folded_root", fold("arrived", "path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", "path", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
