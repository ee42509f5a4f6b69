"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import stage

#: Links that one union-find pass holds in memory at a time.
BLOCK_LINKS = 500_000


def union_find(links: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Smallest reachable node of every node that the links name."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while (up := parent[x]) != top:
            parent[x], x = top, up
        return top

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of one block by one link from each node to its smallest node."""
    held: list[pd.DataFrame] = []

    def forest() -> pd.DataFrame:
        links = pd.concat(held)
        found = union_find(zip(links["a"].tolist(), links["b"].tolist()))
        pairs = [(x, r) for x, r in found.items() if x != r]
        return pd.DataFrame(pairs, columns=["a", "b"]).astype("int64")

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_LINKS:
            yield forest()
            held.clear()
    if held:
        yield forest()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches: (node, component_id).

    ``links`` has two long columns ``a`` and ``b``; loops and nulls are
    ignored, repeats do no harm.  Union-find shrinks the links of each task
    to a forest; the forests are then merged by alternating star steps that
    hang a node's larger neighbours, then its smaller ones, on its smallest
    one.  Each round writes a table; the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = links.where("a is not null and b is not null and a <> b")
    links = stage(links.mapInPandas(_contract, "a long, b long").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        links = stage(_small_star(_large_star(links)), "links")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component_id")).union(
        links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node around it (a > b throughout)."""
    ends = links.union(links.select("b", "a"))
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
