"""Mixing sources to target weights by fitting word budgets exactly.

A source's target is met by whole repeats of all its documents and a subset
whose lengths sum to what is left.  The subset is found on counts of
documents by exact length: an even share of every length first, then a
bounded knapsack over the small rest.  Which documents of a length are taken
follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shoplens.llm.staging import if_small, stage

#: Slices of the hash range that bound how many documents of one length are ever sorted together.
HASH_SLICES = 256


def word_count(text: str = "text") -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float,
                   most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` over and over,
    and split ``share`` times all words.  No target passes ``most_repeats``
    times its source's size; what is cut there goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while free := [s for s in order if s not in targets]:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most_repeats * sizes[s]]
        for s in full or free:
            targets[s] = float(most_repeats * sizes[s]) if full else weight[s] * unit
            left -= targets[s] if full else 0
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to the budget.

    Returns the closest sum that does not pass the budget once an even share
    of each length is taken.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int(lengths @ taken)
    window = 2 * int(lengths.max())
    for i in np.argsort(-lengths, kind="stable").tolist():  # long ones first, one of each length
        if taken[i] < counts[i] and rest - lengths[i] >= window:
            taken[i] += 1
            rest -= int(lengths[i])

    # Bounded knapsack: parts[k] = (length index, copies) is used or not; via[s] is the part that first reached sum s.
    reached, via, parts = np.zeros(rest + 1, bool), np.full(rest + 1, -1, np.int32), []
    reached[0] = True
    for i in range(len(lengths)):
        size, spare, copies = int(lengths[i]), int(counts[i] - taken[i]), 1
        while size and spare and not reached[rest]:
            copies = min(copies, spare)
            step = size * copies
            if step > rest:
                break
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached[new], via[new] = True, len(parts)
            parts.append((i, copies))
            spare, copies = spare - copies, 2 * copies
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = parts[via[at]]
        taken[i] += copies
        at -= int(lengths[i]) * copies
    return taken


def mix(documents: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0,
        most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """Append ``mix`` (size, source_size, target, copies) to every document.

    ``copies`` says how often the mix takes the document, at most
    ``most_repeats`` times.  Reads ``doc_id``, ``source`` and ``text``; null
    is a source of its own.  Texts without words add nothing and are taken as
    often as their source is repeated whole.  Rows that repeat an id and a
    length are taken or left together.  A ``mix`` column that is there already
    is replaced.
    """
    spark = documents.sparkSession
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = documents.withColumn("mix", F.struct(word_count().alias("size"), draw.alias("draw")))
    facts = stage(sized.select("source", "mix.*"), "sizes")

    # One row per source: the list that the weights are given for.
    sizes = {r["source"]: r["size"] for r in facts.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most_repeats)
    plan = []
    for source, target in targets.items():
        repeats = int(min(most_repeats, target // sizes[source])) if sizes[source] else 0
        plan.append((source, sizes[source], target, repeats, round(target) - repeats * sizes[source]))
    sources = F.broadcast(spark.createDataFrame(
        plan, "source string, source_size long, target double, repeats int, budget long"))

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")  # the same fit in whatever order rows come
        taken = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), max(0, int(lengths["budget"].iloc[0])))
        return lengths[["source", "size", "n"]].assign(chosen=taken)

    lengths = facts.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    chosen = (lengths.join(sources, lengths["source"].eqNullSafe(sources["source"]))
              .select(lengths["source"], "size", "n", "budget").groupBy("source")
              .applyInPandas(choose, "source string, size long, n long, chosen long"))
    cuts = if_small(stage(_cutoffs(facts, stage(chosen, "chosen")), "cutoffs"))

    out = (sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
           .join(cuts.alias("c"), F.expr("d.source <=> c.source and d.mix.size = c.size"), "left"))
    extra = F.coalesce(F.col("d.mix.draw") <= F.col("c.cutoff"), F.lit(False)).cast("int")
    return out.select(*[F.col(f"d.`{c}`") for c in documents.columns if c != "mix"], F.struct(
        F.col("d.mix.size").alias("size"), "s.source_size", "s.target",
        (F.col("s.repeats") + extra).alias("copies")).alias("mix"))


def _cutoffs(facts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Largest draw that is taken of each source and length: (source, size, cutoff).

    Counts by slice of the hash range find the slice in which the last taken
    document lies; only that slice is sorted.
    """
    everything = chosen.where("chosen = n").select("source", "size", F.lit(2**63 - 1).alias("cutoff"))
    some = chosen.where("chosen > 0 and chosen < n").select(F.col("source").alias("s"), F.col("size").alias("z"), "chosen")
    part = F.shiftright("draw", 64 - HASH_SLICES.bit_length() + 1)
    drawn = facts.join(some, F.expr("source <=> s and size = z")).select("source", "size", "draw", "chosen", part.alias("part"))
    before = F.coalesce(F.sum("n").over(
        W.partitionBy("source", "size").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    last = (drawn.groupBy("source", "size", "chosen", "part").agg(F.count("*").alias("n"))
            .withColumn("before", before).where("before < chosen and before + n >= chosen")
            .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), "before"))
    nth = F.row_number().over(W.partitionBy("source", "size").orderBy("draw"))
    return everything.union(
        drawn.join(last, F.expr("source <=> s and size = z and part = p")).withColumn("nth", nth + F.col("before"))
        .where("nth = chosen").select("source", "size", F.col("draw").alias("cutoff")))
