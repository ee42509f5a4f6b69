"""Near-duplicate documents by SuperMinHash signatures, exact confirmation and grouping.

Each document is the set of its word shingles.  A SuperMinHash signature
gives every shingle one pseudo-random rank per position, drawn as a single
permutation, so a signature varies less than one of independent hashes and
is complete after a few ranks per shingle.  Bands of the signature put
similar documents into common buckets; links are confirmed on the full sets,
and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplens.llm.components import connected_components, union_find
from shoplens.llm.staging import if_small, short_batches, stage, tidy

#: 25 bands of 5 values: a pair at a similarity of 0.8 escapes all bands once in
#: 20,000 cases, one at 0.85 once in two million.
BANDS, BAND_ROWS = 25, 5
SIGNATURE = BANDS * BAND_ROWS
BLOCK = 16_384
#: Members of a bucket that one task compares with each other or with as many others.
BLOCK_MEMBERS = 512
OUTLINE = "n_shingles long, digest binary, bands array<long>"
OUTLINE_TYPE = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])


class WordHashes(dict):
    """64-bit hash of each word, kept while the vocabulary is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, k: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's k-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A shorter text is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    k = min(k, len(w))
    rolled = np.full(len(w) - k + 1, k, np.uint64)
    for i in range(k):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + w[i:len(w) - k + 1 + i]
    return np.unique(mix(rolled))


def signature(shingles: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit numbers.

    In step j each element draws a rank in [j, j+1) for the j-th position of
    its own permutation; once all positions hold less than j, later steps
    cannot lower any and the signature is complete.
    """
    least = np.full(size, np.inf)
    for start in range(0, len(shingles), BLOCK):
        state = shingles[start:start + BLOCK]
        rows, order = np.arange(len(state)), None
        for j in range(size):
            if least.max() < j:
                break
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            rank = (state >> np.uint64(40)) / float(1 << 24)
            pick = j + ((state & np.uint64(0xFFFFFFFF)) % np.uint64(size - j)).astype(np.intp)
            if order is None:
                position = pick
                order = np.tile(np.arange(size, dtype=np.uint8 if size < 256 else np.uint32), (len(state), 1))
            else:
                position = order[rows, pick].astype(np.intp)
            order[rows, pick] = order[:, j]
            np.minimum.at(least, position, rank + j)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature; different bands share no bucket."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.view(np.uint64).reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _outline(k: int):
    @F.arrow_udf(OUTLINE)
    @tidy
    def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text.as_py(), k, hashes)
                rows.append({"n_shingles": len(found), "digest": xxhash.xxh3_128_digest(found.tobytes()),
                             "bands": band_keys(signature(found)) if len(found) else []})
            yield pa.array(rows, OUTLINE_TYPE)

    return outline


def _sets(k: int):
    @F.arrow_udf("binary")
    @tidy
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield pa.array([shingle_set(text.as_py(), k, hashes).tobytes() for text in texts], pa.binary())

    return sets


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that two sets share."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        both = np.concatenate((a, b))
        both.sort(kind="stable")
        out.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(out, pa.int64())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar enough, directly or through others.

    Two documents are linked when the size of their sets' intersection is at
    least ``percent`` % of their union's.  Takes ``doc_id`` and ``text``;
    returns (doc_id, n_shingles, component_id), one row per input row, where
    component_id is the smallest doc_id reachable by links.  Null or blank
    texts have no shingles and are linked with nothing; rows with a null id
    get a null component; rows that repeat an id count as one document.
    """
    short_batches(documents)
    outlines = stage(documents.select("doc_id", _outline(shingle_words)("text").alias("o"))
                     .select("doc_id", "o.*"), "outlines")
    known = outlines.where("doc_id is not null and n_shingles > 0")

    # Equal sets meet in their smallest document, which stands for all of them.
    twins = known.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first_id"))
    same = known.join(twins, ["n_shingles", "digest"]).where("doc_id > first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    heads = known.join(twins, ["n_shingles", "digest"]).where("doc_id = first_id").dropDuplicates(["doc_id", "digest"])
    members = heads.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stage(members.join(shared.select("bucket"), "bucket"), "buckets")

    ids = stage(members.select("doc_id").distinct(), "candidates")
    sets = stage(documents.select("doc_id", "text").join(if_small(ids), "doc_id")
                 .select("doc_id", _sets(shingle_words)("text").alias("shingles")), "shingles")
    links = _confirmed_links(members, sets, percent)

    groups = connected_components(same.union(links))
    return outlines.join(groups, outlines["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _confirmed_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links enough to connect all similar documents that share a bucket.

    Each bucket's members are first compared with its smallest one, which
    joins most copies at a cost that grows with their number only.  Buckets
    whose members are still apart are then compared in full.
    """
    firsts = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "n_shingles")).alias("o"))
    close = 100 * F.least("n_shingles", "o.n_shingles") >= percent * F.greatest("n_shingles", "o.n_shingles")
    pairs = (members.join(firsts, "bucket").where((F.col("doc_id") > F.col("o.doc_id")) & close)
             .select(F.col("doc_id").alias("a"), F.col("o.doc_id").alias("b")).distinct())
    links = stage(_judge(pairs, sets, percent), "links")

    groups = connected_components(links)
    grouped = members.join(groups, members["doc_id"] == groups["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("group_id"))
    # Buckets with the same members are compared once.
    mixed = (grouped.groupBy("bucket").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("low < high")
        .groupBy("n", "members").agg(F.min("bucket").alias("bucket")))
    apart = stage(grouped.join(mixed.select("bucket", "n"), "bucket"), "apart")
    return links.union(_links_within(apart, sets, percent))


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all members of each bucket that are in different groups.

    A large bucket is cut into blocks, and each pair of blocks is a piece of
    work of its own.  Only links leave a task, and of those no more than
    connect its members.
    """
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    pieces = (members.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("bucket", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
                      "block", "doc_id", "group_id"))

    @tidy
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found: list[tuple[int, int]] = []
        for _, piece in groupby(rows, key=lambda r: r[:3]):
            found.extend(_similar(list(piece), percent))
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    return (pieces.join(sets, "doc_id").select("bucket", "p", "q", "block", "doc_id", "group_id", "shingles")
            .repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q")
            .mapInPandas(compare, "a long, b long"))


def _similar(piece: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between the groups of one piece: (bucket, p, q, block, doc_id, group_id, shingles) rows."""
    if len({r[5] for r in piece}) < 2:
        return []
    sets = [np.frombuffer(r[6], np.uint64) for r in piece]
    sizes = np.array([len(x) for x in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    column = np.concatenate(([0], np.cumsum(values[1:] != values[:-1])))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    start = 0
    while start < len(column):  # some thousand shingles at a time
        end = int(np.searchsorted(column, column[start] + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[start:end], column[start:end] - column[start]] = 1
        common += held @ held.T
        start = end
    union = sizes[:, None] + sizes[None, :] - common
    a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
    groups = [r[5] for r in piece]
    joined = union_find((groups[i], groups[j]) for i, j in zip(a.tolist(), b.tolist()))
    return [(x, top) for x, top in joined.items() if x != top]


def _judge(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    n: Column = (F.length("left") + F.length("right")) / 8
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", n.cast("long").alias("n"), _common("left", "right").alias("common"))
            .where(100 * F.col("common") >= percent * (F.col("n") - F.col("common"))).select("a", "b"))
