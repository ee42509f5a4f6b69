"""Near-duplicate vectors by product quantisation with exact confirmation.

Vectors lie in inverted lists, one for each coarse centre and label, and are
coded by what is left after subtracting the centre, one byte for each of
eight subspaces.  A vector is compared with the lists of all centres that a
similar vector may have chosen.  Distances come from a small table of products
per subspace; a bound on the coding error tells which vectors can reach the
wanted cosine, and those are compared exactly.

Centres and codes are learned from a bounded sample; every vector is indexed
and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, union_find
from shoplens.llm.staging import stage

#: Vectors that centres and codes are learned from, at most.
SAMPLE_ROWS = 20_000
SUBSPACES, CODES = 8, 256
#: Usual vectors of one label in a list, and most that one task compares with as many others.
LIST_ROWS, BLOCK_ROWS = 2000, 2048

VECTOR = "dim int, vector binary, digest binary"
VECTOR_TYPE = pa.struct([("dim", pa.int32()), ("vector", pa.binary()), ("digest", pa.binary())])
ENTRY = "list int, probes array<int>, codes binary, own double, error double"
ENTRY_TYPE = pa.struct([("list", pa.int32()), ("probes", pa.list_(pa.int32())), ("codes", pa.binary()),
                        ("own", pa.float64()), ("error", pa.float64())])
FOUND_TYPE = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


@dataclass
class Quantiser:
    """Coarse unit-length centres and one codebook for each subspace."""

    centres: np.ndarray
    books: list[np.ndarray]
    parts: list[np.ndarray]  # columns of each subspace
    least: float
    directions: float  # in how many directions vectors spread around their centre

    @property
    def reach(self) -> float:
        """Longest distance between two unit vectors of at least the wanted cosine."""
        return float(np.sqrt(2 - 2 * self.least))

    def lists(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list of each vector, and which lists hold vectors similar to it.

        Two similar vectors differ by ``reach`` at most, so their products with
        two centres cannot shift by more than twice that: no list beyond is
        worth a look.  Where vectors spread in many directions a difference
        hardly ever points to a centre, and six deviations of the usual
        shift, which shrinks with the root of their number, are less.
        """
        near = units @ self.centres.T
        slack = min(2 * self.reach, 6 * np.sqrt(2 / self.directions) * self.reach)
        return near.argmax(1), near >= near.max(1, keepdims=True) - slack

    def code(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and the vectors that the codes stand for."""
        rest = units - self.centres[lists]
        codes = np.column_stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)]).astype(np.uint8)
        return codes, self.centres[lists] + np.hstack([b[codes[:, j]] for j, b in enumerate(self.books)])


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


def _k_means(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    pick = np.random.default_rng(7).permutation(len(x))[:k]
    centres = x[pick].copy()
    for _ in range(turns):
        at = _nearest(x, centres)
        n = np.bincount(at, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def learn(units: np.ndarray, n_lists: int, least: float) -> Quantiser:
    """Fit centres and codebooks to unit vectors."""
    centres = _k_means(units, n_lists)
    size = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = centres / np.where(size > 0, size, 1)
    parts = [p for p in np.array_split(np.arange(units.shape[1]), SUBSPACES) if len(p)]
    rest = units - centres[(units @ centres.T).argmax(1)]
    spread = rest.T @ rest
    directions = np.trace(spread) ** 2 / max((spread ** 2).sum(), 1e-300)  # their number, were all equally wide
    return Quantiser(centres, [_k_means(rest[:, p], CODES) for p in parts], parts, least, max(1.0, float(directions)))


def _unit(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors scaled to unit length, with zeros up to the common width."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        x = np.frombuffer(v, np.float64)
        x = x / np.abs(x).max()
        out[i, :len(x)] = x / np.sqrt(x @ x)
    return out


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns (vec_id, n_links,
    component_id), one row per input row: how many other vectors are linked
    with it directly, and the smallest id that links reach.  Vectors that are
    null, empty or zero, or hold null or non-finite numbers, and vectors with
    a null label or id are linked with nothing; neither are vectors of
    different lengths.  Equal vectors are compared once, for all of them.
    """
    spark = vectors.sparkSession

    @F.arrow_udf(VECTOR)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            rows = []
            for numbers in lists.to_pylist():
                x = np.array(numbers or [], np.float64)  # null numbers become nan
                usable = len(x) and np.isfinite(x).all() and x.any()
                raw = x.tobytes() if usable else None
                rows.append({"dim": len(x), "vector": raw, "digest": raw and xxhash.xxh3_128_digest(raw)})
            yield pa.array(rows, VECTOR_TYPE)

    rows = stage(vectors.select("vec_id", "label", read("embedding").alias("v")).select("vec_id", "label", "v.*"), "vectors")
    usable = rows.where("vec_id is not null and label is not null and vector is not null")
    same = ["label", "dim", "digest"]
    heads = stage(usable.groupBy(*same).agg(F.min("vec_id").alias("head"), F.countDistinct("vec_id").alias("copies"),
                                            F.first("vector").alias("vector")), "distinct-vectors")

    width = heads.agg(F.max("dim")).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    most = heads.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = heads.orderBy(F.xxhash64("digest"), "head").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].to_pylist()
    held = spark.sparkContext.broadcast(learn(_unit(sample, width), max(1, min(1024, round(most / LIST_ROWS))), least))

    @F.arrow_udf(ENTRY)
    def entry(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for raw in batches:
            units = _unit(raw.to_pylist(), width)
            lists, probes = held.value.lists(units)
            codes, decoded = held.value.code(units, lists)
            error = units - decoded
            own, size = (units * error).sum(1), np.linalg.norm(error, axis=1)
            yield pa.array([{"list": int(lists[i]), "probes": np.flatnonzero(probes[i]), "codes": codes[i].tobytes(),
                             "own": own[i], "error": size[i]} for i in range(len(units))], ENTRY_TYPE)

    indexed = stage(heads.select("*", entry("vector").alias("e")).select("head", "copies", "label", "dim", "vector", "e.*"), "index")
    found = stage(_compare_lists(indexed, held, width), "found")

    counts = found.where("b is null").groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("others"))
    members = usable.join(heads.select(*same, "head", "copies"), same).select("vec_id", "head", "copies")
    links = found.where("b is not null").select("a", "b").union(
        members.where("vec_id <> head").select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    groups = connected_components(links)
    linked = members.join(counts, "head", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (rows.select("vec_id").join(linked, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def _compare_lists(indexed: DataFrame, held, width: int) -> DataFrame:
    """Compare each vector with the lists it probes.

    Both sides of a long list are cut into blocks, and each pair of blocks is
    a piece of work of its own.  Returns (a, null, n) for n vectors found for
    a, and (a, b, null) for links that are enough to connect what a piece
    found similar.
    """
    key = ["label", "dim", "list"]
    asking = indexed.withColumn("list", F.explode("probes"))
    sizes = (indexed.groupBy(*key).agg(F.count("*").alias("n"))
             .join(asking.groupBy(*key).agg(F.count("*").alias("m")), key)
             .select(*key, F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), F.ceil(F.col("m") / BLOCK_ROWS).alias("rounds")))

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("head"), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ["head", "copies", "vector", "codes", "own", "error"]
    stored = indexed.join(sizes, key).withColumn("q", every("rounds")).select(
        *key, block("blocks").alias("p"), "q", F.lit(False).alias("asks"), *columns)
    asked = asking.join(sizes, key).withColumn("p", every("blocks")).select(
        *key, "p", block("rounds").alias("q"), F.lit(True).alias("asks"), "head", "copies", "vector",
        *[F.lit(None).cast(indexed.schema[c].dataType).alias(c) for c in columns[3:]])
    piece = [*key, "p", "q"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every_row = (row for batch in batches for row in batch.to_pylist())
        for _, rows in groupby(every_row, key=lambda r: tuple(r[c] for c in piece)):
            split: dict[bool, list[dict]] = {False: [], True: []}
            for r in rows:
                split[r["asks"]].append(r)
            if split[False] and split[True]:
                yield pa.RecordBatch.from_pylist(_search(split[False], split[True], held.value, width), FOUND_TYPE)

    return (stored.union(asked).repartition(*piece).sortWithinPartitions(*piece)
            .mapInArrow(compare, "a long, b long, n long"))


def _search(stored: list[dict], asked: list[dict], model: Quantiser, width: int) -> list[dict]:
    """Find the stored vectors that are similar to each asked one."""
    ids = np.array([r["head"] for r in stored])
    copies = np.array([r["copies"] for r in stored])
    units = _unit([r["vector"] for r in stored], width)
    codes = np.frombuffer(b"".join(r["codes"] for r in stored), np.uint8).reshape(len(stored), -1)
    # x.y = x.y' + y.e + (x - y).e for y = y' + e, and the last term is at most reach * |e| if x and y are similar.
    needed = np.array([model.least - r["own"] - model.reach * r["error"] for r in stored]) - 1e-9
    centre = model.centres[stored[0]["list"]]
    out, links = [], []
    for start in range(0, len(asked), 256):
        part = asked[start:start + 256]
        x, x_ids = _unit([r["vector"] for r in part], width), np.array([r["head"] for r in part])
        near = np.repeat((x @ centre)[:, None], len(stored), 1)
        for j, (columns, book) in enumerate(zip(model.parts, model.books)):
            near += (x[:, columns] @ book.T)[:, codes[:, j]]
        a, b = np.nonzero(near >= needed)
        exact = np.concatenate([np.einsum("ij,ij->i", x[a[k:k + 50_000]], units[b[k:k + 50_000]])
                                for k in range(0, len(a), 50_000)] or [np.empty(0)])
        linked = (exact >= model.least) & (x_ids[a] != ids[b])
        a, b = a[linked], b[linked]
        totals = np.bincount(a, copies[b], len(part)).astype(int)
        out += [{"a": int(x_ids[i]), "b": None, "n": int(totals[i])} for i in np.flatnonzero(totals)]
        links += zip(x_ids[a].tolist(), ids[b].tolist())
        if len(links) > 500_000:
            links = list(union_find(links).items())
    return out + [{"a": a, "b": b, "n": None} for a, b in union_find(links).items() if a != b]
