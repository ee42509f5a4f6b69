"""Order-independent document fingerprints that add and subtract.

A paragraph hashes to a wide vector; a text's fingerprint is the sum of its
paragraphs' vectors, each lane taken modulo a power of two.  So the order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding
or subtracting its vector.

The vector has two parts.  ``identity`` holds eight 32-bit hashes of the whole
paragraph, which tell different texts apart.  ``lanes`` holds 64 16-bit
counts, one for each bit of the hashes of the paragraph's word pairs; texts
with common passages have close counts, so ``likeness`` can compare them.

Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = (11, 23, 47, 91)
LANES = 64
LOW = 0xFFFFFFFF


def _identity(paragraphs: Column) -> Column:
    """Sums of the paragraphs' hashes modulo 2^32, two lanes for each seed."""
    def lane(seed: int, upper: bool) -> Column:
        def part(p: Column) -> Column:
            h = F.xxhash64(p, F.lit(seed))
            return F.shiftrightunsigned(h, 32) if upper else h.bitwiseAND(F.lit(LOW))
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda total, p: (total + part(p)).bitwiseAND(F.lit(LOW)))
    return F.array(*[lane(seed, upper) for seed in SEEDS for upper in (False, True)])


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint every row: its ``keys`` columns and a ``fingerprint`` struct.

    Rows stay apart even when they repeat a key.  A null text counts as an
    empty one, which has one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    rows = texts.select(F.monotonically_increasing_id().alias("_row"), *keys, paragraphs.alias("_paragraphs"))
    rows = rows.withColumn("_identity", F.to_json(_identity(F.col("_paragraphs"))))
    group = ["_row", "_identity", *keys]
    words = rows.select(*group, F.explode("_paragraphs").alias("_p")).select(*group, F.split("_p", " ", -1).alias("_w"))
    pairs = words.select(*group, F.explode(F.arrays_zip(
        F.col("_w").alias("a"), F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))).alias("b"))).alias("_z"))
    hashed = pairs.select(*group, F.xxhash64("_z.a", "_z.b").alias("_h"))
    # Bits i and i + 32 of a hash are counted together, in the halves of one sum.
    both = F.lit(1 | 1 << 32)
    counted = hashed.groupBy(*group).agg(
        F.count("*").alias("_n"),
        *[F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(both)).alias(f"_c{i}") for i in range(LANES // 2)])
    halves = [F.col(f"_c{i}") for i in range(LANES // 2)]
    lanes = F.array(*[c.bitwiseAND(F.lit(0xFFFF)).cast("int") for c in halves],
                    *[F.shiftrightunsigned(c, 32).bitwiseAND(F.lit(0xFFFF)).cast("int") for c in halves])
    return counted.select(*keys, F.struct(
        F.from_json("_identity", "array<long>").alias("identity"),
        F.col("_n").bitwiseAND(F.lit(LOW)).alias("pairs"), lanes.alias("lanes")).alias("fingerprint"))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' paragraphs together, or with ``sign`` -1 of the first without the second's."""
    def lanes(name: str, mask: int) -> Column:
        return F.zip_with(left[name], right[name], lambda a, b: (a + sign * b).bitwiseAND(F.lit(mask)))
    return F.struct(lanes("identity", LOW).alias("identity"),
                    (left["pairs"] + sign * right["pairs"]).bitwiseAND(F.lit(LOW)).alias("pairs"),
                    lanes("lanes", 0xFFFF).alias("lanes"))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits of fixed length."""
    def digits(values: Column, width: int) -> Column:
        return F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), width, "0")), "")
    return F.lower(F.concat(digits(fingerprint["identity"], 8), digits(F.array(fingerprint["pairs"]), 8),
                            digits(fingerprint["lanes"], 4)))


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are, from 0 to 1, by the word pairs that they share.

    A lane's count minus half the pairs is a sum of random signs, one for
    each pair, so the cosine of two such vectors estimates the share of common
    pairs with an error of about an eighth.  Equal fingerprints give 1.
    """
    def product(a: Column, b: Column) -> Column:
        def centred(c: Column, n: Column) -> Column:
            return ((2 * c - n + 32768).bitwiseAND(F.lit(0xFFFF)) - 32768).cast("double")
        terms = F.zip_with(a["lanes"], b["lanes"], lambda x, y: centred(x, a["pairs"]) * centred(y, b["pairs"]))
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)
    size = F.sqrt(product(left, left) * product(right, right))
    cosine = F.when(size > 0, product(left, right) / size).otherwise(0.0)
    same = reduce(lambda a, b: a & b, [left[k] == right[k] for k in ("identity", "pairs", "lanes")])
    return F.when(same, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
