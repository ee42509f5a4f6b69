"""Text quality by an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte of a text from the five before it.  It is
counted on four of five trusted documents; the counts of all six-byte grams,
their contexts and their continuations are tables that joins combine into one
probability for every gram that occurs anywhere.  Each task then holds the
most frequent grams, a fixed number of them, and what a document has besides is
looked up by one more join, so no gram is left out.

A document is rejected when its loss lies beyond a fence made of its
language's quantiles over the other trusted documents, which are as new to the
model as the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import if_small, short_batches, stage, tidy

#: Bytes of a gram; more than six do not fit beside a row's number.
ORDER = 6
#: One trusted document in so many sets the fence instead of being counted.
FENCE_SHARE = 5
#: Grams that each task holds: 16 MB.
HELD_GRAMS = 1_000_000
#: Characters that one pass over texts handles at a time.
BLOCK_CHARS = 500_000
#: Blocks whose counts are held side by side before they are added up.
MERGED_BLOCKS = 8
#: A task hands on its counts when it holds so many grams: 24 MB.
COUNTED_GRAMS = 1_000_000
#: A short text's loss leans to its language's usual one as if it had so many more usual bytes.
PRIOR_BYTES = 200
#: The fence lies this many times as far above the median as the upper quantile does.
UPPER, REACH = 0.99, 2.0

SCORES = "row long, doc_id long, lang string, trusted boolean, n_bytes long, log_p double, grams array<long>, counts array<long>"
SCORES_TYPE = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("trusted", pa.bool_()), ("n_bytes", pa.int64()),
    ("log_p", pa.float64()), ("grams", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
COUNTS_TYPE = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("trusted", pa.int64())])


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with those before it as one number, and each text's length in bytes.

    Line ends stand before each text, so that its first bytes have a context too.
    """
    coded = [b"\n" * (ORDER - 1) + (t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(c) - ORDER + 1 for c in coded], np.int64)
    b = np.frombuffer(b"".join(coded), np.uint8)
    packed = b[:len(b) - ORDER + 1].astype(np.int64)
    for i in range(1, ORDER):
        packed <<= 8
        packed |= b[i:len(b) - ORDER + 1 + i]
    starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    keep = np.ones(len(packed) + ORDER - 1, bool)
    for k in range(ORDER - 1):
        keep[starts + sizes + k] = False  # these reach into the next text
    return packed[keep[:len(packed)]], sizes


def _blocks(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    """Rows of a batch in small parts, turned into Python values only when they are needed."""
    block, size = [], 0
    for at in range(batch.num_rows):
        row, = batch.slice(at, 1).to_pylist()
        block.append(row)
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@tidy
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each gram in all texts and in trusted ones."""
    held: list[np.ndarray] = []

    def merged() -> np.ndarray:
        parts = np.concatenate(held)
        found, at = np.unique(parts[:, 0], return_inverse=True)
        return np.column_stack([found] + [np.bincount(at, parts[:, k], len(found)).astype(np.int64) for k in (1, 2)])

    for batch in batches:
        for block in _blocks(batch):
            codes, sizes = grams([r["text"] for r in block])
            trusted = np.repeat(np.array([r["trusted"] for r in block], bool), sizes)
            found, at, n = np.unique(codes, return_inverse=True, return_counts=True)
            held.append(np.column_stack([found, n, np.bincount(at[trusted], minlength=len(found))]))
            if len(held) == MERGED_BLOCKS:
                held = [merged()]
                if len(held[0]) >= COUNTED_GRAMS:
                    yield from _count_rows(held.pop())
    if held:
        yield from _count_rows(merged())


def _count_rows(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(table), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(table[start:start + 100_000, k]) for k in range(3)], schema=COUNTS_TYPE)


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing from the counts of small counts."""
    n = counts.agg(*[F.coalesce(F.sum((F.col("c") == k).cast("long")), F.lit(0)) for k in (1, 2, 3, 4)]).first()
    n = [max(1, x) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(k + 0.9, max(0.1, k + 1 - (k + 2) * y * n[k + 1] / n[k])) for k in range(3)]


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """Natural log probability of each gram's last byte: (gram, n, log_p) for (gram, n, trusted)."""
    seen = counts.where("trusted > 0").select(F.col("gram").alias("g"), F.col("trusted").alias("c"))
    orders = {ORDER: stage(seen, "counts")}
    for k in range(ORDER - 1, 0, -1):  # lower orders count different continuations to the left
        orders[k] = stage(orders[k + 1].groupBy(F.col("g").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("g"))
                          .agg(F.count("*").alias("c")), "counts")
    lower = counts.select(F.lit(0).cast("long").alias("q"), F.lit(1 / 256).alias("p")).limit(1)
    for k in range(1, ORDER + 1):
        one, two, more = _discounts(orders[k])
        cut = F.when(F.col("c") == 1, one).when(F.col("c") == 2, two).otherwise(more)
        contexts = orders[k].groupBy(F.shiftright("g", 8).alias("context")).agg(
            F.sum("c").alias("total"), F.sum(cut).alias("freed"))
        wanted = counts.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("w")).distinct()
        shorter = F.col("w").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1))
        joined = (wanted.join(orders[k], F.col("w") == F.col("g"), "left")
                  .join(contexts, F.shiftright("w", 8) == F.col("context"), "left")
                  .join(lower, shorter == F.col("q")))
        own = F.coalesce(F.greatest(F.col("c") - cut, F.lit(0.0)), F.lit(0.0))
        lower = stage(joined.select(F.col("w").alias("q"), F.when(
            F.col("total").isNull(), F.col("p")).otherwise((own + F.col("freed") * F.col("p")) / F.col("total")).alias("p")), "p")
    return counts.join(lower, F.col("gram") == F.col("q")).select("gram", "n", F.log("p").alias("log_p"))


def text_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every document by a model of the trusted ones.

    Reads ``doc_id``, ``lang`` and ``text``; ``trusted`` holds the ids of
    trusted documents.  Returns (doc_id, lang, perplexity, limit, accepted),
    one row per input row, with perplexities per byte.  Null and empty texts
    have no perplexity and are accepted, as is everything where no document
    is trusted.  Null is a language of its own; a language without trusted
    documents for its fence is held to that of all languages.  Where too few
    documents are trusted to leave any for a fence, the counted ones set it.
    """
    short_batches(documents)
    spark = documents.sparkSession
    ids = stage(trusted.where("doc_id is not null").select("doc_id").distinct(), "trusted").withColumn("trusted", F.lit(True))
    flagged = documents.select("doc_id", "lang", "text").join(if_small(ids), "doc_id", "left").select(
        "doc_id", "lang", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    sets_fence = F.col("trusted") & (F.pmod(F.xxhash64("doc_id"), F.lit(FENCE_SHARE)) == 0)
    counts = stage(flagged.select("text", (F.col("trusted") & ~sets_fence).alias("trusted")).mapInArrow(_count, "gram long, n long, trusted long")
                   .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")), "grams")
    table = stage(gram_probabilities(counts), "probabilities")

    top = table.orderBy(F.desc("n"), "gram").limit(HELD_GRAMS).select("gram", "log_p").toArrow().sort_by("gram")
    held = spark.sparkContext.broadcast((top["gram"].to_numpy(), top["log_p"].to_numpy()))

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                yield _scored(block, *held.value)

    scores = stage(flagged.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(score, SCORES), "scores")
    rest = (scores.select("row", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
            .join(table, F.col("g.grams") == table["gram"]).groupBy("row").agg(F.sum(F.col("g.counts") * F.col("log_p")).alias("more")))
    loss = -(F.col("log_p") + F.coalesce("more", F.lit(0.0))) / F.col("n_bytes")
    losses = scores.join(rest, "row", "left").select(
        "doc_id", "lang", "trusted", "n_bytes", F.when(F.col("n_bytes") > 0, loss).alias("loss"))

    def quantile(share: float, value: Column, where: Column = sets_fence) -> Column:
        return F.percentile_approx(F.when(where, value), share, 10_000)

    middle = losses.groupBy("lang").agg(quantile(0.5, F.col("loss")).alias("middle"))
    overall = F.broadcast(losses.agg(F.coalesce(  # one row
        quantile(0.5, F.col("loss")), quantile(0.5, F.col("loss"), F.col("trusted"))).alias("all_middle")))
    leaning = (losses.alias("l").join(middle.alias("m"), F.expr("l.lang <=> m.lang")).crossJoin(overall)
               .select("l.*", F.coalesce("middle", "all_middle").alias("middle"))
               .withColumn("leaning", (F.col("loss") * F.col("n_bytes") + PRIOR_BYTES * F.col("middle"))
                           / (F.col("n_bytes") + PRIOR_BYTES)))
    leaning = stage(leaning, "losses")
    above = F.col("leaning") - F.col("middle")
    fences = leaning.groupBy("lang").agg(quantile(UPPER, above).alias("upper"))
    all_fence = F.broadcast(leaning.agg(F.coalesce(  # one row
        quantile(UPPER, above), quantile(UPPER, above, F.col("trusted"))).alias("all_upper")))
    limit = F.col("middle") + REACH * F.greatest(F.coalesce("upper", "all_upper"), F.col("all_upper"))
    return (leaning.alias("l").join(fences.alias("f"), F.expr("l.lang <=> f.lang")).crossJoin(all_fence)
            .select("doc_id", "l.lang", F.exp("loss").alias("perplexity"), F.exp(limit).alias("limit"),
                    F.coalesce(F.col("leaning") <= limit, F.lit(True)).alias("accepted")))


def _scored(block: list[dict], known: np.ndarray, log_p: np.ndarray) -> pa.RecordBatch:
    """Sum up the log probabilities of each text's grams and list the grams that are not held."""
    codes, sizes = grams([r["text"] for r in block])
    owner = np.repeat(np.arange(len(block)), sizes)
    value, absent = np.zeros(len(codes)), np.ones(len(codes), bool)
    if len(known):
        place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        absent = known[place] != codes
        value = np.where(absent, 0.0, log_p[place])
    total = np.bincount(owner, value, len(block))
    pairs, n = np.unique(owner[absent] << 8 * ORDER | codes[absent], return_counts=True)  # a block has at most BATCH_ROWS rows
    ends = np.searchsorted(pairs, np.arange(len(block) + 1) << 8 * ORDER)
    missing = pairs & (1 << 8 * ORDER) - 1
    rows = [{**{k: r[k] for k in ("row", "doc_id", "lang", "trusted")}, "n_bytes": int(sizes[i]), "log_p": float(total[i]),
             "grams": missing[ends[i]:ends[i + 1]], "counts": n[ends[i]:ends[i + 1]]} for i, r in enumerate(block)]
    return pa.RecordBatch.from_pylist(rows, SCORES_TYPE)
