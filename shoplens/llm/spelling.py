"""Spelling variants among the words of a corpus, by a dictionary of trie-node pairs.

Each word is a path in a trie of beginnings and, read from its end, in a trie
of endings.  Leaving out one letter gives the pair of the node before it and
the node after it.  Words with a common pair differ in that letter only, and a
word whose two nodes meet without a gap lacks it.  So one grouping of integer
pairs finds every neighbour, and no group holds more words than there are
letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import numbered, stage

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Trie nodes are numbered by their parent's number and their letter, modulo a prime, so that
#: tasks agree without a common table.  With 127 bits, two nodes of a billion words share a
#: number once in 10^18 corpora.
PRIME, FACTOR = 2**127 - 1, 0x5DEECE66D1CE4E5B9BF58476D1CE4E5
PAIR_ROWS = 100_000
PAIRS = pa.schema([("before", pa.binary()), ("after", pa.binary()), ("id", pa.int64()), ("gap", pa.int32())])
#: What a pair of nodes has between it: nothing, or a letter, which may repeat the one before it.
NO_GAP, LETTER, REPEATED = 0, 1, 2


def trie_path(letters: str) -> list[bytes]:
    """Number of the trie node after each letter, the root first."""
    node, path = 1, [(1).to_bytes(16)]
    for letter in letters:
        node = (node * FACTOR + ord(letter)) % PRIME
        path.append(node.to_bytes(16))
    return path


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs of every word with and without a gap of one letter."""
    held: tuple[list, list, list, list] = ([], [], [], [])

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(held, PAIRS.types)], schema=PAIRS)
        for column in held:
            column.clear()
        return batch

    for batch in batches:
        for number, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()):
            before, after = trie_path(word), trie_path(word[::-1])[::-1]
            for at in range(len(word) + 1):
                gaps = [NO_GAP]
                if at < len(word):
                    gaps.append(REPEATED if at and word[at] == word[at - 1] else LETTER)
                for gap in gaps:
                    for column, value in zip(held, (before[at], after[at + (gap > 0)], number, gap)):
                        column.append(value)
                if len(held[0]) >= PAIR_ROWS:
                    yield flush()
    if held[0]:
        yield flush()


def count_words(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of all texts with their number of occurrences: (word, n).

    Words are runs of Latin letters, with A-Z lower-cased.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    cased = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (cased.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def near_words(words: DataFrame) -> DataFrame:
    """Neighbours of numbered words: (id, n_near, nearest), nearest being the smallest number among them.

    Two words are near when one inserted, deleted or replaced letter makes
    them equal.
    """
    pairs = words.select("id", "word").mapInArrow(_pairs, "before binary, after binary, id long, gap int")
    # A letter can be left out of a run of equal ones in one way only, so that a shorter word is met once.
    groups = pairs.groupBy("before", "after").agg(
        F.max(F.when(F.col("gap") == NO_GAP, F.col("id"))).alias("short"),
        F.sort_array(F.collect_list(F.when(F.col("gap") == LETTER, F.col("id")))).alias("longer"),
        F.sort_array(F.collect_list(F.when(F.col("gap") != NO_GAP, F.col("id")))).alias("gapped"),
    ).where((F.size("gapped") > 1) | (F.col("short").isNotNull() & (F.size("longer") > 0)))

    def found(number: Column, n: Column, nearest: Column) -> Column:
        return F.struct(number.alias("id"), n.cast("long").alias("n"), nearest.alias("nearest"))

    gapped = F.col("gapped")
    replaced = F.when(F.size(gapped) > 1, F.transform(gapped, lambda x: found(
        x, F.size(gapped) - 1, F.when(x == gapped[0], gapped[1]).otherwise(gapped[0])))).otherwise(F.array())
    longer, short = F.col("longer"), F.col("short")
    inserted = F.when(short.isNotNull() & (F.size(longer) > 0), F.concat(
        F.array(found(short, F.size(longer), longer[0])),
        F.transform(longer, lambda x: found(x, F.lit(1), short)))).otherwise(F.array())
    return (groups.select(F.explode(F.concat(replaced, inserted)).alias("f"))
            .groupBy("f.id").agg(F.sum("f.n").alias("n_near"), F.min("f.nearest").alias("nearest")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (id, form) to the last: (id, root).  Each round doubles the steps taken."""
    paths = stage(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        onward = paths.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = stage(paths.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "roots")
        paths = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return paths


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group rare spellings under the common word that they differ from by one letter.

    Reads ``text``.  Returns one row per word (see :func:`count_words`): word,
    form, root, n, n_near, form_n.  The form is the most frequent near word
    (of equally frequent ones the first in code-point order), if it occurs at
    least ``ratio`` times as often; else null.  The root is where following
    forms ends, the word itself if it has none.  Null and empty texts have no
    words, and without words the result is empty.
    """
    counted = stage(count_words(documents, least_letters, least_count), "words")
    # The smaller a word's number, the more frequent it is.
    words = numbered(counted.withColumn("rarity", -F.col("n")), ["rarity", "word"], "id", "numbered-words")
    near = stage(near_words(words), "near-words")
    target = words.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = stage(words.select("id", "word", "n").join(near, "id", "left").join(target, "nearest", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("nearest", "form", "form_n")]), "forms")
    roots = _roots(judged.where("nearest is not null").select("id", F.col("nearest").alias("form")))
    named = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return judged.join(named.select("id", "root_word"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
