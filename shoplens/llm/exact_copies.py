"""Exact copies of documents, found by looking at more of a text only where less leaves a doubt.

Documents are grouped by length, then by a hash of their beginning, then by a
hash of the whole text.  A document that is alone in its group is settled, and
only the others go on to the next, dearer comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import SMALL_ROWS, join_groups, stage

#: Characters of a text that the second comparison looks at.
BEGINNING = 200


def one_space(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_copies(documents: DataFrame) -> DataFrame:
    """Say for every document which of its exact copies stays.

    Texts are equal when they are so after :func:`one_space`.  Takes
    ``doc_id``, ``text`` and any other columns; returns these but the text, one
    row per input row, and keep_id (the ``doc_id`` of the row that stays),
    group_size and kept.  The smallest id stays, a null one only without
    others; of rows that repeat id and text one stays.  Null, empty and blank
    texts are texts like any other.  Columns of the input that are named like
    a result are replaced.
    """
    rest = [c for c in documents.columns if c not in ("text", "keep_id", "group_size", "kept")]
    outline = (F.length("whole").alias("n"), F.xxhash64(F.substring("whole", 1, BEGINNING)).alias("start"))
    texts = documents.select(F.struct(*rest).alias("row"), one_space("text").alias("whole"))

    seen = stage(texts.select(*outline), "outlines")
    lengths = seen.groupBy("n").agg(F.count("*").alias("size")).where("size > 1")
    lengths = stage(lengths, "lengths")
    doubtful = join_groups(seen, lengths, "n", "size").groupBy("n", "start").agg(F.count("*").alias("size")).where("size > 1")
    doubtful = stage(doubtful.select("n", "start", F.lit(True).alias("doubtful")), "beginnings")

    outlined = texts.select("row", "whole", *outline)
    if doubtful.count() <= SMALL_ROWS:
        judged = outlined.join(F.broadcast(doubtful), ["n", "start"], "left").select(
            "row", F.when(F.col("doubtful"), text_hash(F.col("whole"))).alias("digest"))
    else:  # hashing every text costs less than sending the doubtful ones to their groups
        judged = outlined.select("row", text_hash(F.col("whole")).alias("digest"))
    judged = stage(judged.withColumn("place", F.monotonically_increasing_id()), "digests")

    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("place"))
    copies = judged.where("digest is not null")
    groups = stage(copies.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "groups")
    alone = judged.where("digest is null").select(
        "row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.union(join_groups(copies, groups, "digest", "group_size").select(
        "row.*", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("first.place")).alias("kept")))
