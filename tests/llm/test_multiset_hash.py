from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.llm.multiset_hash import as_text, combine, fingerprints, likeness

DOCS = "doc_id long, text string, fingerprint string"


def test_order_does_not_matter_and_paragraphs_add_up(rows):
    data = [(1, "one two three\nfour five\nsix", "x"), (2, "six\none two three\nfour five", "x"), (3, "one two three\nsix", "x"),
            (4, "four five", "x"), (5, "one two three\nfour five\nsix\nsix", "x"), (6, None, None), (7, "", None), (7, "", None)]
    prints = fingerprints(rows(data, DOCS), ["doc_id"])
    text = {r.doc_id: r.t for r in prints.select("doc_id", as_text(F.col("fingerprint")).alias("t")).collect()}
    assert prints.count() == 8
    assert text[1] == text[2] != text[5] and text[6] == text[7]
    pairs = prints.where("doc_id in (3, 1)").select(F.col("doc_id").alias("a"), F.col("fingerprint").alias("f"))
    other = prints.where("doc_id = 4").select(F.col("fingerprint").alias("g"))
    got = {r.a: (r.plus, r.minus) for r in pairs.join(other).select(
        "a", as_text(combine(F.col("f"), F.col("g"))).alias("plus"), as_text(combine(F.col("f"), F.col("g"), -1)).alias("minus")).collect()}
    assert got[3][0] == text[1] and got[1][1] == text[3]
    assert fingerprints(rows([], DOCS), ["doc_id"]).collect() == []


def test_likeness_follows_common_passages(rows):
    words = [f"w{i}" for i in range(4000)]
    data = [(0, " ".join(words[:1000]), "x"), (1, " ".join(words[:500] + words[2000:2500]), "x"), (2, " ".join(words[3000:]), "x")]
    prints = fingerprints(rows(data, DOCS), ["doc_id"])
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("f"))
    near = {r.doc_id: r.near for r in prints.join(first).select("doc_id", likeness(F.col("f"), F.col("fingerprint")).alias("near")).collect()}
    assert near[0] == 1 and 0.2 < near[1] < 0.8 and near[2] < 0.4
