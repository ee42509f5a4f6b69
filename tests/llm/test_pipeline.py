"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_take_effect_in_order(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    docs, labels = [], []
    for i in range(240):
        text = rng.choices(words, k=rng.choice([30, 90]))
        toxic = i % 6 == 0
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zorgface", "blunkhead"]))
        docs.append((i, " ".join(text), "en", f"s{i % 3}", None))
        labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, docs[i][1], "en", "s1", 7) for i in (1, 2, 3)]  # copies
    docs += [(2000 + i, "@#$% " * 60 + str(i), "en", "s2", 7) for i in range(3)]  # junk
    docs += [(3000, None, None, None, None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    table = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = table.columns, []
    for name, step in corpus_pipeline.STAGES:
        table = corpus_pipeline.stage(step(spark, table, folder), "test-stage")
        kept.append({r.doc_id for r in table.select("doc_id").collect()})
        assert table.columns[:5] == columns
    toxicity, quality, distinct, mixed, encoded = kept
    assert len({i for i in range(0, 240, 6)} & toxicity) <= 2 and len(toxicity) >= 200
    assert toxicity - quality >= {2000, 2001, 2002} and len(toxicity - quality) <= 6
    assert quality - distinct == {1001, 1002, 1003}
    assert mixed <= distinct and mixed == encoded
    assert table.columns == columns + ["piece_ids"]
