"""Toxicity scores; all texts and insults here are made up for the tests."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.toxicity import fit_token_model, score_toxicity, segments

DOCS = "doc_id long, text string, toxicity string"
LABELS = "doc_id long, toxic int"


def maximal_segments(scores: list[int]) -> list[tuple[int, int, int]]:
    """By definition: take the best segment, then search left and right of it."""
    best = None
    for a in range(len(scores)):
        for b, total in enumerate(accumulate(scores[a:]), a):
            if total > 0 and (best is None or (total, a - b) > best[0]):
                best = ((total, a - b), a, b)
    if best is None:
        return []
    (total, _), a, b = best
    right = [(x + b + 1, y + b + 1, t) for x, y, t in maximal_segments(scores[b + 1:])]
    return maximal_segments(scores[:a]) + [(a, b, total)] + right


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(max_examples=300, deadline=None)
def test_segments_equal_the_definition(scores):
    got = segments(np.array(scores, float))
    assert sorted(t for _, _, t in got) == sorted(t for _, _, t in maximal_segments(scores))


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.choice([20, 100, 400])), int(i % 4 == 0)
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zorgface", "blunkhead", "grubling"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy(rows):
    train, held = made_up(400, 1), made_up(200, 2)
    model = fit_token_model(rows([(i, t, "x") for i, t, _ in train], DOCS), rows([(i, y) for i, _, y in train], LABELS))
    got = {r.doc_id: r.toxicity.score for r in score_toxicity(rows([(i, t, "x") for i, t, _ in held], DOCS), model).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in held]) > 0.97


def test_odd_rows(rows):
    docs = rows([(1, None, None), (2, "", None), (None, "words", None), (1, "a " * 100_000, None)], DOCS)
    model = fit_token_model(docs, rows([(1, 0), (1, None), (None, 1)], LABELS))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 4 and all(0 <= r.toxicity.score < 0.5 for r in scored)
    assert score_toxicity(docs.limit(0), fit_token_model(docs.limit(0), rows([], LABELS))).collect() == []
