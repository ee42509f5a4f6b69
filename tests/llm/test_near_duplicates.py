from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm.components import connected_components, union_find
from shoplens.llm.near_duplicates import WordHashes, near_duplicates, shingle_set, signature

DOCS = "doc_id long, text string, lang string, component_id string"


def brute_force(texts: dict[int, str | None], k: int, percent: int) -> dict[int, int]:
    """Smallest reachable id of every document, by comparing all pairs of shingle sets."""
    sets = {}
    for i, t in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = union_find(links)
    return {i: found.get(i, i) for i in texts}


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(rows, k, percent):
    rng = random.Random(k)
    words = [f"w{i}" for i in range(300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "one two", 6: "two one"}
    for family in range(6):
        base = rng.choices(words, k=rng.choice([8, 60, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    texts[len(texts)] = " ".join(rng.choices(words, k=30_000))
    got = near_duplicates(rows([(i, t, "en", "x") for i, t in texts.items()], DOCS), k, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(texts, k, percent)


def test_null_ids_repeated_rows_and_empty_tables(rows):
    text = "a b c d e f g h"
    got = near_duplicates(rows([(None, text, None, None), (4, text, None, None), (4, text, None, None), (2, text, None, None)], DOCS)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (2, 2), (4, 2), (4, 2)]
    assert near_duplicates(rows([], DOCS)).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(60):
        x = rng.integers(0, 2**63, 300, dtype=np.uint64)
        agree.append(np.mean(signature(x[:225]) == signature(x[75:])))  # 150 of 300 are shared
    assert abs(np.mean(agree) - 0.5) < 0.03


def test_signature_covers_every_position_of_a_tiny_set():
    found = signature(shingle_set("word", 3, WordHashes()))
    assert np.isfinite(found).all() and sorted(found.astype(int)) == list(range(len(found)))


def test_components_of_a_long_chain_and_a_star(rows):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(i, 7) for i in range(400, 600)]
    got = connected_components(rows(chain + star + [(5, 5), (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component_id for r in got} == {
        **{i: 100 for i in range(100, 301)}, **{i: 7 for i in range(400, 600)}, 7: 7}
    assert len(got) == 201 + 201
