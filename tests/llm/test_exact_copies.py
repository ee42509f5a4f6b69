from __future__ import annotations

import random
import re

import shoplens.llm.exact_copies as E

DOCS = "doc_id long, text string, n long, start string, digest string, keep_id string"


def brute_force(data: list[tuple]) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept) of every row, by comparing whole texts."""
    groups: dict[str, list] = {}
    for row in data:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", row[1] or ""), []).append(row[0])
    out = []
    for ids in groups.values():
        ids.sort(key=lambda i: (i is None, i or 0))
        out += [(i, ids[0], len(ids), k == 0) for k, i in enumerate(ids)]
    return sorted(out, key=str)


def outcome(df) -> list[tuple]:
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=str)


def data() -> list[tuple]:
    rng = random.Random(3)
    same_start = "x" * E.BEGINNING
    texts = [None, "", " ", "\t\n", "a b", "a  b", " a b", "a b", "A b", same_start + "1", same_start + "2", same_start + "1",
             "é" * 300_000, "é" * 300_000, "é" * 299_999 + "e"]
    texts += [f"{rng.randrange(40)} and\n\n{rng.randrange(2)}" for _ in range(300)]
    rows = [(i, t, 1, "s", None, "mine") for i, t in enumerate(texts)]
    return rows + [(None, "a b", 1, "s", None, "mine"), (None, "only here", 1, "s", None, "mine"), (4, "a b", 1, "s", None, "mine")]


def test_copies_equal_brute_force(rows):
    got = E.exact_copies(rows(data(), DOCS))
    assert got.columns == ["doc_id", "n", "start", "digest", "keep_id", "group_size", "kept"]
    assert outcome(got) == brute_force(data())


def test_many_groups_give_the_same_result(rows, monkeypatch):
    monkeypatch.setattr(E, "SMALL_ROWS", 0)
    monkeypatch.setattr("shoplens.llm.staging.SMALL_ROWS", 0)
    assert outcome(E.exact_copies(rows(data(), DOCS))) == brute_force(data())


def test_empty_table(rows):
    assert E.exact_copies(rows([], DOCS)).collect() == []
