from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm.manifest import checked_copy, path_digest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, path string, root int, i int, key string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of a tree of eight children a node, and the siblings on each leaf's way up."""
    beside: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, leaves in enumerate(under):
            run = at // 8 * 8
            for i in leaves:
                beside[i] += nodes[run:at] + nodes[at + 1:run + 8]
        nodes = [h(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
        under = [sum(under[at:at + 8], []) for at in range(0, len(under), 8)]
    return nodes[0], beside


def brute_force(data: list[tuple]) -> Counter:
    """(doc_id, leaf, subroot, root, hash of the siblings) of every row."""
    groups: dict[str | None, list[tuple]] = {}
    for row in data:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[g])]) for g in names]
    root, above = tree([t[0] for t in trees])
    return Counter((r[3], r[2], top, root, h(*beside[i], *above[at]))
                   for at, (g, (top, beside)) in enumerate(zip(names, trees)) for i, r in enumerate(sorted(groups[g])))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "é": 9, "": 1, None: 65, "z": 513},
                                   {f"l{i}": 2 for i in range(70)}])
def test_manifest_equals_brute_force(rows, sizes):
    data, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            data.append((number * 37 % 5001, None if number % 5 == 0 else "s", lang, number, f"Text {number} é" if number % 7 else None,
                         "own", 1, 1, "k"))
    data.append((None, None, "en", None, None, None, None, None, None))
    data.append(data[0])
    checked = checked_copy(rows(data, DOCS), {"text": F.lower("text")})
    got = checked.select("doc_id", "leaf", "subroot", "root", path_digest("path"), "folded_root", "verified").collect()
    assert Counter(tuple(r[:5]) for r in got) == brute_force(data)
    texts = {r[0]: r[4] for r in data}
    assert all(r.verified == (texts[r.doc_id] is None) == (r.folded_root == r.root) for r in got)


def test_long_text_and_empty_table(rows):
    long = (1, "s", "en", 5, "word " * 400_000, None, None, None, None)
    got = checked_copy(rows([long], DOCS), {}).collect()
    assert [(r.leaf, r.root, r.path, r.verified) for r in got] == [(leaf(long), leaf(long), [], True)]
    assert checked_copy(rows([], DOCS), {}).collect() == []
