from __future__ import annotations

import functools
import math
import random
from collections import Counter

import pytest

from shoplens.llm import ngram_quality as Q

DOCS = "doc_id long, text string, lang string, trusted string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "small", "river", "runs", "under", "old", "bridges", "and", "sings"]) for _ in range(n))


def test_rejects_junk_and_keeps_prose(rows):
    good = [(i, prose(i, 5 + i), "en", "x") for i in range(120)]
    junk = [(500 + i, prose(i, 40).upper().replace(" ", "$$ "), "en", "x") for i in range(5)]
    odd = [(600, None, None, None), (601, "", "en", None), (602, prose(7, 30), None, None), (603, prose(8, 9), "fr", None)]
    got = {r.doc_id: r for r in Q.text_quality(rows(good + junk + odd, DOCS), rows([(i,) for i in range(80)], "doc_id long")).collect()}
    assert len(got) == 129
    assert {i for i, r in got.items() if not r.accepted} == {500, 501, 502, 503, 504}
    assert got[600].perplexity is None and got[601].perplexity is None


def test_probabilities_sum_to_one_and_grams_beyond_the_held_ones_count(rows, monkeypatch):
    texts = [prose(i, 30) for i in range(20)]
    counts = Counter()
    for t in texts:
        counts.update(Q.grams([t])[0].tolist())
    context = int.from_bytes(b"r the", "big") << 8
    every = {context + b: 0 for b in range(256)} | dict(counts)
    table = Q.gram_probabilities(rows([(g, 1, n) for g, n in every.items()], "gram long, n long, trusted long"))
    p = {r.gram: math.exp(r.log_p) for r in table.collect()}
    assert sum(p[context + b] for b in range(256)) == pytest.approx(1)

    docs, ids = rows([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS), rows([(i,) for i in range(10)], "doc_id long")
    whole = {r.doc_id: r.perplexity for r in Q.text_quality(docs, ids).collect()}
    monkeypatch.setattr(Q, "HELD_GRAMS", 5)
    assert {r.doc_id: r.perplexity for r in Q.text_quality(docs, ids).collect()} == pytest.approx(whole)


def plain_kneser_ney(texts: list[str], n: int):
    """Natural log probability of a text by the textbook's recursion, on counters of tuples."""
    padded = [(10,) * (n - 1) + tuple(t.encode()) for t in texts]
    counts = {n: Counter(p[i:i + n] for p in padded for i in range(len(p) - n + 1))}
    for k in range(n - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cuts = {}
    for k, table in counts.items():
        m = [max(1, sum(c == j for c in table.values())) for j in (1, 2, 3, 4)]
        y = m[0] / (m[0] + 2 * m[1])
        cuts[k] = [min(j + 0.9, max(0.1, j + 1 - (j + 2) * y * m[j + 1] / m[j])) for j in range(3)]

    @functools.cache
    def p(gram: tuple) -> float:
        if not gram:
            return 1 / 256
        k, cut = len(gram), cuts[len(gram)]
        same = [c for g, c in counts[k].items() if g[:-1] == gram[:-1]]
        if not same:
            return p(gram[1:])
        c = counts[k][gram]
        own = c - cut[min(c, 3) - 1] if c else 0
        return (own + sum(cut[min(c, 3) - 1] for c in same) * p(gram[1:])) / sum(same)

    def log_p(text: str) -> float:
        b = (10,) * (n - 1) + tuple(text.encode())
        return sum(math.log(p(b[i:i + n])) for i in range(len(b) - n + 1))

    return log_p


def test_perplexity_equals_a_plain_model(rows, monkeypatch):
    monkeypatch.setattr(Q, "FENCE_SHARE", 10 ** 9)  # every trusted text is counted
    monkeypatch.setattr(Q, "BLOCK_CHARS", 100)  # many blocks, and counts handed on in parts
    monkeypatch.setattr(Q, "COUNTED_GRAMS", 50)
    texts = [prose(i, 12) for i in range(12)] + ["\u00e9t\u00e9 \U0001f600 river", "\n\n", "x", prose(3, 12), prose(5, 4000)]
    model = plain_kneser_ney(texts[:8], Q.ORDER)
    docs, ids = rows([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS), rows([(i,) for i in range(8)], "doc_id long")
    got = {r.doc_id: r.perplexity for r in Q.text_quality(docs, ids).collect()}
    assert got == pytest.approx({i: math.exp(-model(t) / len(t.encode())) for i, t in enumerate(texts)})


def test_one_trusted_text_is_enough(rows):
    docs = rows([(1, prose(1, 400), "en", "x"), (2, prose(2, 400), "en", "x"), (3, "#@!" * 500, "en", "x")], DOCS)
    for only in (1, 2):  # whichever of them would set the fence, if there were more
        got = {r.doc_id: r.accepted for r in Q.text_quality(docs, rows([(only,)], "doc_id long")).collect()}
        assert got[only] and not got[3]


def test_empty_tables_and_no_trusted_text(rows):
    none = rows([], "doc_id long")
    assert Q.text_quality(rows([], DOCS), none).collect() == []
    assert [r.accepted for r in Q.text_quality(rows([(1, "text", "en", "x")], DOCS), none).collect()] == [True]
