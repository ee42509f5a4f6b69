from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, word string, n long, id string"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    cased = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts: Counter = Counter()
    for word, n in cased.items():
        counts["".join(c.lower() if "A" <= c <= "Z" else c for c in word)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in beside.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= 5 * counts[word]:
                form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(beside[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(rows):
    rng = random.Random(11)
    words: list[str] = []
    for base in ("letter", "butter", "aabbaa", "garçons", "Éclair", "mississippi", "aaaaaa"):
        family, n = [base], 4000
        for _ in range(5):  # each generation is rarer, which makes chains of forms
            words += [w for w in family for _ in range(n // len(family))]
            n //= 6
            family = [w[:i] + rng.choice(["", "a", "é", "ss", w[i], w[i] * 2]) + w[i + 1:]
                      for w in rng.choices(family, k=6) for i in [rng.randrange(len(w))]]
    words += ["Letter", "ÉCLAIR", "short", "x÷yzabc"] * 7 + ["b" * 3000] * 5 + ["b" * 3001] * 30
    rng.shuffle(words)
    texts = [None, "", "12 34", *(rng.choice([" ", "-", "9"]).join(words[i:i + 500]) for i in range(0, len(words), 500))]
    got = spelling_variants(rows([(i, t, "x", 1, None) for i, t in enumerate(texts)], DOCS)).collect()
    want = brute_force(texts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.form and r.root != r.form for r in got)


def test_no_words(rows):
    assert spelling_variants(rows([], DOCS)).collect() == []
    assert spelling_variants(rows([(1, None, None, None, None), (2, "a b c", None, None, None)], DOCS)).collect() == []
