from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.mixing import fit_budget, mix, source_targets

DOCS = "doc_id long, text string, source string, size string"


def test_targets_share_what_full_sources_leave():
    got = source_targets({"b": 100, "a": 1000, None: 50}, (3, 1, 2), 1.5, 2)
    assert got[None] == 100.0
    assert abs(sum(got.values()) - 1725) < 1e-6
    assert all(got[s] <= 2 * n + 1e-9 for s, n in {"b": 100, "a": 1000, None: 50}.items())


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=12), st.floats(0, 1))
@settings(max_examples=300, deadline=None)
def test_budget_fit(counts, part):
    lengths, n = np.array(list(counts)), np.array(list(counts.values()))
    budget = int(part * (lengths @ n))
    taken = fit_budget(lengths, n, budget)
    assert (0 <= taken).all() and (taken <= n).all()
    assert 0 <= budget - lengths @ taken <= lengths.max()


def test_mix_meets_budgets_and_reruns_agree(rows):
    data = [(i, "w " * (1 + i * 7 % 40), f"s{i % 3}", "x") for i in range(600)]
    data += [(900, None, "s0", None), (901, "", None, None), (902, "one two", None, None), (902, "one two", None, None)]
    got = mix(rows(data, DOCS), weights=(3, 1, 2), share=1.5).collect()
    assert len(got) == len(data) and got[0].asDict().keys() == {"doc_id", "text", "source", "size", "mix"}
    for source in ("s0", "s1", "s2"):
        own = [r.mix for r in got if r.source == source]
        assert abs(sum(m.size * m.copies for m in own) - own[0].target) <= 1
    assert max(r.mix.copies for r in got) <= 2
    again = mix(rows(data, DOCS).repartition(7), weights=(3, 1, 2), share=1.5).collect()
    assert {(r.doc_id, r.mix.copies) for r in got} == {(r.doc_id, r.mix.copies) for r in again}


def test_empty_table(rows):
    assert mix(rows([], DOCS)).collect() == []
