from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm.components import union_find
from shoplens.llm.vector_links import learn, similar_vectors

VECTORS = "vec_id long, embedding array<float>, label int, component_id string"


def test_links_equal_brute_force(rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    x = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 32)) * rng.choice([0.05, 0.25, 0.6], (3000, 1))).astype("float32")
    x[100:130] = x[99]
    labels = rng.integers(0, 2, 3000)
    got = {r.vec_id: r for r in similar_vectors(rows([(i, x[i].tolist(), int(labels[i]), "x") for i in range(3000)], VECTORS)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(3000)])
    assert found.sum() >= 0.995 * near.sum() and (found <= near.sum(1)).all()
    groups = union_find(zip(*(a.tolist() for a in np.nonzero(near))))
    assert np.mean([got[i].component_id == groups.get(i, i) for i in range(3000)]) > 0.99


def test_odd_rows(rows):
    nan = float("nan")
    data = [(1, [1.0, 0.0], 1, None), (2, [2.0, 0.0], 1, None), (3, [1.0, 0.0], None, None), (4, None, 1, None), (5, [], 1, None),
            (6, [0.0, 0.0], 1, None), (7, [nan, 1.0], 1, None), (8, [1.0, None], 1, None), (9, [1.0, 0.0, 0.0], 1, None),
            (2, [2.0, 0.0], 1, None), (10, [1.0, 0.0], 2, None), (None, [1.0, 0.0], 1, None), (11, [1.0, 0.0], 1, None)]
    got = similar_vectors(rows(data, VECTORS)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [
        (0, 0, 0), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8),
        (9, 0, 9), (10, 0, 10), (11, 2, 1)]
    assert similar_vectors(rows([], VECTORS)).collect() == []


@pytest.mark.parametrize("inner", [6, 8, 12, 64])
def test_lists_to_look_in_hold_every_similar_vector(inner):
    rng = np.random.default_rng(inner)
    x = rng.normal(size=(1500, inner))
    x = np.vstack([x, x + rng.normal(size=x.shape) * 0.38 * np.linalg.norm(x, axis=1, keepdims=True) / np.sqrt(inner)])
    x = x @ np.linalg.qr(rng.normal(size=(64, inner)))[0].T  # few of 64 dimensions are used
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    own, probed = learn(x, 16, 0.93).lists(x)
    a, b = np.nonzero(np.triu(x @ x.T >= 0.93, 1))
    assert len(a) > 500 and len(set(own)) == 16
    assert probed[a, own[b]].all() and probed[b, own[a]].all()
