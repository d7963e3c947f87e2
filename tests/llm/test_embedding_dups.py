import numpy as np
import pytest

from ledgerline.llm import embedding_dups
from ledgerline.llm.embedding_dups import link_near_vectors


def brute(rows, cosine):
    ok = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = np.zeros((len(rows), len(rows)), bool)
    for i in ok:
        for j in ok:
            if i != j and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.float32(rows[i][1]).astype(float), np.float32(rows[j][1]).astype(float)
                near[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine
    root = np.arange(len(rows))
    for i, j in np.argwhere(near):
        root[root == root[i]] = root[j]
    least = lambda i: min(rows[j][0] for j in np.flatnonzero(root == root[i]))
    return [(r[0], int(near[i].sum()), least(i), r[0] == least(i)) for i, r in enumerate(rows)]


@pytest.mark.parametrize("block", [512, 6])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dups, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [1.0, None] * 8), (1004, [float("nan")] * 16),
            (1005, [float("inf")] + [1.0] * 15), (1006, [1.0, 2.0]), (1007, [2.0, 4.0])]
    for k in range(30):
        base = rng.standard_normal(16)
        for j in range(rng.integers(1, 14)):
            rows.append((len(rows), (base + 0.05 * rng.standard_normal(16)).tolist()))
    rows += [(2000, rows[20][1]), (2001, rows[20][1]), (2001, rows[20][1]), (2002, [3 * x for x in rows[20][1]])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, node int")
    assert sorted(map(tuple, link_near_vectors(table).collect())) == sorted(brute(rows, 0.9))


def test_recall_at_the_threshold(spark):
    """Pairs only just near enough are found nine times in ten at least, and no farther pair is linked."""
    rng = np.random.default_rng(9)
    x, y = rng.standard_normal((2, 600, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near, far = 0.901 * x + np.sqrt(1 - 0.901**2) * y, 0.899 * x - np.sqrt(1 - 0.899**2) * y
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, near, far[:300]]))]
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sum(r.component_id == r.vec_id - 600 for r in got if 600 <= r.vec_id < 1200) >= 540
    assert all(r.n_links == 0 for r in got if r.vec_id >= 1200)
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
