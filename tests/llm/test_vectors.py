"""Vector links against a comparison of all pairs."""

import numpy as np

from shoplens.llm import vectors
from tests.test_graph import union_find


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    clique = rng.normal(size=16) + rng.normal(size=(120, 16)) * 0.08
    pairs = base[:40] + rng.normal(size=(40, 16)) * 0.2
    x = np.concatenate([base, clique, pairs, base[:5], base[:5] * 2]).astype(np.float32)
    label = np.arange(len(x)) % 2
    label[300:420] = 0
    label[420:460], label[460:465], label[465:] = label[:40], label[:5], label[:5]
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, x[0].tolist(), None), (1003, [float("nan")] * 16, 0),
           (1004, [None] * 16, 0), (1005, [], 0), (1006, [float("inf")] + [0.0] * 15, 0), (1007, x[0].tolist()[:8], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, node int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    parts = union_find(np.argwhere(linked).tolist())
    expected = {i: (int(linked[i].sum()), parts.get(i, i)) for i in range(len(x))} | {r[0]: (0, r[0]) for r in odd}
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == expected
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_lone_pairs_beside_a_large_group(spark, monkeypatch):
    """Small blocks stand for a large table: most pairs are missed in the first round."""
    monkeypatch.setattr(vectors, "BLOCK", 12)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(4000, 24))
    hot = rng.normal(size=24) + rng.normal(size=(200, 24)) * 0.05
    x = np.concatenate([base, base[:400] + rng.normal(size=(400, 24)) * 0.2, hot]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "one label") for i, v in enumerate(x)],
                                  "vec_id long, embedding array<float>, label string")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    true = [i for i in range(400) if unit[i] @ unit[4000 + i] >= 0.93]
    got = {r.vec_id: r.component_id for r in vectors.near_vectors(table).collect()}
    assert len(true) > 300
    assert np.mean([got[4000 + i] == i for i in true]) >= 0.99
    assert len({got[i] for i in range(4400, 4600)}) == 1
