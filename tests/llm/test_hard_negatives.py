"""Hard negatives against a search of all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from venuelens.llm import hard_negatives

KIND = "vec_id long, embedding array<float>, label int, score string"


def brute_force(given, positives=5, negatives=3):
    known = {}
    for i, v, label, _ in given:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            known[i] = label, np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(np.int64)
    out = set()
    for a, (label, vector) in known.items():
        if a % 50:
            continue
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in known.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if known[i][0] == label][:positives]:
            fits = [(-s, i) for s, i in ranked if known[i][0] != label and 50 * p <= -100 * s <= 95 * p]
            out |= {(a, positive, k, i, p, s) for k, (s, i) in enumerate(fits[:negatives], 1)}
    return out


def rows(n, dims, labels, seed):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(labels, dims))
    label = r.integers(0, labels, n)
    vectors = (centres[label] + r.normal(size=(n, dims))) / (2 * math.sqrt(dims))
    vectors[1::9] = vectors[::9][: len(vectors[1::9])]
    return [(i, v, k, "x") for i, (v, k) in enumerate(zip(vectors.tolist(), label.tolist()))]


@pytest.fixture()
def small_blocks(monkeypatch):
    for name, size in (("BLOCK", 400), ("MEMBERS", 4), ("CLUSTERS_AT_ONCE", 3), ("_STEP", 64)):
        monkeypatch.setattr(hard_negatives, name, size)


def test_matches_all_pairs(spark, small_blocks):
    """Null ids, labels and vectors and odd components take no part; repeated rows count once; zero vectors take part."""
    given = rows(1500, 8, 5, 1)
    given += [(5000, None, 1, "x"), (5050, [0.1] * 8, None, "x"), (None, [0.1] * 8, 1, "x"), (5100, [math.nan] * 8, 1, "x"),
              (5150, [0.1, None, 0.1], 1, "x"), (5200, [0.0] * 8, 2, "x"), (5250, [math.inf] * 8, 1, "x"), (-50, [0.2] * 8, 3, "x"), given[0]]
    found = hard_negatives.embedding_hard_negatives(spark.createDataFrame(given, KIND).repartition(3)).collect()
    want = brute_force(given)
    assert len(found) == len(want) > 200 and set(map(tuple, found)) == want


def test_few_or_no_vectors(spark):
    assert hard_negatives.embedding_hard_negatives(spark.createDataFrame([], KIND)).count() == 0
    pair = [(0, [1.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.6], 2, "x"), (3, [0.99], 2, "x")]
    assert set(map(tuple, hard_negatives.embedding_hard_negatives(spark.createDataFrame(pair, KIND)).collect())) == brute_force(pair) == {(0, 1, 1, 2, 65536, 39168)}


def test_walk_ends_early_and_bounds_hold(monkeypatch):
    r = np.random.default_rng(2)
    members = (1000 * (np.array([3.0, 1, 0]) + 0.05 * r.normal(size=(9, 3)))).astype(np.int64)
    candidates = (1000 * r.normal(size=(5000, 3))).astype(np.int64)
    bound = hard_negatives.score_bounds(members, candidates)
    assert (members @ candidates.T <= np.linalg.norm(members, axis=1)[:, None] * bound).all()
    monkeypatch.setattr(hard_negatives, "_STEP", 50)
    seen = defaultdict(int)

    class Counted(np.ndarray):
        def __matmul__(self, other):
            seen["scores"] += len(self) * (other.shape[1] if other.ndim > 1 else 0)
            return np.asarray(self) @ np.asarray(other)

    allowed, limit = np.ones((9, 5000), bool), np.full((9, 1), 1 << 60)
    member, _, ids, scores = hard_negatives.walk(members.view(Counted), candidates, np.arange(5000), allowed, -limit, limit, 4)
    for i in range(9):
        exact = sorted(zip((-(candidates @ members[i])).tolist(), range(5000)))[:4]
        assert [(-s, j) for s, j in zip(scores[member == i].tolist(), ids[member == i].tolist())] == exact
    assert seen["scores"] < 0.3 * 9 * 5000
