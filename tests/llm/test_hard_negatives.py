"""Hard negatives against a loop over all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aridity.llm import hard_negatives as hard

SCHEMA = "id long, label int, embedding array<float>, rank int"


def expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    rows = [r[:3] for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v in rows}
    found = set()
    for a in anchors & vectors.keys():
        label, own = vectors[a]
        scored = sorted((-int(own @ v), i, other == label) for i, (other, v) in vectors.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(near)}
    return found


@pytest.mark.parametrize("scale", [1.0, 40.0, 90000.0])
def test_equals_all_pairs(spark, scale, monkeypatch):
    """One tight group of near copies, ties, a zero vector, and large components that need wider numbers."""
    monkeypatch.setattr(hard, "WINDOW", 16)
    monkeypatch.setattr(hard, "ANCHORS", 8)
    rng = np.random.default_rng(8)
    spread, centre = rng.normal(0, 0.3, (150, 6)), rng.normal(0, 0.3, 6)
    vectors = np.vstack([spread, centre + rng.normal(0, 0.01, (60, 6)), np.repeat(spread[:1], 9, axis=0), np.zeros((2, 6))])
    rows = [(i, int(i % 3), (v * scale).tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, rows[0][2], 0), (901, 1, None, 0), (902, 1, [None] * 6, 0), (903, 1, [float("nan")] * 6, 0),
             (904, 1, [float("inf")] * 6, 0), (None, 1, rows[0][2], 0), rows[10]]
    found = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 4 == 0).collect()
    want = expected(rows, set(range(0, 1000, 4)))
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(2)
    codes = rng.integers(-300, 300, (80, 5))
    codes[:20] = codes[0] + rng.integers(-2, 3, (20, 5))
    directions, norms = hard._directions(codes)
    angles = np.arccos(np.clip(directions @ directions[::9].T, -1, 1)).astype(np.float32)
    low, high = hard.score_bounds((angles, norms), angles, angles, norms, norms)
    scores = codes @ codes.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high[0, :20] < 1.2 * scores[0, 0]).all() and (low[0, :20] > 0.8 * scores[0, 0]).all()


def test_no_vectors(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
