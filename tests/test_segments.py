"""Segments judged against plain k-means runs, and lists recomputed from the segments found."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from cartwise.plans import jobs


def settle(points: np.ndarray, centres: np.ndarray) -> float:
    """Sum of squared distances where k-means ends from these first centres."""
    while True:
        gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = gaps.argmin(axis=1)
        moved = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(moved, centres, atol=1e-12):
            return gaps.min(axis=1).sum()
        centres = moved


def judge(points: np.ndarray, found: np.ndarray, k: int) -> None:
    filled = sorted(set(found))
    assert len(filled) == min(k, len(np.unique(points, axis=0))) and 0 <= min(filled) and max(filled) < k
    centres = np.array([points[found == c].mean(axis=0) for c in filled])
    gaps = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    own = gaps[np.arange(len(points)), np.searchsorted(filled, found)]
    assert (own <= gaps.min(axis=1) + 1e-6).mean() >= 0.99
    pick = np.random.default_rng(1)
    if len(filled) == k:
        assert (own**2).sum() <= 1.1 * min(settle(points, points[pick.choice(len(points), k, replace=False)]) for _ in range(20)) + 1e-12


def test_segments_are_as_good_as_plain_runs(spark, data_root):
    rows = jobs.customer_shares(spark, f"{data_root}/sf0.001").collect()
    ids, dims = sorted({r.customer_id for r in rows}), sorted({r.subclass for r in rows})
    points = np.zeros((len(ids), len(dims)))
    for r in rows:
        points[ids.index(r.customer_id), dims.index(r.subclass)] = r.share
    found = {r.customer_id: r.segment for r in jobs.customer_segments(spark, f"{data_root}/sf0.001").collect()}
    assert sorted(found) == ids
    judge(points, np.array([found[i] for i in ids]), 10)


def test_lists_follow_from_the_segments(spark, data_root):
    m = jobs._model(spark, f"{data_root}/sf0.001")
    found = jobs.recommend_from_segments(spark, f"{data_root}/sf0.001").collect()
    segment = {r.customer_id: r.segment for r in found}
    buyers = defaultdict(Counter)
    for r in m.history.collect():
        buyers[segment[r.customer_id]][r.product] += 1
    popular = {s: set(sorted(c, key=lambda p: (-c[p], p))[:100]) for s, c in buyers.items()}
    want = {c: [] for c in segment}
    taken = defaultdict(Counter)
    for r in sorted(m.ranked.collect(), key=lambda r: (r.customer_id, r.rank)):
        mine = taken[r.customer_id]
        if r.product in popular[segment[r.customer_id]] and not mine[r.subclass] and mine[r["class"], 1] < 2 and len(want[r.customer_id]) < 10:
            want[r.customer_id].append(r.product)
            mine.update([r.subclass, (r["class"], 1)])
    assert {r.customer_id: [e.product for e in r.recommendations] for r in found} == want
