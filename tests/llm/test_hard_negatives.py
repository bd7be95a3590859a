"""Hard negatives against a brute-force search, odd rows included."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from turnstile.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, block int"


def plain(rows, anchors, positives=5, negatives=10):
    known = [(i, [math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label in rows
             if i is not None and v is not None and label is not None and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for anchor, own, label in known:
        if anchor % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in known)
        near = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, p in near:
            below = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(anchor, positive, k, i, p, n) for k, (i, n) in enumerate(below, 1)]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    frame = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in H.hard_negatives(frame, F.col("vec_id") % anchors == 0, **options).collect())


def test_equals_brute_force_with_ties_copies_and_broken_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 20))
    rows = [(k, (centres[k % 4] * 0.15 + rng.normal(size=20) * 0.1).tolist(), int(rng.integers(0, 5))) for k in range(400)]
    rows += [(k, rows[10][1], k % 3) for k in range(400, 460)]  # one vector many times
    rows += [(500, None, 1), (501, [0.1] * 20, None), (502, [math.nan] + [0.1] * 19, 1), (503, [None] + [0.1] * 19, 1),
             (510, [math.inf] * 20, 2), (520, [], 1), (530, [0.5] * 7, 2), (540, [-0.0] * 20, 3), (None, [0.1] * 20, 1)]
    want = plain(rows, 10)
    assert len(want) > 500
    assert mined(spark, rows, 10) == want


def test_small_batches_and_blocks_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=9).round(1).tolist(), int(rng.integers(0, 3))) for k in range(200)]
    want = plain(rows, 5, positives=3, negatives=4)
    monkeypatch.setattr(H, "BLOCKS", 3)
    monkeypatch.setattr(H, "CANDIDATE_BATCH", 7)
    monkeypatch.setattr(H, "ANCHOR_BATCH", 6)
    assert mined(spark, rows, 5, positives=3, negatives=4) == want


def test_no_rows_and_single_labels_give_nothing(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(k, [0.5, 0.5], 1) for k in range(10)], 1) == []


@pytest.mark.parametrize("largest", [1, 100, 40_000, 1 << 28])
def test_looked_up_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    candidates, anchors = (rng.integers(-largest, largest + 1, size=(n, 24)) for n in (50, 7))
    found = H.scores(H.bit_planes(candidates), H.subset_sums(anchors))
    assert (found == candidates @ anchors.T).all()
