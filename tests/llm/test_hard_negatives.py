import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import hard_negatives as hn


def brute_force(rows, is_anchor, positives=5, negatives=3):
    """By definition, over rows (id, label, vector)."""
    usable = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, vector) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, w)), i, own) for b, (i, own, w) in enumerate(usable) if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def made_up(n, seed, size=8):
    """Invented vectors around a few directions, with copies, ties and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [(k, int(rng.integers(4)), [float(np.float32(x)) for x in centres[rng.integers(6)] / 2 + rng.normal(size=size) / 4]) for k in range(n)]
    rows += [(n + k, k % 4, rows[3][2]) for k in range(40)] + [(2 * n + k, k % 4, [0.0] * size) for k in range(9)]
    rows += [(3 * n, None, [1.0] * size), (3 * n + 5, 1, None), (3 * n + 10, 1, [float("nan")] * size), (3 * n + 15, 2, [float("inf")] * size),
             (3 * n + 20, 2, [None] * size), (None, 2, [0.5] * size), (3 * n + 25, 3, [1.0, 1.0]), (3 * n + 30, 9, [0.5] * size)]
    return rows


@pytest.mark.parametrize("block_rows", [1 << 16, 50])
def test_equal_to_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "STEP", 32)
    rows = made_up(400, 1)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    found = hn.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0)
    assert len(found) > 500


def test_empty_tables_and_lonely_anchors(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [0.9])], "vec_id long, label int, embedding array<double>")
    for rows, is_anchor in ((table, F.lit(True)), (table, F.lit(False)), (table.limit(0), F.lit(True))):
        assert hn.hard_negatives(rows, is_anchor).count() == 0


def test_a_walk_ends_before_the_list():
    """Members of a narrow cluster need not see candidates that point elsewhere."""
    import pyarrow as pa

    rng = np.random.default_rng(5)
    vectors = np.round(100 * np.vstack([np.eye(16)[0] + rng.normal(size=(2000, 16)) / 20, np.eye(16)[1] + rng.normal(size=(20000, 16)) / 20])).astype(int)
    block = hn.Candidates(pa.table({"row": range(22000), "vec_id": range(22000), "label": [0] * 22000, "vector": vectors.tolist()}))
    order, bound = block.shared_list(block.vectors[:20])
    scores = block.vectors[:20] @ block.vectors[order].T
    assert (scores <= np.linalg.norm(block.vectors[:20], axis=1)[:, None] * bound).all()
    assert set(order[:2000]) == set(range(2000)) and bound[2000] < bound[0] / 2
