"""Hard negatives against all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brook.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, part string, id string"


def _expected(rows, anchors, share=(80, 100)):
    fine = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        fine.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    for a in anchors & fine.keys():
        label, own = fine[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in fine.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and share[0] * -p <= share[1] * -r[0] <= share[1] * -p][:5]
            yield from ((a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(hard))


def _rows(spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(7, 20))
    rows = [(i, (centres[i % 7] * spread + rng.normal(size=20)).round(1).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    rows[11:14] = [(i, rows[10][1], i % 2) for i in range(11, 14)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None, 1.0], [float("inf")], [1e-9], [-3.0] * 20]
    rows += [(700 + i, vector, 1) for i, vector in enumerate(odd)]
    return [*rows, (800, [1.0] * 20, None), (None, [1.0] * 20, 1), (900, [1.0] * 20, 9), rows[30], rows[31]]


@pytest.mark.parametrize("spread", [0, 3])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rows = _rows(spread)
    frame = spark.createDataFrame([(*row, "own", "own", "own") for row in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, {i for i, *_ in rows if i is not None and i % 10 == 0}))
    assert len(found) > 1000


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1)], "vec_id int, embedding array<float>, label long")
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(frame, F.lit(True)).collect()] == [(0, 1, 1, 2, 65536, 58880), (1, 0, 1, 2, 65536, 58880)]
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_index_leaves_dimensions_out_and_misses_nothing():
    rng = np.random.default_rng(2)
    x, q = rng.normal(size=(500, 40)) * np.linspace(0.1, 3, 40), rng.normal(size=(30, 40))
    scores = q @ x.T
    least = np.quantile(scores, 0.98, axis=1)
    index = hard_negatives.SuffixIndex(x, np.linalg.norm(q, axis=1).max(), least.min())
    assert index.left_out.max() > 0
    for i, rows, found in index.search(q, least):
        assert set(rows.tolist()) == set(np.flatnonzero(scores[i] >= least[i]).tolist())
        assert found == pytest.approx(scores[i, rows])
