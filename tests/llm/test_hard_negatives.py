import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazet.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def expected(rows):
    """Positives and negatives by scoring all pairs."""
    own = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * float(x)) for x in v])
            own[i] = min(own.get(i, row), row)
    found = []
    for anchor, (label, a) in own.items():
        if anchor % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label) for i, (other, v) in own.items() if i != anchor)
            for p, positive, _ in [s for s in scores if s[2]][:5]:
                inside = [(n, i) for n, i, same in scores if not same and -30 * p <= -100 * n <= -90 * p][:10]
                found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(found)


def mined(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("block, width, first", [(16_384, 20, 0.5), (60, 20, 1.0), (60, 3, 0.1)])
def test_agrees_with_scoring_all_pairs(spark, monkeypatch, block, width, first):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", 9)
    monkeypatch.setattr(hard_negatives, "FIRST", first)
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, 300)
    centres = rng.standard_normal((3, width))
    vectors = [np.float32(x).tolist() for x in (rng.standard_normal((300, width)) + centres[labels]) / 6]
    rows = [(n, v, int(label), "x") for n, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(300 + n, vectors[7], n % 2, "copy") for n in range(40)]
    rows += [(400, None, 1, ""), (410, [None] * 3, 1, ""), (420, [math.nan], 1, ""), (430, [math.inf], 1, ""), (440, vectors[1], None, ""), (None, vectors[1], 1, "")]
    rows += [rows[10], (20, vectors[3], 0, "same id"), (450, [0.0] * width, 1, ""), (460, [0.5] * 2, 1, ""), (470, [], 0, ""), (480, [-1.0] * width, 9, "")]
    got = mined(spark, rows)
    assert got == expected(rows)
    assert len(got) > 1000


def test_few_rows_and_none(spark):
    rows = [(0, [1.0], 1, ""), (1, [0.9], 1, ""), (2, [0.5], 2, ""), (3, [1.0], 2, "")]
    assert mined(spark, rows) == expected(rows) == [(0, 1, 1, 2, 58880, 32768)]
    assert mined(spark, rows[:1]) == []
    assert hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).limit(0), F.lit(True)).count() == 0
