import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazet.llm import vector_search


def expected(rows, k):
    """Each query's best by scoring all pairs."""
    usable = {(i, tuple(math.floor(64 * float(x)) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query, q in usable:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query)[:k]
            found += [(query, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, few", [(16_384, 0.02), (60, 0.3), (60, 0.0)])
def test_agrees_with_scoring_all_pairs(spark, monkeypatch, block, few):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "CHUNK", 3)
    monkeypatch.setattr(vector_search, "FEW", few)
    rng = np.random.default_rng(0)
    vectors = [np.float32(x).tolist() for x in rng.standard_normal((300, 12)) / 4]
    rows = [*enumerate(vectors), *((300 + n, vectors[7]) for n in range(40)), (400, None), (401, [None] * 12), (402, [math.nan] * 12), (403, [math.inf] * 12),
            (None, vectors[0]), (5, vectors[5]), (420, [0.0] * 12), (421, [0.5] * 3), (440, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, id string")
    got = vector_search.top_k(frame, F.col("vec_id") % 20 == 0, 20)
    assert sorted(map(tuple, got.collect())) == expected(rows, 20)


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_search.top_k(frame, F.col("vec_id") % 20 == 0, 20).collect())) == expected([(0, [1.0]), (20, [2.0]), (3, [-1.0])], 20)
    assert vector_search.top_k(frame.limit(0), F.lit(True), 20).count() == 0
