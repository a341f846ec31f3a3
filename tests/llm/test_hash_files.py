import numpy as np

from gazet.llm import hash_files


def test_numbers_are_found_under_their_hashes_alone(spark, monkeypatch):
    monkeypatch.setattr(hash_files, "FILE_NUMBERS", 50)
    keys = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 400)
    rows = [(int(k), n - 7) for n, k in enumerate(keys[:300])]
    found = hash_files.store(spark.createDataFrame(rows, "hash long, value long"), "numbers")
    assert len(found.files) == 8
    assert found.find(keys.view(np.uint64), -99).tolist() == [*range(-7, 293), *[-99] * 100]
    empty = hash_files.store(spark.createDataFrame([], "hash long, value long"), "numbers")
    assert empty.find(keys[:3].view(np.uint64), 5).tolist() == [5, 5, 5]
