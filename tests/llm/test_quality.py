import numpy as np
import pytest

from gazet.llm import quality, queries


def test_votes_are_of_the_nearest_labelled_vectors():
    rng = np.random.default_rng(3)
    unit = lambda n: (x := rng.standard_normal((n, 8)).astype(np.float32)) / np.linalg.norm(x, axis=1, keepdims=True)
    space = quality.Space(np.ones(0), np.ones(0), unit(200), rng.integers(0, 2, 200).astype(np.float32))
    asked = unit(30)
    want = []
    for v in asked:
        near = sorted(((float(v @ w), label) for w, label in zip(space.vectors, space.labels)), reverse=True)[:quality.NEIGHBOURS]
        want.append(sum(max(c, 0) ** 4 * label for c, label in near) / sum(max(c, 0) ** 4 for c, _ in near))
    assert quality.votes(space, asked) == pytest.approx(want, rel=1e-3)


def test_odd_rows(spark):
    # Made-up texts: plain sentences are good, shouting is not.
    good, bad = "Some plain words in a sentence, and then more of them.", "BUY!! NOW!! CHEAP!! THINGS!! HERE!!"
    rows = [*((n, (bad, good)[n % 2] + f" {n}", "x") for n in range(40)), (40, None, "x"), (41, "", "x"), (42, good * 9000, "x"), (43, bad, None), (43, bad, None), (None, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((n, n % 2) for n in range(30)), (40, 1), (30, None), (None, 1), (31, 7)], "doc_id long, quality int")
    got = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(got) == len(rows)
    by = {r.doc: r.score for r in got}
    assert all((by[n] >= 0.5) == bool(n % 2) for n in range(40))
    assert by[42] > 0.5 > by[43] and by[None] > 0.5 and by[40] == by[41] == pytest.approx(0.5, abs=0.05)
    assert quality.fit(docs, labels.limit(0)) is None
    assert {r.score for r in quality.score(docs, None).collect()} == {0.5}


def test_held_out_accuracy(spark, data_dir):
    got = queries.quality_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    both = got.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality"), "doc_id").collect()
    for label in (0, 1):
        own = [r for r in both if r.quality == label]
        assert sum(r.predicted == label for r in own) >= 0.85 * len(own) > 0


@pytest.mark.parametrize("words", [4_999, 5_000, 5_001, 40_000])
def test_repetition_shows_at_any_length(words):
    # Words share slots, but only a text's own step of repetition counts whole.
    repeats = lambda text: dict(zip(*quality.Features()(text))).get(quality._slot("fresh 0"), 0) >= 1
    assert repeats("a few words again " * (words // 4) + "x " * (words % 4))
    assert not repeats(" ".join(f"w{n % 5000}" for n in range(words)))


def test_long_words_keep_their_whole_shape():
    assert quality.shape("a-" * 20 + "1") != quality.shape("a-" * 20 + "b") and quality.shape("a" * 500) == "a"
