import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gazet.llm import language, queries

# Made-up samples: words of common syllables in two invented languages.
EN, FR = "the thing is that tion and of the other there", "le élève que nous avons été une là où çela"


def plain_kneser_ney(texts, order=4):
    """A dictionary-based model; gives the nats of each letter group."""
    counts = Counter()
    for text in texts:
        for word in text.lower().split():
            padded = "\x02" * (order - 1) + word + "\x03"
            counts.update(padded[n:n + order] for n in range(len(word) + 1))
    levels, level = {}, counts
    for size in range(order, 0, -1):
        n1, n2 = (sum(c == k for c in level.values()) for k in (1, 2))
        d = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
        total, types = Counter(), Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            types[g[:-1]] += 1
        levels[size] = (level, d, total, types)
        level = Counter(g[1:] for g in level)

    def chance(group):
        if not group:
            return 2.0 ** -17
        level, d, total, types = levels[len(group)]
        before = group[:-1]
        if not total[before]:
            return chance(group[1:])
        return max(level[group] - d, 0) / total[before] + d * types[before] / total[before] * chance(group[1:])

    return lambda group: -math.log(chance(group))


@pytest.fixture(scope="module")
def rows():
    return [*((n, (EN, FR)[n % 2] + f" {(EN, FR)[n % 2][n % 9:n % 9 + 12]}", ("en", "fr")[n % 2], "x") for n in range(40)),
            (40, None, "en", "x"), (41, "12 34 !", "en", "x"), (42, "no language", None, "x"), (43, "", "fr", "x"), (44, "THE THING " * 20_000, None, "x"),
            (45, "щупальца съешь ещё этих мягких французских булок да выпей чаю", None, "x"), (45, "une élève", None, "x"), (None, "the other", None, None)]


def test_models_agree_with_a_plain_kneser_ney(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, nats string")
    models = language.learn(docs)
    assert [m.language for m in models] == ["en", "fr"]
    for model in models:
        plain = plain_kneser_ney([t for _, t, lang, _ in rows if lang == model.language and t and t[0].isalpha()])
        groups = ["\x02\x02\x02t", "\x02\x02th", "\x02the", "tion", "élèv", "xyzq", "ing\x03"]
        points = np.frombuffer("".join(groups).encode("utf-32-le"), np.uint32)
        assert language.letter_nats(model, points, np.arange(0, 28, 4)) == pytest.approx([plain(g) for g in groups], rel=1e-4)


def test_many_letter_groups_leave_unknown_ones_unknown(spark):
    # Made-up words of a script with 3,000 letters.
    letters = np.random.default_rng(1).integers(0x4E00, 0x4E00 + 3000, (200, 400, 4)).astype("<u4")
    docs = spark.createDataFrame([(" ".join(w.tobytes().decode("utf-32-le") for w in text), "xx") for text in letters], "text string, lang string")
    model, = language.learn(docs)
    unknown = np.random.default_rng(2).integers(0x400, 0x500, 40_000).astype(np.uint32)
    nats = language.letter_nats(model, unknown, np.arange(0, 40_000, 4))
    assert nats.min() == pytest.approx(nats.max()) and nats.min() > 11


def test_predictions_and_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, nats string")
    got = language.identify(docs, language.learn(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc is not None and r.doc < 40:
            assert (r.lang_pred, r.rejected) == (("en", "fr")[r.doc % 2], False) and r.score > 0.9
    by = {r.doc: r for r in got if r.doc != 45}
    assert all(by[n].lang_pred == "und" and by[n].score == 0 and by[n].rejected for n in (40, 41, 43))
    assert by[44].lang_pred == by[None].lang_pred == "en" and not by[44].rejected
    assert sorted(r.rejected for r in got if r.doc == 45) == [False, True]
    assert {r.lang_pred for r in language.identify(docs, []).collect()} == {"und"}
    signs = spark.createDataFrame([(1, "½ ² ① Ⅷ 12"), (2, "½ the")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(signs, language.learn(docs)).orderBy("doc").collect()] == [True, False]
    assert language.learn(docs.limit(0)) == []


def test_held_out_accuracy(spark, data_dir):
    got = queries.language_predictions(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    both = got.join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in both) >= 0.97 * len(both) > 0
    assert sum(r.rejected for r in both) == 0


@pytest.mark.parametrize("unlearned", ["en", "fr"])
def test_long_texts_of_an_unlearned_language_are_rejected(spark, data_dir, unlearned):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    models = language.learn(docs.where(docs.lang != unlearned))
    got = language.identify(docs.where((docs.lang == unlearned) & (docs.n_chars >= 250)), models).collect()
    assert sum(r.rejected for r in got) >= 0.97 * len(got) > 0
