import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Made-up words of two syllables.
PARTS = "ba be bi bo bu da de di do du fa fe fi fo fu".split()
WORDS = [a + b for a in PARTS for b in PARTS]
ITEM = " ".join(WORDS[100:140])


def text(n, words=60):
    return " ".join(WORDS[(n * 37 + k * (n + 3)) % len(WORDS)] for k in range(words))


@pytest.fixture
def folder(spark, scratch):
    rows = [*((n, f"{text(n)}\nthe shared line of all\n{text(n + 50)}", "en" if n % 3 else None, "s", 1) for n in range(20)),
            (30, text(3, 200), "en", "s", 1), (31, text(3, 200) + " more", "en", None, None), (32, f"{text(9)} {ITEM} {text(8)}", "en", "s", 1),
            (33, None, "en", "s", 1), (34, "", None, "s", 1), (35, "123 456", "en", "s", 1), (36, text(5, 30_000), "en", "s", 1),
            (37, "щупальца съешь ещё этих мягких французских булок", None, "s", 1), (38, text(11, 90), "en", "s", 1), (38, text(11, 90), "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == kept[1] == [*range(20), 30, 31, 32, 36, 38, 38]
    assert kept[2] == [*range(20), 30, 32, 36, 38]
    assert kept[3] == [*range(20), 30, 36, 38]
    rows = docs.collect()
    assert ["shared line" in r.text for r in sorted(rows)[:20]] == [True, *[False] * 19]
    assert all(r.n_chars == len(r.text) for r in rows)


def test_columns_of_any_name_pass_through(spark, folder):
    names = ["__doc", "__row", "__dropped", "__hash", "row", "doc", "key", "copy", "dropped", "text_hash", "component", "print", "hash"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for stage in (corpus_pipeline.fresh_lines, corpus_pipeline.one_of_near_copies):
        docs = stage(spark, docs, folder).checkpoint()
    rows = docs.collect()
    assert len(rows) > 20 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_copies_with_shared_and_missing_ids(spark, folder):
    rows = [(1, text(1)), (1, text(2)), (None, text(1)), (None, text(3)), (None, text(3)), (2, text(2)), (2, text(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, corpus_pipeline.one_of_near_copies(spark, docs, folder).collect())) == sorted(map(str, spark.createDataFrame([rows[0], rows[1], rows[3]], docs.schema).collect()))


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(found) == 23 and all(r.piece_ids for r in found)
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
