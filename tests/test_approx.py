"""Estimates against exact counts: distinct objects per region and frequent lexemes."""

import pyarrow as pa
from pyspark.sql import functions as F

from gazet.operators import audit as U
from gazet.operators.documents import search_documents
from gazet.sources.tables import Registry


def test_distinct_objects_within_two_percent(spark, data_dir):
    h = Registry.from_folder(spark, f"{data_dir}/sf0.01").item_adm
    exact = {r.regioncode: r.n for r in h.groupBy("regioncode").agg(F.countDistinct("objectid").alias("n")).collect()}
    est = {r.regioncode: r.est_objects for r in U.approx_distinct_per_region(h).collect()}
    assert est.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.02 * n


def test_frequent_lexemes_within_stated_error(spark, data_dir):
    docs = search_documents(Registry.from_folder(spark, f"{data_dir}/sf0.001"))
    n = docs.count()
    exact = {r.lexeme: r.docs for r in U.lexeme_document_frequency(docs).collect()}
    phi, err = 0.01, 0.0005
    got = {r.lexeme: r.est_docs for r in U.approx_lexeme_frequency(docs, phi, err).collect()}
    for lex, c in exact.items():
        if c >= phi * n:
            assert lex in got
    for lex, est in got.items():
        assert exact[lex] >= phi * n - err * n
        assert abs(est - exact[lex]) <= err * n


def test_frequent_summary_is_bounded_per_partition(spark):
    # Many distinct lexemes in one partition force the summary to drop counters.
    rows = [([f"w{i}", "hot"],) for i in range(3000)]
    docs = spark.createDataFrame(rows, "lexemes array<string>").repartition(1).select(
        F.transform("lexemes", lambda x: F.struct(x.alias("lexeme"), F.array(F.lit(1)).alias("positions")))
        .alias("fts"))
    got = {r.lexeme: r.est_docs for r in U.approx_lexeme_frequency(docs, phi=0.2, error=0.01).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 0.01 * 3000 <= got["hot"] <= 3000


def test_region_summary_makes_documents_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            made.add(len(b))
            yield b

    schema = "regioncode string, fulladdress string, struct struct<isactive:boolean,objectid:bigint>, fts array<struct<lexeme:string,positions:array<int>>>"
    rows = [("05", "a", (True, 1), [("a", [1]), ("b", [2])]), ("05", "", (False, 1), []), ("05", "b", (None, 2), [("b", [1])]), ("77", "c", (True, 3), [])]
    docs = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    assert {tuple(r) for r in U.region_summary(docs).collect()} == {("05", 3, 1, 1, 2, 2), ("77", 1, 1, 0, 1, 0)}
    assert made.value == len(rows)


def test_frequent_summary_counts_whole_batches():
    batches = [pa.RecordBatch.from_arrays([pa.array([["a", "b"], ["a"], []], pa.list_(pa.string()))], names=["lexemes"])] * 2
    found = [tuple(r.values()) for b in U._frequent_summary(0.1)(iter(batches)) for r in b.to_pylist()]
    assert sorted(found, key=str) == [("a", 4, 0), ("b", 2, 0), (None, 0, 6)]
