"""Exact results of small jobs: reasons of rejected records, decoded paths, row caps, document JSON, lexeme vectors, regions read."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from gazet.functions.text import default_stop_words
from gazet.operators import ingest as I
from gazet.operators.documents import document_json
from gazet.plans import assembly, ingest, search

GOOD = {
    "ID": "1", "OBJECTID": "2", "OBJECTGUID": "g", "CHANGEID": "3", "NUMBER": "5", "ROOMTYPE": "1", "OPERTYPEID": "10",
    "UPDATEDATE": "2026-01-01", "STARTDATE": "2026-01-01", "ENDDATE": "2079-06-06", "ISACTUAL": "1", "ISACTIVE": "1",
}


@pytest.mark.parametrize("change, reasons", [
    ({}, []), ({"ID": "x"}, ["cast:id_"]), ({"ID": ""}, ["cast:id_"]), ({"ID": " +7 "}, []), ({"ID": "9223372036854775808"}, ["cast:id_"]), ({"OBJECTID": None}, ["missing:objectid"]),
    ({"STARTDATE": "2026-02-30"}, ["cast:startdate"]), ({"STARTDATE": "01.02.2026", "ISACTIVE": "2"}, ["cast:isactive", "cast:startdate"]), ({"ISACTIVE": "YES"}, []), ({"ISACTIVE": ""}, ["cast:isactive"]),
    ({"NUMBER": "n" * 51}, ["long:number"]), ({"NUMBER": "n" * 50 + "  "}, []), ({"NUMBER": None, "OBJECTGUID": "g" * 37}, ["long:objectguid", "missing:number"]), ({"PREVID": "1.5", "OTHER": "x"}, ["cast:previd"]),
])
def test_reasons(spark, change, reasons):
    attrs = {k: v for k, v in (GOOD | change).items() if v is not None}
    row = I.with_reasons(spark.createDataFrame([("room", attrs)], "target string, attrs map<string,string>")).first()
    assert row.reasons == reasons


def test_decoded_paths(spark):
    texts = {"1.2.30": [1, 2, 30], "": [], "7": [7], "-7.+8": [-7, 8], "1..2": None, ".1": None, "1.x": None, " 1": None, "9223372036854775808": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", I.decode_path(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == texts


def test_row_cap_of_each_file(spark, scratch):
    files = [(f"AS_ROOMS_1_{n}.XML", dt.datetime(2026, 1, 1), "<R>" + "".join(f'<ROOM ID="{k}"/>' for k in range(n)) + "</R>") for n in range(4)]
    spark.createDataFrame(files, "path string, modified timestamp, body string").write.parquet(f"{scratch}/registry_files.parquet")
    seen = lambda cap: sorted((r.path[11], r.attrs["ID"]) for r in ingest.file_row_cap_job(spark, scratch, cap).collect())
    assert seen(2) == [("1", "0"), ("2", "0"), ("2", "1"), ("3", "0"), ("3", "1")]
    assert seen(0) == [] and len(seen(-1)) == 6


def test_document_json(spark):
    rows = spark.createDataFrame([((True, dt.date(2026, 1, 2), 5, None),), ((None, None, 6, 7),)], "struct struct<isactive:boolean,updatedate:date,objectid:long,id:long>")
    assert [json.loads(r[0]) for r in rows.select(document_json()).collect()] == [
        {"isactive": True, "updatedate": "2026-01-02", "objectid": 5, "id": None}, {"isactive": None, "updatedate": None, "objectid": 6, "id": 7}]


def test_lexeme_vectors_of_plain_words(spark, data_dir):
    """Positions worked out in Python, for texts of whole words and numbers."""
    folder, stop = f"{data_dir}/odd", set(default_stop_words())
    texts = assembly.search_text_job(spark, folder).select("hier_id", "objectid", "text").distinct()
    both = texts.join(assembly.lexeme_vector_job(spark, folder), ["hier_id", "objectid"]).where("hier_id IS NOT NULL")
    plain = both.where(F.col("text").rlike("^([А-Яа-яЁё]+|[0-9]+)( +([А-Яа-яЁё]+|[0-9]+))*$")).collect()
    assert len(plain) > 1000
    for r in plain:
        words = re.findall(r"\S+", r.text.lower())
        want = [(n, w) for n, w in enumerate(words, 1) if w not in stop]
        got = sorted((p, e.lexeme) for e in r.fts for p in e.positions)
        assert [p for p, _ in got] == [n for n, _ in want]
        assert all(w.replace("ё", "е").startswith(lexeme) for (_, lexeme), (_, w) in zip(got, want))


def test_only_chosen_regions_are_read(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = search.stored_index(spark, folder).docs
    codes = [r[0] for r in docs.select("regioncode").distinct().orderBy("regioncode").limit(2).collect()]
    some = search.region_partition_job(spark, folder, codes)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*regioncode#\d+ IN \({codes[0]},{codes[1]}\)", plan)
    assert some.count() == docs.where(F.col("regioncode").isin(codes)).count()
    assert {r.regioncode for r in search.search_in_regions_job(spark, folder, "улица or 1 or 5", codes).collect()} <= set(codes)
