"""Loads into tables: whole files only, rejects kept, restarts, and complete refreshed search tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gazet.functions.text import tokenize
from gazet.plans import ingest
from gazet.operators.documents import search_documents

ROOM = ('<ROOM ID="{0}" OBJECTID="{0}" OBJECTGUID="00000000-0000-0000-0000-000000000000" CHANGEID="1" NUMBER="{1}" ROOMTYPE="1" OPERTYPEID="10" '
        'PREVID="0" NEXTID="0" UPDATEDATE="2026-01-01" STARTDATE="2026-01-01" ENDDATE="2079-06-06" ISACTUAL="1" ISACTIVE="1"/>')


def path(name):
    return f"delta_20260101/01/AS_ROOMS_20260101_{name}.XML"


@pytest.fixture
def folder(spark, scratch):
    # Made-up files: good, one bad record among good ones, no record at all, and two deliveries of one path.
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 9)
    rows = [(path("good"), early, f"<ROOMS>{ROOM.format(1, 'a')}{ROOM.format(2, 'b')}</ROOMS>"), (path("bad"), early, f"<ROOMS>{ROOM.format(3, 'c')}{ROOM.format('x', 'd')}</ROOMS>"),
            (path("none"), early, "<ROOMS><ROOM/></ROOMS>"), (path("twice"), late, f"<ROOMS>{ROOM.format(5, 'late')}</ROOMS>"), (path("twice"), early, f"<ROOMS>{ROOM.format(4, 'early')}</ROOMS>")]
    spark.createDataFrame(rows, "path string, modified timestamp, body string").write.parquet(f"{scratch}/registry_files.parquet")
    return scratch


def test_rooms_are_written_whole_file_by_file(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    assert sorted((r.id_, r.number) for r in ingest.load_rooms_job(spark, folder, out).collect()) == [(1, "a"), (2, "b"), (4, "early")]
    store = ingest.RegistryStore(spark, out)
    assert store.table("room").read().count() == 3
    assert [(r.path, r.record_id) for r in store.quarantine().read().collect()] == [(path("bad"), "x")]
    assert ingest.load_rooms_job(spark, folder, out).count() == 3  # loading again adds nothing


def test_files_without_records_are_counted(spark, folder):
    files = spark.read.parquet(f"{folder}/registry_files.parquet")
    status = ingest.I.file_status(ingest.I.checked_records(files), files).collect()
    assert {(r.path, r.records, r.rejected) for r in status} == {(path("good"), 2, 0), (path("bad"), 2, 1), (path("none"), 0, 0), (path("twice"), 1, 0)}


def test_report_by_archive_and_region(spark, folder):
    assert [tuple(r) for r in ingest.region_load_report_job(spark, folder).collect()] == [("delta_20260101", "01", 3, 1, 3, 1, 1)]


def test_a_stopped_load_ends_like_a_whole_one(spark, folder, tmp_path):
    files = spark.read.parquet(f"{folder}/registry_files.parquet")

    def state(out, *stops):
        for stop in stops:
            with pytest.raises(ingest.Interrupted):
                ingest.registry_load(spark, files, out, stop_after=stop)
        summary = ingest.registry_load(spark, files, out)
        store = ingest.RegistryStore(spark, out)
        return [sorted(map(str, t.collect())) for t in (summary, store.table("room").read(), store.quarantine().read(), store.table("room").loaded_files())]

    stopped = str(tmp_path / "stopped")
    # Made-up remains of a write that was lost before its commit.
    spark.createDataFrame([(9, "lost")], "id_ long, number string").write.parquet(f"{stopped}/room/data/_batch=load-0")
    whole = state(str(tmp_path / "whole"))
    assert len(whole[1]) == 3 and state(stopped, 4, 5) == whole


@pytest.mark.parametrize("text, tokens", [("5.кв 3", ["5", "кв", "3"]), ("д.5.кв.3", ["д", "5", "кв", "3"]), ("12/а", ["12", "а"]), ("12/3 1.5 40а", []), ("12/3а дом", ["дом"])])
def test_numbers_before_words(spark, text, tokens):
    assert [t.token for t in spark.range(1).select(tokenize(F.lit(text)).alias("t")).first().t] == tokens
