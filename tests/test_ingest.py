"""Reading archive files: routing, XML records, validation and whole-file loading."""

import datetime as dt

from pyspark.sql import functions as F

from gazet.operators import ingest as I
from gazet.sources.archive import child_elements, routed_files, scanned_records

T0 = dt.datetime(2026, 12, 8)

# Made-up archive files for the test: a byte-order mark, CRLF line ends, a
# namespace prefix, an empty element, a child element and one invalid record.
GOOD_HOUSES = (
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>\r\n<HOUSES>\r\n"
    "<HOUSE ID=\"5\" OBJECTID=\"50\" OBJECTGUID=\"00000000-0000-0000-0000-000000000005\" CHANGEID=\"1\" "
    "HOUSENUM=\"12а\" HOUSETYPE=\"2\" OPERTYPEID=\"10\" PREVID=\"0\" NEXTID=\"0\" UPDATEDATE=\"2026-12-01\" "
    "STARTDATE=\"2026-12-01\" ENDDATE=\"2079-06-06\" ISACTUAL=\"1\" ISACTIVE=\"true\">"
    "<PARAM TYPEID=\"7\" VALUE=\"x\"/></HOUSE>\r\n<HOUSE/>\r\n</HOUSES>"
)
BAD_OBJECTS = (
    "<ns:ADDRESSOBJECTS xmlns:ns=\"urn:x\"><ns:OBJECT ID=\"x\" OBJECTID=\"70\" OBJECTGUID=\"g\" CHANGEID=\"1\" "
    "NAME=\"Садовая\" TYPENAME=\"ул\" LEVEL=\"8\" OPERTYPEID=\"10\" UPDATEDATE=\"01.12.2026\" "
    "STARTDATE=\"2026-12-01\" ENDDATE=\"2079-06-06\" ISACTUAL=\"1\" ISACTIVE=\"1\"/></ns:ADDRESSOBJECTS>"
)
FILES = [
    ("delta_20261208/77/AS_HOUSES_20261208_aaaa.XML", T0, GOOD_HOUSES),
    ("delta_20261208/77/AS_HOUSES_20261208_aaaa.XML", T0, GOOD_HOUSES),
    ("delta_20261208/77/AS_ADDR_OBJ_20261208_bbbb.XML", T0, BAD_OBJECTS),
    ("delta_20261208/77/AS_HOUSES_PARAMS_20261208_cccc.XML", T0, "<PARAMS/>"),
    ("delta_20261208/version.txt", T0, "1"),
]


def _files(spark):
    return spark.createDataFrame(FILES, "path string, modified timestamp, body string")


def test_routing_by_path(spark):
    got = {r.path.rsplit("/", 1)[-1]: r.target for r in routed_files(_files(spark)).collect()}
    assert got == {"AS_HOUSES_20261208_aaaa.XML": "house", "AS_ADDR_OBJ_20261208_bbbb.XML": "object"}


def test_records_keep_raw_strings(spark):
    recs = scanned_records(_files(spark)).collect()
    houses = [r for r in recs if r.target == "house"]
    assert len(houses) == 1  # the repeated delivery is read once; <HOUSE/> has no attributes
    first = [r for r in houses if r.attrs.get("ID") == "5"][0]
    assert first.attrs["HOUSENUM"] == "12а" and first.attrs["ISACTIVE"] == "true"
    obj = [r for r in recs if r.target == "object"][0]
    assert obj.attrs["NAME"] == "Садовая"


def test_child_elements_in_order(spark):
    recs = scanned_records(_files(spark), with_children=True).where(F.col("target") == "house")
    kids = [r.k for r in recs.select(child_elements(F.col("element")).alias("k")).collect() if r.k]
    assert [(c.tag, c.attrs["TYPEID"]) for c in kids[0]] == [("PARAM", "7")]


def test_invalid_records_are_rejected_with_reasons_and_files_load_wholly(spark):
    checked = I.checked_records(_files(spark))
    bad = {r.target: r.reasons for r in I.quarantine(checked).collect()}
    assert bad["object"]  # non-numeric id and a DD.MM.YYYY date
    assert len(bad["object"]) >= 2
    status = {r.target: (r.records, r.rejected) for r in I.file_status(checked, _files(spark)).collect()}
    assert status["object"] == (1, 1)
    valid = I.valid_records(checked)
    assert valid.where(F.col("target") == "object").count() == 0


def test_typed_rows(spark):
    checked = I.checked_records(_files(spark))
    valid = I.valid_records(checked).where(F.col("record_id") == "5")
    row = I.typed_rows(valid, "house").first()
    assert (row.id_, row.objectid, row.housenum, row.housetype) == (5, 50, "12а", 2)
    assert row.isactive is True and row.isactual is True
    assert row.updatedate == dt.date(2026, 12, 1)
