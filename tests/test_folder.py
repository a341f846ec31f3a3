"""Archives in a folder: files cut into splits, comments left out, and each table's loader."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gazet.plans import ingest
from gazet.schemas import TABLES
from gazet.sources.archive import folder_records, outside_comments
from gazet.sources.store import staged

DAY = dt.date(2026, 1, 2)
# Made-up values, as written in a file and as loaded.
VALUES = {"bigint": ("7", 7), "int": (" 8 ", 8), "boolean": ("1", True), "date": ("2026-01-02", DAY), "string": ("ab &amp; c", "ab & c"), "path": ("1.20", [1, 20])}
FILES = {
    "addressobjecttype": "AS_ADDR_OBJ_TYPES_1", "apartmenttype": "AS_APARTMENT_TYPES_1", "housetype": "AS_HOUSE_TYPES_1", "roomtype": "AS_ROOM_TYPES_1",
    "paramtype": "AS_PARAM_TYPES_1", "house": "AS_HOUSES_1", "object": "AS_ADDR_OBJ_1", "apartment": "AS_APARTMENTS_1", "room": "AS_ROOMS_1", "item_adm": "AS_ADM_HIERARCHY_1",
}


def element(target, **other):
    names = {"id_": "ID", "desc_": "DESC"}
    values = {c.name: "5" if c.name == "regioncode" or c.limit and c.limit < 11 else VALUES[c.type][0] for c in TABLES[target].columns} | other
    return f"<{TABLES[target].tag} " + " ".join(f'{names.get(c, c.upper())}="{v}"' for c, v in values.items()) + "/>"


def write(root, files):
    for path, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as f:
            f.write(body)


def test_every_table_loads_good_files_whole_and_bad_files_not_at_all(spark, tmp_path):
    root, out = str(tmp_path / "a b+c"), str(tmp_path / "out")
    files = {}
    for target, name in FILES.items():
        files[f"x/{name}_good.XML"] = f"﻿<R>\r\n{element(target)}{element(target, updatedate='2026-01-03')}</R>"
        files[f"x/{name}_bad.XML"] = f"<R>{element(target)}{element(target, startdate='01.02.2026')}</R>"
    write(root, files | {"x/AS_OTHER_1.XML": element("room"), "version.txt": "1"})
    rows = ingest.load_folder(spark, root, out).collect()
    assert sorted((r.path, r.target, r.updatedate.day) for r in rows) == sorted((f"x/{n}_good.XML", t, day) for t, n in FILES.items() for day in (2, 3))
    store = ingest.RegistryStore(spark, out)
    for target in FILES:
        first = store.table(target).read().orderBy("updatedate").first().asDict()
        assert first == {c.name: "5" if c.name == "regioncode" or c.limit and c.limit < 11 else VALUES[c.type][1] for c in TABLES[target].columns}
    rejected = store.quarantine().read().collect()
    assert sorted((r.path, r.reasons) for r in rejected) == sorted((f"x/{n}_bad.XML", ["cast:startdate"]) for n in FILES.values())


@pytest.mark.parametrize("split", [100, 1000, 1 << 20])
def test_splits_and_comments(spark, tmp_path, split):
    seen = lambda n: f'<ns:ROOM\n  ID="{n}" NUMBER=\'a > b\'></ns:ROOM>'
    body = "<R><!-- none -->" + "".join(seen(n) for n in range(40)) + f"<!-- {seen(100)} {seen(101)} <!-- --> {seen(40)} <![CDATA[ {seen(102)} --> <!-- ]]>{seen(41)}" + "<!-- " + seen(103) * 30 + "-->" + seen(42) + "<ROOM/><ROOMS ID='9'/><!--" + seen(104)
    write(str(tmp_path), {f"AS_ROOMS_1_{n}.XML": body for n in "ab"})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = outside_comments(staged(folder_records(spark, str(tmp_path)), "records", "target")).select("path", F.col("attrs")["ID"].cast("int").alias("id"), F.col("attrs")["NUMBER"].alias("number")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == [(f"AS_ROOMS_1_{n}.XML", i, "a > b") for n in "ab" for i in range(43)]
    table = spark.createDataFrame([("AS_ROOMS_1_a.XML", dt.datetime(2026, 1, 1), body.removesuffix("<!--" + seen(104)))], "path string, modified timestamp, body string")
    assert sorted(int(r.attrs["ID"]) for r in ingest.scanned_records(table).collect()) == list(range(43))
