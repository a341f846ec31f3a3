"""Searches and addresses of one made-up town, its queries and its update files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gazet.plans import addresses, search
from gazet.operators.documents import search_documents

QUERIES = {
    1: "Ржев Садовая 40а", 2: "rzhev SADOVAYA 5", 3: "Ржев Садвоая 5", 4: '"Садвоая" 5', 5: None, 6: "Садвоая -5", 7: "ржев адовая 40а or Лсная 5", 8: "Ржев Лесная 5",
    9: "Садовая -Ржев or -Садовая", 10: "Ржв Леная",
}
PATHS = {10: [10], 20: [10, 20], 30: [10, 20, 30], 31: [10, 20, 31], 40: [10, 20, 30, 40], 41: [10, 20, 30, 41], 42: [10, 20, 31, 42], 99: [10, 98, 99]}
HOUSE = ('<HOUSE ID="{0}" OBJECTID="{1}" OBJECTGUID="g" CHANGEID="1" HOUSENUM="{2}" HOUSETYPE="1" OPERTYPEID="10" UPDATEDATE="{3}" STARTDATE="2026-01-01" '
         'ENDDATE="2079-06-06" ISACTUAL="1" ISACTIVE="1">{4}</HOUSE>')
ITEM = ('<ITEM ID="{0}" OBJECTID="{1}" CHANGEID="1" REGIONCODE="{3}" UPDATEDATE="{4}" STARTDATE="2026-01-01" ENDDATE="2079-06-06" ISACTIVE="{5}" PATH="{2}"/>')
PARAM = '<PARAM {0} TYPEID="{1}" {2} VALUE="{3}"/>'


def params(*rows):
    return "".join(PARAM.format(f'OBJECTID="{o}"' if o else "", t, f'UPDATEDATE="{d}"', v) for o, t, d, v in rows)


FILES = {
    "d/1/AS_HOUSES_1.XML": HOUSE.format(900, 41, "7", "2026-02-01", PARAM.format("", 5, "", "222222") + PARAM.format("", 6, "", "no code")) + HOUSE.format(901, 43, "9", "2026-02-01", ""),
    "d/1/AS_HOUSES_2.XML": HOUSE.format("x", 42, "8", "2026-03-01", PARAM.format("", 5, "", "bad file")),
    "d/1/AS_HOUSES_PARAMS_1.XML": params((41, 5, "2026-01-09", "111111"), (40, 5, "2026-01-09", "b"), (40, 5, "2026-01-09", "a"), (None, 5, "2026-01-09", "x"), (42, 5, "09.01.2026", "x"), (77, 5, "2026-01-09", "7")),
    "d/1/AS_ADM_HIERARCHY_1.XML": ITEM.format(902, 43, "10.20.31.43", "5", "2026-02-01", 1),
    "d/1/AS_MUN_HIERARCHY_1.XML": ITEM.format(1, 41, "10.41", "5", "2026-02-01", 1) + ITEM.format(2, 41, "20.41", "5", "2026-03-01", 1) + ITEM.format(3, 41, "41", "5", "2026-04-01", 0) + ITEM.format(4, 50, "20", "5", "2026-04-01", 1),
    "d/1/AS_MUN_HIERARCHY_2.XML": ITEM.format(5, 42, "10.42", "05", "2026-02-01", 1),
}


@pytest.fixture(scope="module")
def town(spark, write_registry, tmp_path_factory):
    folder = write_registry(
        str(tmp_path_factory.mktemp("town")),
        addressobjecttype=[{"id_": n, "name": name, "shortname": short, "level": level} for n, name, short, level in ((1, "Область", "обл", 1), (2, "Город", "г", 5), (3, "Улица", "ул", 8))],
        housetype=[{"name": "Дом"}], paramtype=[{"id_": 5, "code": "PostIndex"}, {"id_": 6, "code": "Other"}],
        object=[{"id_": n, "objectid": n, "name": name, "typename": short, "level": level} for n, name, short, level in (
            (10, "Тверская", "обл", "1"), (20, "Ржев", "г", "5"), (30, "Садовая", "ул", "8"), (31, "Лесная", "ул.", "8"))],
        house=[{"id_": n, "objectid": n, "housenum": number, "housetype": 1} for n, number in ((40, "40а"), (41, "5"), (42, "5"))],
        item_adm=[{"id_": n, "objectid": n, "regioncode": "69", "path": path} for n, path in PATHS.items()],
    )
    now = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(n, now, text) for n, text in QUERIES.items()], "query_id long, asked_at timestamp, text string").write.parquet(f"{folder}/address_queries.parquet")
    spark.createDataFrame([(path, now, f"<R>{body}</R>") for path, body in FILES.items()], "path string, modified timestamp, body string").write.parquet(f"{folder}/registry_files.parquet")
    return folder


def test_queries_with_typing_mistakes(spark, town):
    found = {}
    for r in search.search_typo_tolerant_job(spark, town).orderBy("query_id", "pos").collect():
        found.setdefault(r.query_id, []).append((r.objectid, r.corrected))
    assert found == {
        1: [(30, 0), (40, 0), (41, 0)],  # the ordinary index has no 40а
        2: [(41, 0)], 3: [(41, 1)], 6: [(30, 1), (40, 1)], 7: [(41, 1), (42, 1), (30, 1), (40, 1)], 8: [(42, 0)], 9: [(10, 0), (99, 0), (20, 0), (31, 0), (42, 0)], 10: [(31, 2), (42, 2)],
    }


def test_structured_addresses(spark, town):
    found = {r.query_id: r for r in search.structured_addresses_job(spark, town).collect()}
    assert len(found) == len(QUERIES) and found[5].objectid is None and found[5].address is None
    assert found[1].objectid == 40
    assert [tuple(p) for p in found[1].address] == [(10, "1", "область", "Тверская"), (20, "5", "город", "Ржев"), (30, "8", "улица", "Садовая"), (40, "house", "дом", "40а")]
    # A street type that no dictionary knows.
    assert (found[8].objectid, tuple(found[8].address[2])) == (42, (31, "8", None, "Лесная"))


def test_postcodes(spark, town):
    # The house's own record, delivered later, beats the file of parameters; house 77 has no address.
    assert sorted(map(tuple, addresses.postal_addresses_job(spark, town).collect())) == [
        (40, "a", "область Тверская, город Ржев, улица Садовая, дом 40а"), (41, "222222", "область Тверская, город Ржев, улица Садовая, дом 7"), (77, "7", None)]


def test_municipal_hierarchy(spark, town, tmp_path):
    out = str(tmp_path / "out")
    assert sorted(map(tuple, addresses.municipal_addresses_job(spark, town, out).collect())) == [
        (41, "город Ржев, дом 7", "область Тверская, город Ржев, улица Садовая, дом 7"), (50, "город Ржев", None)]
    assert [r.reasons for r in addresses.RegistryStore(spark, out).quarantine().read().collect()] == [["region"]]


def test_quality_counts_places(spark, town):
    (region,) = search.search_quality_job(spark, town).collect()
    index = search.stored_index(spark, town)
    texts = index.docs.where("fulladdress != ''").select(F.col("fulladdress").alias("text"), F.col("objectid").alias("own")).distinct()
    best = search.S.ranked(index, search.S.query_plans(texts.select("text").distinct())).join(texts, "text").where("objectid = own").groupBy("text", "own").agg(F.min("pos").alias("pos")).collect()
    assert (region.regioncode, region.addresses, region.found, region.first) == ("69", texts.count(), len(best), sum(r.pos == 1 for r in best))
    assert region.mean_reciprocal_rank == pytest.approx(sum(1 / r.pos for r in best) / texts.count())


def test_stored_queries_are_not_sent_to_every_task(spark, town):
    terms = search.query_terms_job(spark, town)
    assert {r.lexeme for r in terms.where("query_id = 8").collect()} == {"ржев", "лесн", "5"}
    last_join = next(line for line in terms._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in last_join


def test_one_search_leaves_the_documents_where_they_are(spark, town):
    found = search.search_all_terms_job(spark, town, "Ржев Садовая")
    assert {r.objectid for r in found.collect()} == {30, 40, 41}
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
