"""Components and addresses against a plain evaluation of the same registry, row by row."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from gazet.plans import assembly

# In order of priority: table, value, type and type dictionary of each kind.
KINDS = [
    ("addr_objects", "name", "typename", "addr_object_types"),
    ("houses", "housenum", "housetype", "house_types"),
    ("apartments", "number", "aparttype", "apartment_types"),
    ("rooms", "number", "roomtype", "room_types"),
]


def latest(rows, key, order):
    """Of the rows with an equal key, the greatest by the columns ``order``; NULL is least."""
    best = {}
    for row in rows:
        rank = [(row[c] is not None, row[c]) for c in order]
        if key(row) not in best or rank > best[key(row)][0]:
            best[key(row)] = rank, row
    return {k: row for k, (_, row) in best.items()}


def first(values):
    return next((v for v in values if v is not None), None)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def elements(folder):
    """For each hierarchy row: its ids, and (element, label, term, geo) along its path."""
    def read(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    current = []
    for table, value, kind, dictionary in KINDS:
        objects = table == "addr_objects"
        types = latest(read(dictionary), lambda r: (str(r["level"]), r["shortname"]) if objects else r["id_"], ["isactive", "updatedate", "id_"])
        rows = latest([r for r in read(table) if r["isactive"] and r["isactual"]], lambda r: r["objectid"], ["updatedate", "id_"])
        found = {}
        for key, row in rows.items():
            known = types.get((row["level"], row[kind]) if objects else row[kind])
            label = None if known is None else " ".join(x for x in (known["name"].lower(), row[value]) if x is not None)
            found[key] = label, row[value]
        current.append(found)

    def component(element):
        labels, terms = zip(*(found.get(element, (None, None)) for found in current))
        return element, first(labels), first(terms), first(terms[:2])

    return [(r["id_"], r["objectid"], [component(e) for e in r["path"]]) for r in read("adm_hierarchy")]


def test_every_path_element_meets_its_component(spark, folder, elements):
    got = Counter(map(tuple, assembly.resolve_path_job(spark, folder).collect()))
    assert got == Counter((row, own, pos, *part) for row, own, parts in elements for pos, part in enumerate(parts, 1))


@pytest.mark.parametrize("job, column, part, mark", [
    (assembly.full_address_job, "fulladdress", 1, ", "),
    (assembly.search_text_job, "text", 2, " "),
    (assembly.geocoder_address_job, "for_nominatim", 3, " "),
])
def test_addresses_join_what_is_known_in_path_order(spark, folder, elements, job, column, part, mark):
    got = Counter(map(tuple, job(spark, folder).select("hier_id", "objectid", column).collect()))
    assert got == Counter((row, own, mark.join(p[part] for p in parts if p[part] is not None)) for row, own, parts in elements)


def test_a_path_that_rows_share_is_looked_up_once(spark, data_dir):
    plan = assembly.full_address_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Generate posexplode")[1].splitlines()[1]
    assert "Aggregate" in below
