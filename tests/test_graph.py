"""Parent chains and version chains, checked against direct computations on small rows."""

import datetime as dt

from gazet.operators.graph import paths_from_parents, version_chains
from gazet.schemas import TABLES

D = dt.date(2020, 1, 1)


def _hierarchy(spark, rows):
    # (id_, objectid, parentobjid, path, isactive); other columns filled in. Made-up rows.
    full = [(i, o, p, 1, "1", None, None, None, None, None, None, None, D, D, D, a, path)
            for i, o, p, path, a in rows]
    return spark.createDataFrame(full, TABLES["item_adm"].schema)


def test_paths_from_parents_statuses(spark):
    rows = [
        (1, 10, None, [10], True),
        (2, 20, 10, [10, 20], True),
        (3, 30, 20, [10, 20, 30], True),
        (4, 31, 20, [10, 31], True),          # stored path skips a level
        (5, 40, 99, [99, 40], True),          # parent has no active row
        (6, 50, 51, [51, 50], True),          # 50 and 51 point at each other
        (7, 51, 50, [50, 51], True),
        (8, 60, 10, [10, 60], False),         # inactive rows are not chosen
        (9, 30, 10, [10, 30], True),          # a later version of 30 wins by id_
        (9, 30, 10, [10, 30], True),          # exact repeat counts once
    ]
    got = {r.objectid: (r.derived, r.status) for r in paths_from_parents(_hierarchy(spark, rows)).collect()}
    assert got == {
        10: ([10], "same"), 20: ([10, 20], "same"), 30: ([10, 30], "same"),
        31: ([10, 20, 31], "differs"), 40: (None, "broken"), 50: (None, "cycle"), 51: (None, "cycle"),
    }


def _brute_chains(rows):
    ids = {r[0] for r in rows}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _, prev, nxt, *_ in rows:
        for other in (prev, nxt):
            if other is not None and other in ids:
                a, b = find(i), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    chains = {}
    for r in rows:
        chains.setdefault(find(r[0]), []).append(r)
    out = {}
    for members in chains.values():
        cid = min(m[0] for m in members)
        latest = max(members, key=lambda m: (m[4], m[0]))[0]
        out[cid] = (min(m[1] for m in members), len({m[1] for m in members}), len({m[0] for m in members}),
                    latest, any(m[5] and m[6] for m in members))
    return out


def test_version_chains_match_union_find(spark, data_dir):
    houses = spark.read.parquet(f"{data_dir}/odd/houses.parquet")
    rows = [tuple(r) for r in houses.select("id_", "objectid", "previd", "nextid", "updatedate", "isactive",
                                            "isactual").distinct().collect()]
    got = {r.chain_id: (r.objectid, r.objects, r.versions, r.latest_id, r.current)
           for r in version_chains(houses, "house").collect()}
    assert got == _brute_chains(rows)
