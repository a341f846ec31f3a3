"""Addresses through time against a replay day by day."""

import datetime as dt
import random

from gazet.operators.history import address_history
from gazet.sources.tables import Registry

FIRST = dt.date(2026, 1, 1)


def in_force(rows, day):
    """The row that counts on ``day``."""
    begun = [r for r in rows if r["startdate"] <= day]
    start = max(r["startdate"] for r in begun) if begun else min(r["startdate"] for r in rows)
    return max((r for r in rows if r["startdate"] == start), key=lambda r: (r["updatedate"], r["id_"]))


def test_replay_of_random_changes(spark, write_registry, tmp_path):
    rng = random.Random(0)
    day = lambda: FIRST + dt.timedelta(rng.randrange(40))
    ids = iter(range(1, 1000))
    own = lambda n: {"id_": next(ids), "objectid": n, "startdate": day(), "updatedate": day(), "isactive": rng.random() < 0.5, "isactual": rng.random() < 0.5}
    objects = [own(rng.randrange(6)) | {"name": rng.choice("АБВ"), "typename": rng.choice(["г", "г", "?"]), "level": "5"} for _ in range(25)]
    # Some ids are objects and houses; the object counts.
    houses = [own(rng.randrange(4, 14)) | {"housenum": rng.choice([None, "1", "2"]), "housetype": rng.choice([1, 1, 9])} for _ in range(30)]
    items = [own(rng.randrange(14)) for _ in range(40)]
    items = [{k: v for k, v in i.items() if k != "isactual"} | {"path": rng.choice([None, [], *([rng.randrange(16) for _ in range(3)] + [i["objectid"]] for _ in range(4))])} for i in items]
    folder = write_registry(
        str(tmp_path / "r"), addressobjecttype=[{"id_": 1, "name": "Город", "shortname": "г", "level": 5}], housetype=[{"id_": 1, "name": "Дом"}],
        object=[*objects, objects[3]], house=houses, item_adm=[*items, items[5]])

    def label(n, today):
        rows = [r for r in objects if r["objectid"] == n]
        if rows:
            row = in_force(rows, today)
            return f"город {row['name']}" if row["typename"] == "г" else None
        rows = [r for r in houses if r["objectid"] == n]
        row = in_force(rows, today) if rows else {"housetype": 9}
        return " ".join(["дом", *filter(None, [row["housenum"]])]) if row["housetype"] == 1 else None

    want = []
    for n in range(14):
        rows = [i for i in items if i["objectid"] == n and i["path"] is not None]
        before = None
        for k in range(60):
            today = FIRST + dt.timedelta(k)
            if rows and today >= min(r["startdate"] for r in rows):
                address = ", ".join(filter(None, (label(e, today) for e in in_force(rows, today)["path"])))
                if address != before:
                    want.append((n, today, address))
                before = address
    assert len(want) > 40
    assert sorted(map(tuple, address_history(Registry.from_folder(spark, folder)).collect())) == sorted(want)
