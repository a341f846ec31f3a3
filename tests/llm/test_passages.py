import difflib

import numpy as np
import pytest

from gazet.llm import decontaminate, license_scan
from gazet.llm.known_words import plain, windows
from gazet.llm.license_notices import NOTICES

ITEM = " ".join(f"item{n}" for n in range(40))
FILL = " ".join(f"other{n}" for n in range(60))
MIT = NOTICES[2][1]


def plain_tiling(doc, item, least):
    """Greedy string tiling by comparing all places."""
    marked_doc, marked_item, found = set(), set(), []
    while True:
        best = (least - 1, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in marked_doc and i + n not in marked_item:
                    n += 1
                if n > best[0] or n == best[0] >= least and (d, i) < best[1:]:
                    best = (n, d, i)
        n, d, i = best
        if n < least:
            return sorted(found)
        found.append((d, i, n))
        marked_doc |= set(range(d, d + n))
        marked_item |= set(range(i, i + n))


@pytest.mark.parametrize("seed", range(6))
def test_tiles_agree_with_comparing_all_places(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(0, 3 + seed, 30)
    doc = np.concatenate([rng.permutation(np.array_split(item, 4)[n % 4]) if n == 3 else item[a:a + 12] for n, a in enumerate(rng.integers(0, 20, 6))])
    held = decontaminate.Benchmark([" ".join(f"w{x}" for x in item)], 4)
    words = held.known.words(" ".join(f"w{x}" for x in doc))[0]
    (_, share, found), = held.leaks(" ".join(f"w{x}" for x in doc), 0.0)
    assert sorted(found) == plain_tiling(words.tolist(), held.items[0].tolist(), 4)
    assert share == sum(n for *_, n in found) / 30


@pytest.mark.parametrize("part", [16_000_000, 100])
def test_leaks(spark, monkeypatch, part):
    monkeypatch.setattr(decontaminate, "PART_CHARS", part)
    words = ITEM.split()
    turned = " ".join([*words[20:], "and", *words[:20]])
    rows = [(1, f"{FILL} {ITEM.upper()}. {FILL}"), (2, FILL), (3, turned), (4, " ".join(words[:20])), (5, None), (6, ""), (7, " ".join(words[::-1])),
            (8, (FILL + " ") * 3000 + ITEM), (9, (ITEM + " ") * 2000), (1, ITEM), (None, ITEM)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(0, ITEM), (1, None), (2, ""), (3, "too short"), (4, "four more words that nobody else has written")], "item_id int, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert sorted((str(r.doc), r.item) for r in found) == [("1", 0), ("1", 0), ("3", 0), ("8", 0), ("9", 0), ("None", 0)]
    assert all(r.coverage == 1 for r in found)
    assert decontaminate.find_leaks(docs.limit(0), items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_alignment_agrees_with_the_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.integers(0, 4, 8), rng.integers(0, 4, 8)
        table = np.zeros((9, 9), int)
        for i in range(8):
            for j in range(8):
                table[i + 1, j + 1] = max(table[i, j + 1], table[i + 1, j], table[i, j] + (a[i] == b[j]))
        wide = np.concatenate((np.full(8, -3), b))
        assert license_scan.aligned(a, wide, 8)[0] == table[8, 8]


def test_license_notices(spark):
    changed = MIT.replace("free of charge, ", "").replace("any person", "any other person")
    rows = [(1, f"{FILL}\n{MIT}\n{FILL}"), (2, changed), (3, FILL), (4, None), (5, ""), (6, " - Licensed under\nCC BY-NC 4.0. Released under the MIT License."),
            (7, "x " * 50_000 + "Licensed under the Apache License, Version 2.0."), (8, "the license of the other version"), (8, "released UNDER the mit license"), (None, MIT)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, finds string")
    found = [(r.doc, [tuple(f) for f in r.finds]) for r in license_scan.find_licenses(docs, [*NOTICES, ("none", None)]).collect()]
    by = dict(found)
    assert len(found) == 6 and set(by) == {1, 2, 6, 7, 8, None}
    assert by[1] == [("MIT", 1.0, len(FILL) + 1, len(FILL) + 1 + len(MIT))]
    words = [plain(w) for w in MIT.split()], [plain(w) for w in changed.split()]
    same = sum(m.size for m in difflib.SequenceMatcher(None, *words, autojunk=False).get_matching_blocks())
    assert by[2] == [("MIT", pytest.approx(same / len(words[0])), 0, len(changed))]
    assert [f[:2] for f in by[6]] == [("CC-BY-NC-4.0", 1.0), ("MIT", 1.0)] and by[6][0][2:] == (3, 31)
    assert by[7][0][0] == "Apache-2.0" and by[8] == [("MIT", 1.0, 0, 30)]
    assert license_scan.find_licenses(docs.limit(0), NOTICES).count() == 0


def test_windows_hash_equal_words_equally():
    keys, at = windows(np.array([1, 2, 3, -1, 1, 2, 3, 4]), 3)
    assert at.tolist() == [0, 4, 5] and keys[0] == keys[1] != keys[2]
