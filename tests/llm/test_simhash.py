import re

import numpy as np
import pytest
import xxhash

from gazet.llm import simhash


def plain_fingerprint(text, size=4):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n:n + size]) for n in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, linked):
    """Smallest member reachable from each node, by trying all pairs again and again."""
    least = list(range(len(nodes)))
    for _ in nodes:
        for a in range(len(nodes)):
            for b in range(a):
                if linked(nodes[a], nodes[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a B c D", "É é\xa0x \x85 y\tz", "w%d " * 9, " ".join(map(str, range(70_000)))])
def test_fingerprint(text):
    if text and len(text) > 1000:
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(map(str, range(n, n + 4))), 42) for n in range(69_997)], np.uint64)
        want = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
        assert simhash.fingerprint(text, 4) == want
    else:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("block", [16_384, 3])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 1 << 64, 20, np.uint64)]
    for _ in range(60):  # chains of fingerprints that differ in up to six bits
        prints.append(prints[rng.integers(len(prints))] ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 7))}))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = {frozenset((r.a, r.b)) for r in simhash.near_links(frame, 4).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    assert all(near(*pair) for pair in links)
    assert classes(prints, lambda a, b: frozenset((a, b)) in links) == classes(prints, near)


def test_components_and_odd_rows(spark):
    base = " ".join(f"word{n}" for n in range(400))
    rows = [(7, base, "x"), (3, base + " tail", None), (9, base.upper(), None), (9, base.upper(), None), (5, "quite another text of its own", None),
            (11, None, None), (12, "", None), (None, base, None), (None, "no id and no copy at all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {(r.doc, r.component) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(7, 3), (3, 3), (9, 3), (5, 5), (11, 11), (12, 11), (None, 3), (None, None)}
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["11", "3", "5", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
