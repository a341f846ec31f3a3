"""Mended conversations against a search through all edits; the turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from gazet.llm import conversations
from gazet.llm.conversations import parsed, Span, turn_cells

ALLOWED = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Every choice of edits with up to three insertions in each gap."""
    best = None
    for edits in itertools.product("KRrD", repeat=len(turns)):
        for gaps in itertools.product(("", "u", "a", "ua", "au", "uau", "aua"), repeat=len(turns) + 1):
            cost, audit, roles = 2 * sum(map(len, gaps)), "I" * len(gaps[0]), gaps[0]
            for (role, _), fault, edit, more in zip(turns, faults_of(turns), edits, gaps[1:]):
                if edit != "D":
                    roles += (role[:1] or "-") if edit == "K" else "u" if edit == "R" else "a"
                    cost += (edit != "K") * 2 + (fault == "truncated") + (fault in ("blank", "duplicate")) * 1000
                cost += 3 * (edit == "D")
                audit += edit.upper() + "I" * len(more)
                roles += more
            if ALLOWED.fullmatch(roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def mended(turns, audit):
    found, rest = [], iter(turns)
    for edit in audit:
        role, text = next(rest) if edit != "I" else (None, "")
        if edit != "D":
            last = found[-1][0][0] if found else ""
            found.append((role if edit == "K" else "assistant" if last == "u" else "user", text))
    return found


def conversation(rng, n):
    return [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "cut off", " ", f"{rng.random()}?"])) for _ in range(n)]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_cheapest_edits(n):
    rng = random.Random(n)
    for _ in range(40 if n < 3 else 12):
        turns = conversation(rng, n)
        leaves = [(0, Span(turn_cells(r[:1], f), r[:1], r[:1], 0, 0, 0, 0, None, None, 0)) for (r, _), f in zip(turns, faults_of(turns))]
        (_, span), = parsed(iter(leaves))
        assert min((cost, audit) for p, q, cost, audit in span.cells if p == "0" and q in "03") == cheapest(turns)


def forward(turns):
    """The cheapest edits turn by turn, by the state that they lead to."""
    steps = {("0", "s"): "1", ("0", "u"): "2", ("1", "u"): "2", ("3", "u"): "2", ("2", "a"): "3"}

    def inserting(best):
        for _ in range(3):
            for state, role in steps:
                if role in "ua" and state in best:
                    to, new = steps[state, role], (best[state][0] + 2, best[state][1] + "I")
                    best[to] = min(best.get(to, new), new)
        return best

    best = inserting({"0": (0, "")})
    for (role, _), fault in zip(turns, faults_of(turns)):
        after = {s: (c + 3, a + "D") for s, (c, a) in best.items()}
        for (state, taken), to in steps.items():
            if state in best and fault in ("", "truncated") and (taken == role[:1] or taken in "ua"):
                cost, audit = best[state]
                new = (cost + (fault != "") + 2 * (taken != role[:1]), audit + ("K" if taken == role[:1] else "R"))
                after[to] = min(after.get(to, new), new)
        best = inserting(after)
    return min(best[s] for s in "03" if s in best)


def test_whole_tables(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", 16)
    rng, rows = random.Random(0), []
    sizes = [*range(1, 12), 500, 0]
    for conv, n in enumerate(sizes):
        numbers = sorted(rng.sample(range(2 * n + 5), n))
        rows += [(conv, t, role, text, "x") for t, (role, text) in zip(numbers, conversation(rng, n))]
    twice = rows[20]
    rows += [twice, (2, None, "user", "Without a number.", ""), (20, None, None, None, ""), (None, 1, "user", "Of no conversation", "")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(n,) for n in [*range(len(sizes)), 20, None, 5]], "x long")
    got = {r.conv_id: r for r in conversations.repair_report(frame, ids).collect()}
    assert len(got) == len(sizes) + 2
    for conv, r in got.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv), key=lambda x: (x[0] is not None, x[0], x[1], hashlib.md5(x[2].encode()).hexdigest()))
        turns, numbers = [x[1:] for x in own], {x[0] for x in own} - {None}
        faults, initials = faults_of(turns), [r[:1] for r, _ in turns]
        cost, audit = forward(turns)
        lines = "\n".join(f"{role}:{text}" for role, text in mended(turns, audit))
        assert tuple(r)[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repairs(none).count() == 0
    only, = conversations.repair_report(none, spark.createDataFrame([(1,)], "c long")).collect()
    assert tuple(only) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_report(none, none.select("conv_id")).where(F.lit(True)).count() == 0
