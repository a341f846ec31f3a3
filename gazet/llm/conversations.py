"""Conversations mended so that turns alternate: an optional system turn, then user and assistant in pairs.

What may stand in a conversation is a weighted grammar in Chomsky normal form. Its states are
``0`` (nothing yet), ``1`` (after the system turn), ``2`` (after a user turn) and ``3`` (after an
assistant turn). A symbol ``pq`` derives turns that lead from state p to q::

    pq -> pr rq       01 -> system       02, 12, 32 -> user       23 -> assistant

A mended conversation is empty or a ``03``. Turns may be kept (K), given the role of user or
assistant (R), deleted (D) or inserted with empty text (I). A span of turns has a cell for each
symbol: the least cost and, among equals, the first audit in ASCII order, the edits' letters in a
row. Every cell is closed under insertion. Spans are combined bottom-up by their length; as the
symbols name both ends of every way through a span, one split of it covers them all.

A conversation may be of any length: spans of up to ``STRETCH`` turn numbers are parsed by
different tasks, then combined, and texts only pass through once, in order.

Defined results: a NULL text or role is an empty one; turns without a number come first; rows that
share a turn number stand by role, then by a hash of their text; a NULL id is an id; empty
tables give empty results; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 1024
RULES = {"s": ("01",), "u": ("02", "12", "32"), "a": ("23",)}
DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1
NEIGHBOURS = {"su", "ua", "au"}
SPACES = r"\x20\x09-\x0D"
# (from, to, cost, audit) of each symbol that derives a span.
Cells = tuple[tuple[str, str, int, str], ...]


@lru_cache(1 << 14)
def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two spans in a row."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for p, r, cost, audit in left:
        for start, q, more, rest in right:
            if r == start:
                new = (cost + more, audit + rest)
                best[p, q] = min(best.get((p, q), new), new)
    return tuple((p, q, *cell) for (p, q), cell in sorted(best.items()))


def _insertions() -> Cells:
    """The cells of no turn at all: nothing, or turns put in."""
    none = [(p, p, 0, "") for p in "0123"]
    one = [(p, q, INSERT, "I") for role in "ua" for p, q in RULES[role]]
    return combined(tuple(none + one), tuple(none + one))


INSERTIONS = _insertions()


@lru_cache
def turn_cells(role: str, fault: str) -> Cells:
    """The cells of one turn with the initial ``role``; ``fault`` is blank, duplicate, truncated or empty."""
    edits = [(p, p, DELETE, "D") for p in "0123"]
    if fault in ("", "truncated"):
        extra = UNFINISHED if fault else 0
        edits += [(p, q, extra, "K") for p, q in RULES.get(role, ())]
        edits += [(p, q, REROLE + extra, "R") for other in "ua" if other != role for p, q in RULES[other]]
    return combined(combined(INSERTIONS, tuple(edits)), INSERTIONS)


class Span(NamedTuple):
    """Turns in a row: their cells, outer roles, counts, and the turn numbers they use."""
    cells: Cells
    first: str
    last: str
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    low: int | None
    high: int | None
    numbers: int


def one_turn(row: dict) -> Span:
    turn, fault = row["turn"], row["fault"]
    counts = (int(fault == kind) for kind in ("blank", "duplicate", "truncated"))
    return Span(turn_cells(row["role"], fault), row["role"], row["role"], *counts, 0, turn, turn, int(turn is not None))


def joined(a: Span, b: Span) -> Span:
    # Turns are in order of their numbers, so only neighbours share one; those without a number come first.
    low, shared = b.low if a.low is None else a.low, a.high is not None and a.high == b.low
    return Span(
        combined(a.cells, b.cells), a.first, b.last, a.blank + b.blank, a.duplicate + b.duplicate, a.truncated + b.truncated,
        a.illegal + b.illegal + (a.last + b.first not in NEIGHBOURS), low, b.high, a.numbers + b.numbers - shared,
    )


def parsed(rows: Iterator[tuple[tuple, Span]]) -> Iterator[tuple[tuple, Span]]:
    """One span for each run of equal keys; spans of equal length are joined first."""
    key, held = None, []
    for own, span in rows:
        if held and own != key:
            yield key, reduce(lambda b, a: joined(a, b), [s for _, s in reversed(held)])
            held = []
        key, length = own, 1
        while held and held[-1][0] == length:
            length, span = 2 * length, joined(held.pop()[1], span)
        held.append((length, span))
    if held:
        yield key, reduce(lambda b, a: joined(a, b), [s for _, s in reversed(held)])


def _type(docs: DataFrame, column: str) -> str:
    return docs.schema[column].dataType.simpleString()


CELLS = "array<struct<start:string,end:string,cost:bigint,audit:string>>"
COUNTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint"
SPAN = f"cells {CELLS}, first string, last string, {COUNTS}, low bigint, high bigint, numbers bigint"


def _spans(rows: DataFrame, keys: list[str], leaf: Callable[[dict], Span]) -> DataFrame:
    """A row for each run of equal ``keys`` in sorted partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((tuple(r[k] for k in keys), leaf(r)) for b in batches for r in b.to_pylist())
        some: list[dict] = []
        for key, span in parsed(turns):
            found = dict(zip(keys, key)) | span._asdict()
            some.append(found | {"cells": [dict(zip(("start", "end", "cost", "audit"), c)) for c in span.cells]})
            if len(some) == 1000:
                yield pa.RecordBatch.from_pylist(some, schema)
                some = []
        yield pa.RecordBatch.from_pylist(some, schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ddl = ", ".join([*(f"{k} {_type(rows, k)}" for k in keys), SPAN])
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return rows.mapInArrow(run, ddl)


def _stored_span(row: dict) -> Span:
    cells = tuple((c["start"], c["end"], c["cost"], c["audit"]) for c in row["cells"])
    return Span(cells, *(row[f] for f in Span._fields[1:]))


def _turns(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return rows.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), plain(role).alias("role"), plain(text).alias("text"), F.md5(plain(text)).alias("hash"))


def repairs(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """For each conversation ``conv``, its faults and the cheapest edits: ``gaps, blank, duplicate, truncated, illegal, cost, audit``.

    A turn's first fault counts: blank, duplicate (role and text stood earlier), truncated (no
    full stop, question or exclamation mark at the end). Blank and repeated turns are always
    deleted. ``gaps`` are turn numbers left out, ``illegal`` neighbours that the grammar forbids.
    """
    last = F.regexp_extract("text", f"([^{SPACES}])[{SPACES}]*\\z", 1)
    marked = _turns(rows, conv_col, turn_col, role_col, text_col).select("conv", "turn", "role", "hash", last.alias("last"))
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "hash").orderBy("turn"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated").otherwise("")
    faults = marked.withColumn("copy", earlier).select(
        "conv", F.floor(F.col("turn") / STRETCH).alias("stretch"), "turn", F.substring("role", 1, 1).alias("role"), fault.alias("fault"), F.col("role").alias("whole"), "hash", "copy")
    order = ["conv", "stretch", "turn", "whole", "hash", "copy"]
    dealt = faults.repartition("conv", "stretch").sortWithinPartitions(*order).select("conv", "stretch", "turn", "role", "fault")
    stretches = _spans(dealt, ["conv", "stretch"], one_turn)
    whole = _spans(stretches.repartition("conv").sortWithinPartitions("conv", "stretch"), ["conv"], _stored_span)
    ends = F.array_min(F.transform(F.filter("cells", lambda c: (c["start"] == "0") & c["end"].isin("0", "3")), lambda c: F.struct(c["cost"], c["audit"])))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0))
    return whole.select("conv", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", ends.alias("best")).select("*", "best.cost", "best.audit").drop("best")


def mended(turns: Iterator[tuple], audit_of: Callable[[tuple], str | None]) -> Iterator[tuple]:
    """``(conversation, place, role, text)`` of the turns that the edits leave; a conversation's audit comes before its turns."""
    conv, audit, at, place, last = None, "", 0, 0, ""

    def put(role: str | None, text: str) -> tuple:
        nonlocal place, last
        role = role or ("assistant" if last == "u" else "user")
        place, last = place + 1, role[:1]
        return conv, place, role, text

    def inserted() -> Iterator[tuple]:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            at += 1
            yield put(None, "")

    for row in turns:
        new = audit_of(row)
        if new is not None:
            yield from inserted()
            conv, audit, at, place, last = row[0], new, 0, 0, ""
            continue
        yield from inserted()
        edit = audit[at]
        at += 1
        if edit != "D":
            yield put(row[1] if edit == "K" else None, row[2])
    yield from inserted()


def apply_repairs(rows: DataFrame, found: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The mended conversations, turn by turn: ``conv, place`` (from 1), ``role, text``.

    ``found`` are the ``repairs`` of the same rows. A partition holds whole conversations, in order.
    """
    names = ["conv", "place", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        types, some, size = [kind, pa.int64(), pa.string(), pa.string()], [], 0
        for turn in mended(rows, lambda r: r[3]):
            some.append(turn)
            size += len(turn[3])
            if len(some) == 1000 or size > 4 << 20:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names)
                some, size = [], 0
        if some:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(rows.schema[conv_col].dataType)
    turns = _turns(rows, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(found.select("conv", "audit"), allowMissingColumns=True)
    dealt = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "hash").select("conv", "role", "text", "audit")
    return dealt.mapInArrow(run, f"conv {_type(rows, conv_col)}, place long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """``conv`` and the SHA-256 of its ``role:text`` lines, for turns as ``apply_repairs`` returns them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, own = None, None
        for batch in batches:
            done = []
            for name, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if own:
                        done.append((conv, own.hexdigest()))
                    conv, own = name, hashlib.sha256()
                own.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield pa.record_batch([pa.array([c for c, _ in done], batch.schema.types[0]), pa.array([d for _, d in done], pa.string())], ["conv", "sha256"])
        if own:
            yield pa.record_batch([pa.array([conv], batch.schema.types[0]), pa.array([own.hexdigest()])], ["conv", "sha256"])

    return turns.mapInArrow(run, f"conv {_type(turns, 'conv')}, sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each id in ``conversations`` (one column): its ``repairs`` in ``rows`` and a digest of what they leave; zeros if it has no rows."""
    found = repairs(rows).checkpoint()
    prints = digests(apply_repairs(rows, found))
    conv = F.col("conv")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    ids = conversations.toDF("id").distinct()
    report = found.join(prints.withColumnRenamed("conv", "own"), conv.eqNullSafe(F.col("own")), "left")
    return ids.join(report, F.col("id").eqNullSafe(conv), "left").select(
        F.col("id").alias("conv_id"), *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
