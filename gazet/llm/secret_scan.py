"""Secrets left in texts: passwords, access keys and tokens, found by rules.

A rule is a regular expression. What every match must hold is worked out from the
expression itself, as alternatives of trigrams (three bytes in a row, ASCII letters in lower case).
Each batch of texts gets an inverted index of the trigrams that the rules ask for; a rule's
alternatives are met by intersecting and uniting postings, and only those texts are
searched. Rules without such trigrams, as for long hexadecimal numbers, search every text.

Defined results: NULL and empty texts hold nothing; matches of one rule don't overlap, those
of different rules may; a match whose secret is shorter than the rule's ``least`` counts for
nothing, but its characters are taken; repeated rows are scanned each; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classes of at most so many characters are spelled out; a rule keeps at most so many alternatives.
FEW_CHARACTERS, ALTERNATIVES = 8, 256
# Bytes of text that are indexed together.
SEGMENT_BYTES = 4 << 20
FINDS = "array<struct<kind:string,start:int,stop:int>>"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass(frozen=True)
class Rule:
    """``group`` is the part of a match that is the secret; it has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, self.flags)

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.ignore_case else 0)


ASSIGNED = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]+", least=16)
HEX_KEY = Rule("hex", "[0-9a-f]{32,}")
# Key formats that their issuers document.
RULES = (
    ASSIGNED,
    ACCESS_KEY,
    HEX_KEY,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[0-9A-Za-z_-]{35}"),
    Rule("stripe", "[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("jwt", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("url", r"://[^\s:/@]{1,64}:([^\s/@]{3,64})@", 1),
)

# What a partly read expression needs: trigrams seen so far, and the last two bytes if they are certain.
Needs = frozenset[tuple[frozenset[bytes], bytes]]


def _then(before: Needs, text: bytes) -> Needs:
    found = set()
    for trigrams, tail in before:
        run = tail + text.translate(LOWER)
        found.add((trigrams | {run[n:n + 3] for n in range(len(run) - 2)}, run[-2:]))
    return frozenset(found)


def _anything(before: Needs) -> Needs:
    return frozenset((trigrams, b"") for trigrams, _ in before)


def _few(members: list) -> list[str] | None:
    """The characters of a class, if they are few."""
    found: list[str] = []
    for kind, value in members:
        if kind not in (op.LITERAL, op.RANGE):
            return None
        first, last = value if kind is op.RANGE else (value, value)
        if last - first >= FEW_CHARACTERS:
            return None
        found += map(chr, range(first, last + 1))
    return found if len(found) <= FEW_CHARACTERS else None


def _read(items: Sequence, before: Needs) -> Needs:
    for kind, value in items:
        if len(before) > ALTERNATIVES:
            before = frozenset({(frozenset.intersection(*(trigrams for trigrams, _ in before)), b"")})
        if kind is op.LITERAL:
            before = _then(before, chr(value).encode())
        elif kind is op.IN and (few := _few(value)):
            before = frozenset().union(*(_then(before, c.encode()) for c in few))
        elif kind is op.SUBPATTERN:
            before = _read(value[-1], before)
        elif kind is op.BRANCH:
            before = frozenset().union(*(_read(branch, before) for branch in value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, repeated = value
            after = before
            for _ in range(min(least, 3)):
                after = _read(repeated, after)
            if (least, most) == (0, 1):
                before = after | _read(repeated, before)
            else:
                before = after if least == most <= 3 else _anything(after)
        elif kind is not op.AT:
            before = _anything(before)
    return before


def trigram_alternatives(rule: Rule) -> list[frozenset[bytes]]:
    """Sets of trigrams; every match of ``rule`` holds all of one set. One empty set: nothing is certain."""
    found = {trigrams for trigrams, _ in _read(regex_parser.parse(rule.pattern, rule.flags), frozenset({(frozenset(), b"")}))}
    return [a for a in found if not any(b < a for b in found)]


class Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = [(r.kind, r.compiled(), r.group, r.least, trigram_alternatives(r)) for r in rules]
        trigrams = sorted({t for *_, alternatives in self.rules for a in alternatives for t in a})
        # The number of each trigram that some rule asks for, by its three bytes; 0 for others.
        self.numbers = np.zeros(1 << 24, np.uint16)
        self.numbers[[int.from_bytes(t, "big") for t in trigrams]] = np.arange(1, len(trigrams) + 1)
        self.of = {t: n for n, t in enumerate(trigrams, 1)}

    def postings(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """The places in ``texts`` of those that hold a trigram, for each trigram's number."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        joined, pairs = np.frombuffer(b"\n".join(texts).translate(LOWER), np.uint8), []
        for at in range(0, len(joined), SEGMENT_BYTES):
            own = joined[at:at + SEGMENT_BYTES + 2].astype(np.uint32)
            numbers = self.numbers[own[:-2] << 16 | own[1:-1] << 8 | own[2:]]
            hits = np.flatnonzero(numbers)
            pairs.append(np.unique(numbers[hits].astype(np.int64) * len(texts) + np.searchsorted(ends, hits + at, "right")))
        trigram, text = np.divmod(np.unique(np.concatenate(pairs)), len(texts)) if pairs else np.zeros((2, 0), np.int64)
        edges = np.flatnonzero(np.diff(trigram)) + 1
        return {int(t[0]): own for t, own in zip(np.split(trigram, edges), np.split(text, edges)) if len(t)}

    def candidates(self, alternatives: list[frozenset[bytes]], postings: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Which of ``n`` texts hold all trigrams of an alternative."""
        chosen, nothing = np.zeros(n, bool), np.zeros(0, np.int64)
        for needed in alternatives:
            lists = sorted((postings.get(self.of[t], nothing) for t in needed), key=len)
            own = lists[0] if lists else np.arange(n)
            for other in lists[1:]:
                own = np.intersect1d(own, other, assume_unique=True)
            chosen[own] = True
        return np.flatnonzero(chosen)

    def scan(self, texts: list[str]) -> list[list[dict]]:
        """For each text its finds, by start, then in the order of the rules."""
        postings = self.postings([t.encode() for t in texts])
        found: list[list[dict]] = [[] for _ in texts]
        for kind, pattern, group, least, alternatives in self.rules:
            for n in self.candidates(alternatives, postings, len(texts)).tolist():
                found[n] += [{"kind": kind, "start": m.start(), "stop": m.end()} for m in pattern.finditer(texts[n]) if m.end(group) - m.start(group) >= least]
        return [sorted(f, key=lambda x: x["start"]) for f in found]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``finds`` (rule, first character, end) of every row."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                yield pa.record_batch([some.column(0), pa.array(scanner.scan([t or "" for t in some.column(1).to_pylist()]), kind)], ["doc", "finds"])

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, finds {FINDS}")
