"""License notices in texts, with the share of the notice that matches and where it stands.

Each notice is a template. Windows of words are hashed and the least hash of every few in a
row is kept (winnowing); these fingerprints form an inverted index. A document's windows
that the index knows name candidates: a template and the place where it would start. There
the words are aligned within a narrow band, so changed, missing and added words are borne,
but not if they are ``telling``: a find holds the same of these words as its template.

Defined results: NULL and empty texts hold nothing; a template that is NULL or shorter than
a window is never found; of overlapping finds the one with more matching words stays, then
the earlier, then the template that comes first; repeated documents are reported each;
other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazet.llm.known_words import KnownWords, lookup, windows

STRETCH = re.compile(r"\S+")
FINDS = "array<struct<license:string,coverage:double,start:int,stop:int>>"


def winnowed(keys: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least of each ``span`` keys in a row, the last one of equals."""
    if len(keys) <= span:
        return np.flatnonzero(keys == keys.min())[-1:] if len(keys) else np.zeros(0, np.int64)
    groups = np.lib.stride_tricks.sliding_window_view(keys, span)[:, ::-1]
    return np.unique(np.arange(len(groups)) + span - 1 - groups.argmin(1))


def aligned(template: np.ndarray, words: np.ndarray, band: int) -> tuple[int, int, int]:
    """Most template words that match in order, and the first and last place of them in ``words``.

    Template word n may stand at n to n + 2 * ``band``.
    """
    width = 2 * band + 1
    # (matches, -first, last): of equal alignments the one that starts latest and ends first.
    best = [(0, 0, 0)] * (width + 1)
    for n, word in enumerate(template.tolist()):
        row, left = [], (0, 0, 0)
        for k in range(width):
            at = n + k
            if at < len(words) and words[at] == word:
                matches, first, _ = best[k]
                here = (matches + 1, first if matches else -at, -at)
            else:
                here = (0, 0, 0)
            # best[k] ends before this place; best[k + 1], at it, is the template word left out.
            left = max(here, left, best[k + 1])
            row.append(left)
        best = [*row, (0, 0, 0)]
    matches, first, last = max(best)
    return matches, -first, -last


class Templates:
    def __init__(self, notices: list[tuple[str, str]], window: int, span: int, band: int, telling: Sequence[str] = ()):
        self.names, self.window, self.band = [n for n, _ in notices], window, band
        self.known = KnownWords([t for _, t in notices])
        self.words = [self.known.words(t)[0] for _, t in notices]
        self.telling = np.array([self.known.numbers[w] for w in telling if w in self.known.numbers], np.int64)
        self.told = [np.intersect1d(words, self.telling) for words in self.words]
        self.counts = [np.unique(words, return_counts=True) for words in self.words]
        keys, template, at = [], [], []
        for n, words in enumerate(self.words):
            hashes, places = windows(words, window)
            kept = winnowed(hashes, span)
            keys += hashes[kept].tolist()
            at += places[kept].tolist()
            template += [n] * len(kept)
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.keys, self.template, self.at = np.array(keys, np.uint64)[order], np.array(template, np.int64)[order], np.array(at, np.int64)[order]

    def find(self, text: str, coverage: float) -> list[dict]:
        numbers, stretch = self.known.words(text)
        keys, places = windows(numbers, self.window)
        asked, held = lookup(self.keys, keys)
        if not len(asked):
            return []
        # Each start is tried, the one that most fingerprints point at first.
        starts, times = np.unique(np.stack([self.template[held], places[asked] - self.at[held]], 1), axis=0, return_counts=True)
        found, whole = [], []
        for template, start in starts[np.argsort(-times, kind="stable")].tolist():
            if any(template == t and abs(start - s) < len(self.words[t]) for t, s in whole):
                continue  # overlaps a notice found whole
            words, begin = self.words[template], max(start - self.band, 0)
            own = numbers[begin:max(start + len(words) + self.band, 0)]
            if len(own) < coverage * len(words):
                continue
            # No order of the words that stand there can match more than they have in common.
            kinds, needed = self.counts[template]
            there = np.bincount(own[own >= 0], minlength=len(self.known.numbers))[kinds]
            if np.minimum(there, needed).sum() < coverage * len(words):
                continue
            # A notice cut off by the text's start keeps its place in the band.
            part = np.concatenate((np.full(begin - start + self.band, -3), own))
            matches, first, last = aligned(words, part, self.band)
            shift = start - self.band
            if matches >= coverage * len(words) and np.array_equal(np.intersect1d(numbers[first + shift:last + shift + 1], self.telling), self.told[template]):
                if matches == len(words):
                    whole.append((template, start))
                found.append((-matches, first + shift, template, last + shift, matches / len(words)))
        chosen = []
        for _, first, template, last, share in sorted(found):
            if all(last < a or first > b for a, b, *_ in chosen):
                chosen.append((first, last, template, share))
        spans = [m.span() for m in STRETCH.finditer(text)] if chosen else []
        return [{"license": self.names[t], "coverage": share, "start": spans[stretch[a]][0], "stop": spans[stretch[b]][1]} for a, b, t, share in sorted(chosen)]


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text",
    coverage: float = 0.8, window: int = 3, span: int = 3, band: int = 4,
    telling: Sequence[str] = (),
) -> DataFrame:
    """``doc`` and ``finds`` (license, matched share, first and last character) of each row that holds a notice."""
    struct = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates([(n, t or "") for n, t in notices], window, span, band, telling)
        for batch in batches:
            finds = [templates.find(t or "", coverage) for t in batch.column(1).to_pylist()]
            some = [n for n, f in enumerate(finds) if f]
            yield pa.record_batch([batch.column(0).take(pa.array(some, pa.int64())), pa.array([finds[n] for n in some], struct)], ["doc", "finds"])

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, finds {FINDS}")
