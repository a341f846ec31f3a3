"""Documents that hold passages of a benchmark, also cut up and in another order.

Greedy string tiling: windows of ``seed_words`` words that a document shares with a test
item, found by a running hash, are its seeds. Seeds in a row are a match. The longest match
whose words are all free becomes a tile and takes its words on both sides, again and
again, until no match of ``seed_words`` words is left. An item is leaked if tiles cover at
least ``coverage`` of its words.

The benchmark goes to every task in parts of a bounded size; a larger benchmark takes more
passes over the documents. Defined results: NULL and empty texts and items match nothing, nor
do items of fewer words than a seed; items that share an id are matched each; repeated
documents are reported each; other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gazet.llm.known_words import KnownWords, lookup, windows
from gazet.llm.rows import keep_rows

# Characters of test items that one pass takes to every task.
PART_CHARS = 16_000_000


def tiles(doc: np.ndarray, item: np.ndarray, at_doc: np.ndarray, at_item: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Tiles (start in document, start in item, words), from seeds given by their starts."""
    order = np.lexsort((at_doc, at_item - at_doc))
    at_doc, at_item = at_doc[order], at_item[order]
    breaks = np.flatnonzero((np.diff(at_doc) != 1) | (np.diff(at_item) != 1)) + 1
    edges = np.concatenate(([0], breaks, [len(at_doc)]))
    matches = [(-(int(b - a) + seed_words - 1), int(at_doc[a]), int(at_item[a])) for a, b in zip(edges[:-1], edges[1:])]
    heapq.heapify(matches)
    free_doc, free_item, found = np.ones(len(doc), bool), np.ones(len(item), bool), []
    while matches and free_item.any():
        length, d, i = heapq.heappop(matches)
        free = free_doc[d:d - length] & free_item[i:i - length]
        if free.all():
            found.append((d, i, -length))
            free_doc[d:d - length] = free_item[i:i - length] = False
            continue
        # What is still free of a match goes back in the queue.
        changes = np.flatnonzero(np.diff(np.concatenate(([0], free, [0]))))
        for a, b in zip(changes[::2].tolist(), changes[1::2].tolist()):
            if b - a >= seed_words:
                heapq.heappush(matches, (a - b, d + a, i + a))
    return found


class Benchmark:
    def __init__(self, texts: list[str], seed_words: int):
        self.seed_words, self.known = seed_words, KnownWords(texts)
        self.items = [self.known.words(t)[0] for t in texts]
        seeds = [windows(item, seed_words) for item in self.items]
        keys = np.concatenate([k for k, _ in seeds] or [np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(seeds)), [len(k) for k, _ in seeds])[order]
        self.at = np.concatenate([a for _, a in seeds] or [np.zeros(0, np.int64)])[order]

    def leaks(self, text: str, coverage: float) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
        """Items (number, covered share, tiles) that the text covers."""
        doc, _ = self.known.words(text)
        keys, at = windows(doc, self.seed_words)
        asked, held = lookup(self.keys, keys)
        found = []
        for item in np.unique(self.item[held]).tolist():
            own, words = self.item[held] == item, self.items[item]
            at_doc, at_item = at[asked[own]], self.at[held[own]]
            if len(np.unique(at_item)) * self.seed_words < coverage * len(words):
                continue  # even apart from each other, the seeds can't cover enough
            parts = tiles(doc, words, at_doc, at_item, self.seed_words)
            share = sum(length for *_, length in parts) / len(words)
            if share >= coverage:
                found.append((item, share, parts))
        return found


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    """Test items (``item``, ``text``) in parts of about ``PART_CHARS``; one part if there are none."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    for n in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == n).orderBy("item", "text").collect()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    seed_words: int = 5, coverage: float = 0.6,
) -> DataFrame:
    """``doc``, ``item``, ``coverage`` and ``tiles`` (starts in words, lengths) of each leaked item in each document."""
    doc_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"doc {doc_type.simpleString()}, item {item_type.simpleString()}, coverage double, tiles array<struct<at_doc:int,at_item:int,words:int>>"
    tile = pa.list_(pa.struct([("at_doc", pa.int32()), ("at_item", pa.int32()), ("words", pa.int32())]))

    def scan(names: list, texts: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = Benchmark(texts, seed_words)
            for batch in batches:
                rows = [(n, *leak) for n, t in enumerate(batch.column(1).to_pylist()) for leak in held.leaks(t or "", coverage)]
                yield pa.record_batch([
                    batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([names[r[1]] for r in rows], to_arrow_type(item_type)),
                    pa.array([r[2] for r in rows], pa.float64()),
                    pa.array([[dict(zip(("at_doc", "at_item", "words"), t)) for t in r[3]] for r in rows], tile)], ["doc", "item", "coverage", "tiles"])

        return docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)

    found = None
    for part in _parts(benchmark, item_col, item_text_col):
        leaks = scan([r["item"] for r in part], [r["text"] for r in part])
        found = leaks if found is None else found.union(leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", seed_words: int = 5, coverage: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no leaked item."""
    for part in _parts(benchmark, item_text_col, item_text_col):
        texts = [r["text"] for r in part]

        def start(texts: list[str] = texts):
            held = Benchmark(texts, seed_words)
            return lambda rows: np.array([not held.leaks(t or "", coverage) for t in rows], bool)

        docs = keep_rows(docs, text_col, start)
    return docs
