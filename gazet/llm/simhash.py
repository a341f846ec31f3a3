"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is seen as 32 two-bit segments; the counts of set bits in them
are a point in a grid. Fingerprints that differ in at most ``max_bits`` bits lie within
that Manhattan distance, so of ``max_bits + 3`` groups of segments at least three agree
exactly. Each point is entered once for every choice of three groups, points of one grid
cell are compared bit by bit, and a spanning forest of the true links leaves the cell.

Defined results: white space is ``[\\x20\\x09-\\x0D]``; a text of fewer words than a
shingle is one shingle; NULL, empty and blank texts have fingerprint zero, which links
like any other; rows of one id count as one document each and meet in its component; rows
with a NULL id get a component only through linked rows that have one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazet.llm.components import connected_components

SEED = 42
# Cells of more fingerprints than this are compared block by block, in many tasks.
BLOCK = 16_384


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits that are set in over half of the XXH64 hashes of a text's shingles."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    ends = ends[-last - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, last + 1, 65_536):
        spans = zip(starts[at:min(at + 65_536, last + 1)].tolist(), ends[at:at + 65_536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last + 1, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc`` and ``print`` (the fingerprint's 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "print"])

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, print long")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A forest of pairs (positions) within ``max_bits`` bits that connects all that such pairs connect."""
    links, left = [], np.arange(len(prints))
    while len(left):
        found, left = [int(left[0])], left[1:]
        while found and len(left):
            at = found.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached = left[near].tolist()
            links += [(at, x) for x in reached]
            found += reached
            left = left[~near]
    return links


def _cell_links(max_bits: int):
    """Links of each run of equal ``cell``; a run may go on over batches."""
    def links(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        sizes = np.diff(edges)
        found = []
        pairs = edges[:-1][sizes == 2]  # most cells, at once
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found.append(np.stack([near, near + 1], 1))
        for start, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if pair := spanning_links(prints[start:start + size], max_bits):
                found.append(np.array(pair) + start)
        ends = prints.view(np.int64)[np.concatenate(found)]
        return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column(0).to_numpy(zero_copy_only=False)
            prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            # Rows before the last run are complete; the last one may go on in the next batch.
            whole = len(cells) - int(np.argmax(cells[::-1] != cells[-1])) if cells[0] != cells[-1] else 0
            if whole or (held and held[-1][0][-1] != cells[0]):
                held.append((cells[:whole], prints[:whole]))
                yield links(*map(np.concatenate, zip(*held)))
                held = []
            held.append((cells[whole:], prints[whole:]))
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``print`` within ``max_bits`` bits."""
    even = F.col("print").bitwiseAND(F.lit(0x5555555555555555))
    odd = F.shiftrightunsigned("print", 1).bitwiseAND(F.lit(0x5555555555555555))
    # The count of a segment's set bits, 0 to 2, stands in the segment's own two bits.
    grid = prints.select("print", even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1)).alias("counts"))
    groups = [sum(3 << 2 * s for s in range(32) if s % (max_bits + 3) == g) for g in range(max_bits + 3)]
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = grid.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(n), F.col("counts").bitwiseAND(F.lit(mask))) for n, mask in enumerate(signed)])).alias("cell"))
    # The window deals the rows out by cell and sorts them, so a cell can be read where it lies.
    sized = cells.withColumn("size", F.count("*").over(Window.partitionBy("cell")))
    small = sized.where(F.col("size").between(2, BLOCK)).select("cell", "print").sortWithinPartitions("cell")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    large = (
        sized.where(F.col("size") > BLOCK).select("print", "cell", blocks.alias("blocks"))
        .select("print", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        # Each two blocks of a cell meet once.
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print")
        .repartition("cell").sortWithinPartitions("cell")
    )
    links = [part.mapInArrow(_cell_links(max_bits), "a long, b long") for part in (small, large)]
    return links[0].union(links[1]).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """``doc``, ``print`` and ``component``, the smallest id reachable over links, for every row."""
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc").alias("least"))
    parts = connected_components(near_links(nodes.select("print"), max_bits))
    # Components are named by fingerprint so far; each gets the smallest id of all its fingerprints.
    named = nodes.join(parts, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("part"))
    ids = named.groupBy("part").agg(F.min("least").alias("component")).withColumnRenamed("part", "whole")
    of_print = named.join(ids, F.col("part") == F.col("whole")).select(F.col("print").alias("same"), "component")
    return prints.join(of_print, F.col("print") == F.col("same")).select("doc", "print", "component")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """One row of ``docs`` for each component: the one with the smallest id, then text hash; rows without an id come last.

    Rows that share an id but not a text are documents of their own.
    """
    own = docs.select(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    stay = near_duplicates(own.select("key", "text"), "key", "text", **rule).where("doc = component").select("doc").distinct()
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    kept = own.select("key", "row").join(stay, F.col("key") == F.col("doc"), "left_semi").withColumn("copy", first).where("copy = 1")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
