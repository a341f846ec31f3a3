"""Hard negatives for contrastive training: rows that look like an anchor but bear another label.

Two joins by inner product find, for each anchor, its best rows of the same label (the
positives), then for each positive the best rows of other labels whose score lies in a
window below the positive's. Both join by threshold: a block of vectors is indexed component by
component, and a vector's last components are left out of the index as soon as their norm
shows that they alone can't reach the threshold. Partial scores are added up from the
postings; a pair is dropped once the norms of what remains can't lift it over the
threshold. Thresholds start high and sink until an anchor's windows are full or at their end.

Anchors and vectors meet in cells of a bounded size, each pair in one cell; a cell returns
its best rows for each window.

Defined results: rows without an id or label, and vectors that are NULL or hold NULL or
non-finite components, take no part; of rows that share an id the one with the smallest label,
then vector, does; in vectors of unequal length the missing components are zero; ties go to
the smaller id; a positive with a negative score has no window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazet.llm.vector_search import whole_components

# Vectors and anchors that meet in one cell, on average.
BLOCK, CHUNK = 16_384, 4_096
# Components that are indexed, or left out, together.
STEP = 8
# The first threshold, as a share of what the largest vector could reach, and how far it sinks each time.
FIRST, SINKS = 0.5, 0.7
EMPTY = np.zeros(0, np.int64)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(vectors), width))
    for row, v in zip(found, vectors):
        row[:len(v)] = v
    return found


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Each row's norm from every ``STEP``-th component on, slightly too large."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, 1)[:, ::-1][:, ::STEP]
    return np.pad(np.sqrt(squares) * (1 + 1e-9), ((0, 0), (0, 1)))


class PrefixIndex:
    """Postings for queries of norm 1 that ask for scores of ``least`` or more."""
    def __init__(self, vectors: np.ndarray, rest: np.ndarray, least: float):
        depth = (rest[:, :-1] >= least).sum(1) if least > 0 else np.full(len(vectors), rest.shape[1] - 1)
        # The vectors with the most components in the index come first, so each posting list is a run of them.
        self.rows = np.argsort(-depth, kind="stable")[:np.count_nonzero(depth)]
        self.rest, depth = rest[self.rows], depth[self.rows]
        own = vectors[self.rows]
        self.postings = [own[:np.count_nonzero(depth > n), n * STEP:(n + 1) * STEP].T for n in range(depth.max(initial=0))]

    def possible(self, queries: np.ndarray, rest: np.ndarray, thresholds: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the rows whose score may reach its threshold."""
        scores, alive = np.zeros((len(queries), len(self.rows))), np.ones((len(queries), len(self.rows)), bool)
        for n, postings in enumerate(self.postings):
            held = postings.shape[1]
            # Vectors with fewer components in the index have been judged by their last one.
            scores[:, :held] += queries[:, n * STEP:(n + 1) * STEP] @ postings
            alive[:, :held] &= scores[:, :held] + rest[:, n + 1, None] * self.rest[:held, n + 1] >= thresholds[:, None]
        return (self.rows[a] for a in alive)


class Block:
    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
        self.rest = rest_norms(self.vectors)

    def best(self, anchors: pd.DataFrame, width: int, first: np.ndarray, last: np.ndarray, same: bool, take: Callable[[int, np.ndarray, np.ndarray, float], list | None]) -> list:
        """What ``take`` makes of each anchor's rows that score at least a threshold, which sinks from ``first`` to ``last`` until it is content.

        ``take`` gets the anchor's place, the rows, best first, their scores and the threshold; None asks for more.
        """
        queries, ids, labels = matrix(anchors["vector"], width), anchors["id"].to_numpy(), anchors["label"].to_numpy()
        rest, thresholds, found = rest_norms(queries), first.copy(), []
        waiting = np.arange(len(anchors))
        while len(waiting):
            norms = np.maximum(rest[waiting, 0], 1e-300)
            index, more = PrefixIndex(self.vectors, self.rest, (thresholds[waiting] / norms).min()), []
            for at in range(0, len(waiting), 128):
                some = waiting[at:at + 128]
                for a, rows in zip(some.tolist(), index.possible(queries[some], rest[some], thresholds[some])):
                    rows = rows[((self.labels[rows] == labels[a]) == same) & (self.ids[rows] != ids[a])]
                    scores = (self.vectors[rows] @ queries[a]).astype(np.int64)
                    reached = scores >= thresholds[a]
                    rows, scores = rows[reached], scores[reached]
                    order = np.lexsort((self.ids[rows], -scores))
                    taken = take(a, self.ids[rows[order]], scores[order], thresholds[a])
                    if taken is None:
                        more.append(a)
                    else:
                        found += taken
            waiting = np.array(more, np.int64)
            sunk = thresholds[waiting] * SINKS
            thresholds[waiting] = np.where(sunk > 1, np.maximum(sunk, last[waiting]), last[waiting])
        return found


def _cells(asking: DataFrame, rows: DataFrame, blocks: int, chunks: int, cell: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``cell`` of each chunk of ``asking`` and block of ``rows``."""
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asking.select("*", part(chunks).alias("chunk"), every(blocks).alias("block"))
    held = rows.select("id", "label", "vector", part(blocks).alias("block"), every(chunks).alias("chunk")).toDF("id", "label", "vector", "block", "chunk")
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return cell(anchors, block) if len(anchors) and len(block) else pd.DataFrame({c: EMPTY for c in columns})

    return asked.groupBy("block", "chunk").cogroup(held.groupBy("block", "chunk")).applyInPandas(run, schema)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """``anchor``, ``positive``, ``rank`` (from 1), ``negative``, ``positive_score``, ``negative_score``.

    For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score from ``low`` to ``high`` percent of the positive.
    """
    def width(anchors: pd.DataFrame, block: pd.DataFrame) -> int:
        return max(anchors["vector"].map(len).max(), block["vector"].map(len).max(), 1)

    def same_label(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own, size = Block(block, width(anchors, block)), width(anchors, block)
        ids = anchors["id"].to_numpy()

        def take(a: int, rows: np.ndarray, scores: np.ndarray, threshold: float) -> list | None:
            if len(rows) < positives and threshold > -np.inf:
                return None
            return [(ids[a], r, s) for r, s in zip(rows[:positives], scores[:positives])]

        first = rest_norms(matrix(anchors["vector"], size))[:, 0] * own.rest[:, 0].max() * FIRST
        found = own.best(anchors, size, first, np.full(len(anchors), -np.inf), True, take)
        return pd.DataFrame(found, columns=["anchor", "id", "score"])

    def in_windows(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own, size = Block(block, width(anchors, block)), width(anchors, block)
        ids = anchors["id"].to_numpy()
        windows = [[(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in ps] for ps in anchors["positives"]]

        def take(a: int, rows: np.ndarray, scores: np.ndarray, threshold: float) -> list | None:
            found = []
            for positive, score, least, most in windows[a]:
                # Scores fall, so a window is a slice.
                start, stop = np.searchsorted(-scores, [-most, -least + 1])
                if stop - start < negatives and threshold > least:
                    return None
                stop = min(stop, start + negatives)
                found += [(ids[a], positive, score, r, s) for r, s in zip(rows[start:stop], scores[start:stop])]
            return found

        last = np.array([min(w[2] for w in own) for own in windows], float)
        first = np.array([min(w[3] for w in own) for own in windows]) * SINKS
        found = own.best(anchors, size, np.maximum(first, last), last, False, take)
        return pd.DataFrame(found, columns=["anchor", "positive", "positive_score", "id", "score"])

    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole_components(F.col(vector_col), scale).alias("vector"), is_anchor.alias("asks"))
        .where("id is not null and label is not null and vector is not null")
        .groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*").checkpoint()
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    size = (total // BLOCK + 1, asking // CHUNK + 1)
    anchors = rows.where("asks").select("id", "label", "vector")

    def rank(*key: str) -> Column:
        return F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))

    near = _cells(anchors, rows, *size, same_label, "anchor long, id long, score long").withColumn("rank", rank("anchor")).where(F.col("rank") <= positives)
    windows = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _cells(anchors.join(windows, "id"), rows, *size, in_windows, "anchor long, positive long, positive_score long, id long, score long")
    return (
        found.withColumn("rank", rank("anchor", "positive")).where(F.col("rank") <= negatives)
        .select("anchor", "positive", "rank", F.col("id").alias("negative"), "positive_score", F.col("score").alias("negative_score"))
    )
