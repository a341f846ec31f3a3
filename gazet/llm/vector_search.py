"""Exact top-k search by inner product over an impact-ordered index.

Components are small whole numbers. A block of vectors is indexed by segments: the
postings of each range of magnitudes, largest first. Queries add up scores segment by
segment. What the segments still to come can add to a score is bounded by the norms of
query and rest, and the index knows the rest's norm for each vector. Once a bound proves
that few vectors can be among the best k, these are scored exactly and the rest is left.

Queries and vectors meet in cells of a bounded size, each pair in one cell; a cell
returns its best k for each query.

Defined results: vectors that are NULL or hold NULL or non-finite components, and rows without an
id, take no part; of vectors of unequal length the missing components are zero; repeated
rows count once; a query isn't compared with rows of its own id; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that meet in one cell, on average.
BLOCK, CHUNK = 16_384, 2_048
# Segments start at these shares of a block's largest magnitude.
SEGMENTS = (0.25, 0.1, 0.03, 0.0)
# Once at most this share of a block can still be among the best, it is scored exactly.
FEW = 0.02


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; NULL if one of them is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(float)
    found = np.zeros((len(vectors), width))
    for row, v in zip(found, vectors):
        row[:len(v)] = v
    return found


class ImpactIndex:
    """Segments of postings of a block of vectors, by falling magnitude."""
    def __init__(self, vectors: np.ndarray):
        size, above = np.abs(vectors), np.inf
        self.vectors, self.segments = vectors, []
        for share in SEGMENTS:
            least = share * size.max(initial=0)
            own = np.where((size >= least) & (size < above), vectors, 0)
            rest = np.sqrt((np.where(size < least, vectors, 0) ** 2).sum(1))
            self.segments.append((own.T.copy(), rest))
            above = least

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, which vectors can be among its best k."""
        scores = np.zeros((len(queries), len(self.vectors)))
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        for postings, rest in self.segments:
            scores += queries @ postings
            doubt = norms * rest * (1 + 1e-9)
            sure = np.partition(scores - doubt, -k, 1)[:, -k:-k + 1 or None] if k < len(self.vectors) else np.full((len(queries), 1), -np.inf)
            possible = scores + doubt >= sure
            if possible.mean() <= FEW:
                break
        return possible

    def search(self, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
        found = []
        for at in range(0, len(queries), 128):
            some = queries[at:at + 128]
            # One more than k, as a query's own row may be among them.
            for query, name, possible in zip(some, own[at:at + 128], self.candidates(some, k + 1)):
                rows = np.flatnonzero(possible & (ids != name))
                scores = self.vectors[rows].astype(np.int64) @ query.astype(np.int64)
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query": name, "id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id``, ``score``: the best ``k`` of all other rows for each row where ``is_query`` holds."""
    def cell(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        width = max(block["vector"].map(len).max(), queries["vector"].map(len).max())
        index = ImpactIndex(_matrix(block["vector"], width))
        return index.search(block["id"].to_numpy(), _matrix(queries["vector"], width), queries["id"].to_numpy(), k)

    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), whole_components(F.col(vector_col), scale).alias("vector"), is_query.alias("asks"))
        .where("id is not null and vector is not null").distinct()
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = total // BLOCK + 1, asking // CHUNK + 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "vector", part(chunks).alias("chunk"), every(blocks).alias("block"))
    held = rows.select("id", "vector", part(blocks).alias("block"), every(chunks).alias("chunk"))
    best = asked.groupBy("block", "chunk").cogroup(held.groupBy("block", "chunk")).applyInPandas(cell, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.select("query", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
