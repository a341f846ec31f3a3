"""Quality scores by the votes of similar labelled documents.

Texts become counts of hashed features that say how they are written: shapes of words,
marks, runs of one word, lengths of lines, and the words themselves. A latent-semantic
space is fitted to a bounded sample of labelled documents; its vectors with their labels
are small and go to every task. Each document is projected, its cosines with all labelled
vectors are exact matrix products in blocks, and its nearest neighbours' labels are
weighted by how near they are.

Defined results: NULL and empty texts get the share of label 1 in the sample, as do all
texts if the space has no direction for them; rows without a label or a text teach
nothing; without any labelled row the score is 0.5; of equally near neighbours the ones
first in the sample's order vote; repeated rows are scored each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
DIRECTIONS = 64
# Labelled documents in the space, at most half of them of the commoner label where both abound.
SAMPLE = 4000
NEIGHBOURS = 15
STRETCH = 5000  # words
KEPT_WORDS = 400_000
UPPER, LOWER, DIGIT, REPEAT = re.compile(r"[^\W\d_a-zß-ÿ]+"), re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"(\W)\1+")


@dataclass
class Space:
    weights: np.ndarray  # of features
    directions: np.ndarray  # features x directions
    vectors: np.ndarray  # of labelled documents, of length 1
    labels: np.ndarray


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def shape(word: str) -> str:
    """A word's outline: A for capitals, a for other letters, 0 for digits, marks as they are (a run as two)."""
    return REPEAT.sub(r"\1\1", DIGIT.sub("0", LOWER.sub("a", UPPER.sub("A", word))))


class Features:
    """Sparse feature counts of texts; slots of distinct words are kept."""
    def __init__(self):
        self.slots: dict[str, tuple[int, int]] = {}

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        if not words:
            return np.zeros(0, np.int64), np.zeros(0)
        counts = Counter(words)
        if len(self.slots) > KEPT_WORDS:
            self.slots = {}
        for word in [w for w in counts if w not in self.slots]:
            self.slots[word] = (_slot("shape " + shape(word)), _slot("word " + word.lower()))
        slots = np.array([self.slots[w] for w in counts])
        times = np.fromiter(counts.values(), float, len(counts))
        found = np.bincount(slots.ravel(), np.repeat(times, 2), FEATURES) / len(words)
        # How much a text repeats itself, in eight steps each.
        again = sum(map(str.__eq__, words, words[1:])) / len(words)
        found[_slot(f"again {int(8 * again)}")] += 1
        # The longer a text, the fewer of its words are new, so stretches are judged one by one.
        fresh = len(counts) if len(words) <= STRETCH else sum(len(set(words[n:n + STRETCH])) for n in range(0, len(words), STRETCH))
        found[_slot(f"fresh {int(8 * fresh / len(words))}")] += 1
        some = np.flatnonzero(found)
        return some, np.sqrt(found[some])


def _sampled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, size: int) -> DataFrame:
    """``label`` and ``text`` of up to half ``size`` rows of each label, by the hash of their ids."""
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).where("__label in (0, 1)")
    order = F.xxhash64("__id")
    chosen = [known.where(F.col("__label") == n).orderBy(order, "__id").limit(size // 2) for n in (0, 1)]
    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), F.col("__doc") == F.col("__id")).select("__id", F.col("__label").alias("label"), "text")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> Space | None:
    """The space of up to ``sample`` labelled documents; NULL without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            rows = [features(t) for t in batch.column(2).to_pylist()]
            yield pa.record_batch([
                batch.column(0), batch.column(1), pa.array([a.tolist() for a, _ in rows], pa.list_(pa.int32())),
                pa.array([b.tolist() for _, b in rows], pa.list_(pa.float32()))], ["id", "label", "slots", "values"])

    chosen = _sampled(docs, labels, id_col, text_col, label_col, sample)
    rows = chosen.mapInArrow(run, f"id {chosen.schema['__id'].dataType.simpleString()}, label int, slots array<int>, values array<float>").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values("id", kind="stable")
    counts = np.zeros((len(rows), FEATURES), np.float32)
    for n, (slots, values) in enumerate(zip(rows["slots"], rows["values"])):
        counts[n, slots] = values
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    counts *= weights
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    # Leading directions by repeated products with a random start.
    basis = np.random.default_rng(0).standard_normal((FEATURES, DIRECTIONS)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(counts.T @ (counts @ basis))
    vectors = counts @ basis
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Space(weights, basis, vectors, rows["label"].to_numpy(np.float32))


def votes(space: Space, vectors: np.ndarray) -> np.ndarray:
    """Share of label 1 among each vector's nearest labelled ones, weighted by cosine."""
    near = min(NEIGHBOURS, len(space.labels))
    cosines = vectors @ space.vectors.T
    best = np.argpartition(-cosines, near - 1, 1)[:, :near]
    weight = np.maximum(np.take_along_axis(cosines, best, 1), 0) ** 4
    total = weight.sum(1)
    return np.where(total > 0, (weight * space.labels[best]).sum(1) / np.maximum(total, 1e-12), space.labels.mean())


def score(docs: DataFrame, space: Space | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                if space is None:
                    found = np.full(some.num_rows, 0.5)
                else:
                    vectors = np.zeros((some.num_rows, DIRECTIONS), np.float32)
                    for n, text in enumerate(some.column(1).to_pylist()):
                        slots, values = features(text or "")
                        vectors[n] = (values * space.weights[slots]).astype(np.float32) @ space.directions[slots]
                    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    found = votes(space, vectors).astype(float)
                yield pa.record_batch([some.column(0), pa.array(np.clip(found, 0, 1))], ["doc", "score"])

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, score double")
