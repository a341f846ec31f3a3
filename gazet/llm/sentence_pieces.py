"""SentencePiece encoding and decoding of whole texts.

Where no piece holds two neighbouring letters, a text is cut between them. The distinct words
that this leaves of all texts make a lattice: every substring of bounded length is joined to
the piece table, and the edges found are grouped by word. A higher-order fold then picks each
word's pieces: for unigram models the path of the highest score (Viterbi), for BPE
models the pieces that merging by rank leaves, which is what such a model means by its
scores. The words' cuts are stored under hashes in the shared folder, and the texts, which are
never shuffled, are read a second time and look them up.

Words of more than 60 characters are rare; the library encodes them itself.

Defined results: NULL and empty texts have no ids; characters without a piece become their
bytes; ``\\u2581``, which the model writes for a space, is read as a space; repeated rows are
encoded each; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazet.llm.hash_files import HashFiles, store

SPACE = "▁"
LONGEST = 60
# Characters of texts that a task encodes together, and words that it remembers while it looks for distinct ones.
CHUNK_CHARS, KEPT_WORDS = 1 << 20, 1 << 22
# A letter that no model has a piece for.
APART = "\ue000"


@dataclass(frozen=True)
class PieceModel:
    """A model file's content; ``unigram`` says how its scores are meant."""
    content: bytes
    unigram: bool

    def pieces(self) -> list[tuple[str, int, float]]:
        own = processor(self.content)
        ids = [n for n in range(own.get_piece_size()) if not (own.is_control(n) or own.is_unknown(n) or own.is_byte(n))]
        return [(own.id_to_piece(n), n, own.get_score(n)) for n in ids]


@lru_cache(2)
def processor(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _letters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _text(letters: np.ndarray) -> str:
    return letters.tobytes().decode("utf-32-le")


def _lengths(starts: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return np.diff(np.append(starts, len(letters)))


def _places(starts: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Each letter's place in the stretch that it belongs to."""
    return np.arange(len(letters)) - np.repeat(starts, _lengths(starts, letters))


def _hashes(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of letters: the sum of hashes of its letters with their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    mixed = (_places(starts, letters).astype(np.uint64) << np.uint64(21)) + letters + np.uint64(1)
    for shift, factor in (32, 0x9E3779B97F4A7C15), (29, 0xD6E8FEB86659FD93), (32, 0x9E3779B97F4A7C15):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return np.add.reduceat(mixed ^ mixed >> np.uint64(32), starts)


def _slots(letters: np.ndarray) -> np.ndarray:
    """A 22-bit hash of every two letters side by side."""
    return (letters[:-1] * np.uint32(0x9E3779B1) ^ letters[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(10)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in a row of ``CHUNK_CHARS`` or a little more together, and the place of the first."""
    held, size, start = [], 0, 0
    for n, text in enumerate(texts.to_pylist()):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS or n == len(texts) - 1:
            yield start, held
            held, size, start = [], 0, n + 1


class Pieces:
    """A model's pieces under their hashes, and which letters stand side by side in a piece."""
    def __init__(self, model: PieceModel):
        self.own = processor(model.content)
        names, ids, _ = zip(*model.pieces())
        letters, starts = _letters(names), np.cumsum([0, *map(len, names[:-1])])
        inside = np.ones(len(letters), bool)
        inside[starts] = False
        # Letters that share a slot with a pair aren't cut apart, which makes a word longer but no less right.
        self.joined = np.zeros(1 << 22, bool)
        self.joined[_slots(letters)[inside[1:]]] = True
        keys = _hashes(letters, starts)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.array(ids, np.int32)[order]
        self.bytes = np.array([self.own.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All letters, where each text starts, with the last one's end, and where each word starts."""
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        letters, edges = _letters(texts), np.cumsum([0, *map(len, texts)])
        first = np.ones(len(letters), bool)
        first[1:] = ~self.joined[_slots(letters)]
        first[edges[edges < len(letters)]] = True
        return letters, edges, np.flatnonzero(first)

    def long(self, word: str) -> list[int]:
        """The library's ids of a word within a text."""
        return self.own.encode(APART + word)[len(self.own.encode(APART)):]

    def encode(self, texts: list[str], cuts: HashFiles) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start, with the last one's end."""
        letters, edges, starts = self.words(texts)
        lengths = _lengths(starts, letters)
        long = lengths > LONGEST
        # A word without stored cuts falls into single letters: all bits are set.
        found = np.where(long, 1, cuts.find(_hashes(letters, starts), -1))
        first = np.repeat(found, lengths) >> np.minimum(_places(starts, letters), 63) & 1
        pieces = np.flatnonzero(first)
        keys = _hashes(letters, pieces)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        whole = np.repeat(long, lengths)[pieces]
        unknown = (self.keys[at] != keys) & ~whole
        others = [self.long(_text(letters[a:a + n])) for a, n in zip(starts[long], lengths[long])]
        single = letters[pieces[unknown]]
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] += (single > 0x7F).astype(np.int64) + (single > 0x7FF) + (single > 0xFFFF)
        counts[whole] = [len(ids) for ids in others]
        ids = np.repeat(self.numbers[at], counts)
        ids[np.repeat(unknown, counts)] = self.bytes[np.frombuffer(_text(single).encode(), np.uint8)]
        ids[np.repeat(whole, counts)] = [n for ids in others for n in ids]
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(pieces, edges)]


def lattice(vocabulary: DataFrame, pieces: DataFrame, longest_piece: int, least: int) -> DataFrame:
    """``word`` and ``edges`` (piece start, end, score) of the words of ``least`` characters or more that hold pieces so long."""
    length = F.length("word")
    spans = (
        vocabulary.where(length.between(least, LONGEST))
        .select("word", F.explode(F.sequence(F.lit(0), length - least)).alias("start"))
        .select("word", "start", F.explode(F.sequence(F.col("start") + least, F.least(F.col("start") + longest_piece, length))).alias("end"))
    )
    found = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))).join(F.broadcast(pieces), "piece")
    return found.groupBy("word").agg(F.collect_list(F.struct("start", "end", "score")).alias("edges"))


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int"))


def merged(word: Column, edges: Column) -> Column:
    """Cuts (bits by position) that are left once the best merge, then the leftmost, has been done again and again."""
    ranked = F.transform(F.array_sort(F.transform(edges, lambda e: F.struct((-e["score"]).alias("rank"), e["start"].alias("start"), e["end"].alias("end")))), lambda e: F.struct(
        (_bit(e["start"]) + _bit(e["end"])).alias("ends"), (_bit(e["end"]) - _bit(e["start"] + 1)).alias("inner")))

    def step(state: Column, _: Column) -> Column:
        cuts = state["cuts"]
        # An end that is no cut any more never is one again, so its edges go.
        open_edges = F.filter(state["edges"], lambda e: (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (cuts.bitwiseAND(e["inner"]) != 0))
        # An array of one names the open edges, so that they are found once a step.
        return F.get(F.transform(F.array(open_edges), lambda left: F.struct(cuts.bitwiseAND(F.bitwise_not(best(cuts, left))).alias("cuts"), left.alias("edges"))), F.lit(0))

    def best(cuts: Column, left: Column) -> Column:
        """The cut inside the first edge that joins two pieces side by side; 0 if there is none."""
        ready = F.filter(left, lambda e: F.bit_count(cuts.bitwiseAND(e["inner"])) == 1)
        return F.coalesce(F.get(ready, F.lit(0))["inner"], F.lit(0).cast("bigint"))

    start = F.struct((_bit(F.length(word) + 1) - 1).alias("cuts"), ranked.alias("edges"))
    return F.aggregate(F.sequence(F.lit(2), F.length(word)), start, step, lambda state: state["cuts"])


def best_path(word: Column, edges: Column, unknown: float) -> Column:
    """Cuts (bits by position) of the path of the highest score; a character may stand alone at ``unknown``."""
    alone = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda n: F.struct((n + 1).alias("end"), n.alias("start"), F.lit(unknown).alias("score")))
    known = F.transform(edges, lambda e: F.struct(e["end"].alias("end"), e["start"].alias("start"), e["score"].alias("score")))
    nowhere = F.struct(F.lit(float("-inf")).alias("score"), F.lit(0).cast("bigint").alias("cuts"))
    origin = F.struct(F.lit(0.0).alias("score"), F.lit(1).cast("bigint").alias("cuts"))

    def step(best: Column, e: Column) -> Column:
        before = F.get(best, e["start"])
        path = F.struct((before["score"] + e["score"]).alias("score"), before["cuts"].bitwiseOR(_bit(e["end"])).alias("cuts"))
        return F.transform(best, lambda b, n: F.when(n == e["end"], F.greatest(b, path)).otherwise(b))

    start = F.transform(F.sequence(F.lit(0), F.length(word)), lambda n: F.when(n == 0, origin).otherwise(nowhere))
    return F.aggregate(F.array_sort(F.concat(known, alone)), start, step, lambda best: F.element_at(best, -1)["cuts"])


def segment(vocabulary: DataFrame, pieces: list[tuple[str, int, float]], unigram: bool) -> DataFrame:
    """``word`` and ``cuts`` of each distinct ``word``; words that are missing fall into single characters."""
    table = vocabulary.sparkSession.createDataFrame(pieces, "piece string, id int, score double").select("piece", "score")
    found = lattice(vocabulary, table, max(len(p) for p, *_ in pieces), 1 if unigram else 2)
    cuts = best_path(F.col("word"), F.col("edges"), min(s for *_, s in pieces) - 10) if unigram else merged(F.col("word"), F.col("edges"))
    return found.select("word", cuts.alias("cuts"))


@lru_cache(2)
def prepared(model: PieceModel) -> Pieces:
    """Kept for a worker's later tasks."""
    return Pieces(model)


def distinct_words(texts: DataFrame, model: PieceModel) -> DataFrame:
    """``word``: every word of 2 to ``LONGEST`` characters of the one column of ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = prepared(model), np.zeros(1, np.uint64)
        for batch in batches:
            for _, chunk in _chunks(batch.column(0)):
                letters, _, starts = own.words(chunk)
                lengths = _lengths(starts, letters)
                some = np.flatnonzero((lengths > 1) & (lengths <= LONGEST))
                keys, at = np.unique(_hashes(letters, starts)[some], return_index=True)
                new = seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys
                # Two sorted runs: a stable sort merges them.
                seen = np.sort(np.concatenate((seen if len(seen) < KEPT_WORDS else seen[:1], keys[new])), kind="stable")
                text, some = _text(letters), some[at[new]]
                yield pa.record_batch([pa.array([text[a:a + n] for a, n in zip(starts[some].tolist(), lengths[some].tolist())], pa.string())], ["word"])

    return texts.mapInArrow(run, "word string").distinct()


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``ids`` of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            keys = _hashes(_letters(words), np.cumsum([0, *map(len, words)])[:-1])
            yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column(1)], ["hash", "value"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = segment(distinct_words(texts.select("text"), model), model.pieces(), model.unigram)
    cuts = store(found.mapInArrow(hashed, "hash long, value long"), "word-cuts")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = prepared(model)
        for batch in batches:
            for start, chunk in _chunks(batch.column(1)):
                ids, edges = own.encode(chunk, cuts)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(start, len(chunk)), lists], ["doc", "ids"])

    return texts.mapInArrow(apply, f"doc {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that ``ids`` stand for, by JVM functions alone."""
    own = processor(model.content)

    def content(n: int) -> bytes:
        if own.is_control(n):
            return b""
        piece = own.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if own.is_byte(n) else " ⁇ ".encode() if own.is_unknown(n) else piece.replace(SPACE, " ").encode()

    table = F.split(F.lit(",".join(content(n).hex() for n in range(own.get_piece_size()))), ",")
    text = F.unhex(F.array_join(F.transform(ids, lambda n: F.get(table, n)), "")).cast("string")
    return F.when(F.startswith(text, F.lit(" ")), F.substring(text, 2, 1 << 30)).otherwise(text)


def load(path: str, unigram: bool) -> PieceModel:
    """The model file at ``path``, on the driver."""
    with open(path, "rb") as file:
        return PieceModel(file.read(), unigram)
