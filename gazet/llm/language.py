"""Language identification by character language models.

For each language an interpolated Kneser-Ney model of letters is counted over all its
texts. Discounted probabilities and back-off weights of all languages and orders lie under
64-bit hashes in sorted files below the shared folder. They grow with the letter groups
counted; tasks map them into memory and read what they look up. A text goes to the
language whose model needs the fewest nats a letter; it is rejected if even that is far
above what the language's own texts need.

What they need is measured on a tenth of the texts, by models of the other nine tenths, at
each length: a long text's mean strays much less than a short one's. Where a language has few
such texts, the spread of single letters sets the least that is borne.

Letters are lower-cased, runs of them are words, and a model sees no letter beyond a
word's ends. So each distinct word is scored once and texts add up their words.

Defined results: NULL texts and texts without a letter are ``und`` with score 0; a tie goes
to the language first in the alphabet; rows without a language or a text teach nothing; if
nothing was learned all texts are ``und``; repeated rows are counted and scored each.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazet.llm.rows import keep_rows
from gazet.session import scratch_folder

UNKNOWN = "und"
ORDER = 4
# Numbers in a file of the stored models, on average, until there are 2**MOST_BITS files.
FILE_NUMBERS, MOST_BITS = 1 << 17, 10
OPEN, CLOSE = "\x02", "\x03"
LETTERS = regex.compile(r"\p{L}+")
# Distinct words that a task holds before it passes on their counts or starts its table anew.
KEPT_WORDS = 250_000
# One text in so many is kept from the models that measure what a language's texts need.
HELD_OUT = 10
# Texts are measured at lengths of 1, 2, 4 ... letters.
LENGTHS = 24
# A rejected text needs more nats a letter than the language's own by this many standard
# deviations of texts of its length.
LIMIT = 4.0
# Texts spread by this many deviations of a letter at least, for odd ones like tables and keys that
# the measured texts may lack: some at any length, and some that fades with it.
SPREAD, SHORT_SPREAD = 0.225, 0.75
# The mean of the learned text counts as this many measured texts.
PRIOR_TEXTS = 2


class Stored:
    """Numbers under 64-bit hashes, in sorted files by the hashes' leading ``bits``."""
    def __init__(self, files: dict[int, str], bits: int):
        self.files, self.bits, self.open = files, bits, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _file(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n not in self.open:
            if n not in self.files:
                self.open[n] = np.zeros(0, np.uint64), np.zeros(0, np.float32)
            else:
                store, path = pa.fs.FileSystem.from_uri(self.files[n])
                if isinstance(store, pa.fs.LocalFileSystem):
                    store = pa.fs.LocalFileSystem(use_mmap=True)
                with store.open_input_file(path) as file:
                    raw = file.read_buffer()
                size = int(np.frombuffer(raw, "<i8", 1)[0])
                self.open[n] = np.frombuffer(raw, "<u8", size, 8), np.frombuffer(raw, "<f4", size, 8 + 8 * size)
        return self.open[n]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The number under each hash, NaN where there is none."""
        order = np.argsort(wanted)
        wanted, found = wanted[order], np.full(len(wanted), np.nan)
        edges = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for n in np.flatnonzero(np.diff(edges)).tolist():
            keys, values = self._file(n)
            if len(keys):
                some = wanted[edges[n]:edges[n + 1]]
                at = np.minimum(np.searchsorted(keys, some), len(keys) - 1)
                found[order[edges[n]:edges[n + 1]]] = np.where(keys[at] == some, values[at], np.nan)
        return found


@dataclass
class Model:
    language: str
    stored: Stored
    # Nats a letter of the language's texts of 1, 2, 4 ... letters.
    means: np.ndarray = field(default_factory=lambda: np.zeros(LENGTHS))
    deviations: np.ndarray = field(default_factory=lambda: np.zeros(LENGTHS))

    def limits(self, letters: np.ndarray) -> np.ndarray:
        """The most nats a letter that texts of so many letters may need."""
        return np.interp(np.log2(np.maximum(letters, 1)), np.arange(LENGTHS), self.means + LIMIT * self.deviations)


def _code_points(words: list[str]) -> np.ndarray:
    text = "".join([OPEN * (ORDER - 1) + w + CLOSE for w in words])
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _seed(language: str, size: int, share: bool) -> int:
    """Where the hashes of a language's shares, or else back-off weights, of one order begin."""
    return int.from_bytes(hashlib.blake2b(f"{size} {share} {language}".encode(), digest_size=8).digest(), "little")


def _hashes(seeds: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    total = seeds
    for column in letters.T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total = total ^ total >> np.uint64(32)
    return total


def _positions(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each predicted letter's group of ``ORDER`` starts, and the word it belongs to."""
    lengths = np.array([len(w) + 1 for w in words])
    of = np.repeat(np.arange(len(words)), lengths)
    return np.arange(len(of)) + of * (ORDER - 1), of


def distinct_groups(points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the groups of ``ORDER`` letters that start at ``at``: the first of each kind, and each one's kind."""
    keys = np.zeros(len(at), np.uint64)  # 64-bit hashes stand for the groups
    for n in range(ORDER):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + points[at + n] + np.uint64(1)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return first, which


def _known(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()


def _held_out() -> Column:
    """Chosen by text, so that copies stay together."""
    return F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0


def count_groups(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``gram``, ``n``, ``rest``: how often each group of ``ORDER`` letters occurs, in all texts and in those not held out."""
    def groups(words: Counter[str]) -> tuple[list[str], np.ndarray]:
        runs: Counter[str] = Counter()
        for word, n in words.items():
            for run in LETTERS.findall(word):
                runs[run] += n
        if not runs:
            return [], np.zeros(0, np.int64)
        points, (at, of) = _code_points(list(runs)), _positions(list(runs))
        first, which = distinct_groups(points, at)
        weight = np.fromiter(runs.values(), np.int64, len(runs))[of]
        text = np.lib.stride_tricks.sliding_window_view(points, ORDER)[at[first]].astype("<u4").tobytes().decode("utf-32-le")
        return [text[n:n + ORDER] for n in range(0, len(text), ORDER)], np.bincount(which, weight).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[tuple[str, bool], Counter[str]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, out), words in held.items():
                grams, counts = groups(words)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.string()), pa.array(counts), pa.array(counts * (not out))],
                    ["lang", "gram", "n", "rest"])
            held.clear()

        for batch in batches:
            for lang, text, out in zip(*(c.to_pylist() for c in batch.columns)):
                held[lang, out].update(text.lower().split())
                if sum(map(len, held.values())) > KEPT_WORDS:
                    yield from rows()
        yield from rows()

    known = _known(docs, text_col, lang_col).select("lang", "text", _held_out())
    return known.mapInArrow(run, "lang string, gram string, n long, rest long").groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("rest").alias("rest"))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Model]:
    """A model for each language; the driver holds only their names, files and limits."""
    counts = count_groups(docs, text_col, lang_col).checkpoint()
    names = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not names:
        return []
    rest = _stored(counts.where("rest > 0").select("lang", "gram", F.col("rest").alias("n")))
    own = _known(docs, text_col, lang_col).where(_held_out())
    measured = _measured(own, [Model(name, rest) for name in names])
    stored = _stored(counts.select("lang", "gram", "n"))
    return _calibrated(counts, [Model(name, stored) for name in names], measured)


def _stored(counts: DataFrame) -> Stored:
    """The shares and back-off weights of all groups of letters, in files below the shared folder."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, size, share, grams = (c.to_pylist() for c in batch.columns[:4])
            kinds = list(zip(langs, size, share))
            seed = {k: _seed(*k) for k in set(kinds)}
            seeds, lengths = np.array([seed[k] for k in kinds], np.uint64), np.array([len(g) for g in grams])
            keys = seeds.copy()
            for length in set(lengths.tolist()) - {0}:
                some = np.flatnonzero(lengths == length)
                points = np.frombuffer("".join([grams[n] for n in some]).encode("utf-32-le"), np.uint32)
                keys[some] = _hashes(seeds[some], points.reshape(-1, length))
            yield pa.record_batch([pa.array((keys >> np.uint64(64 - bits)).astype(np.int32)), pa.array(keys.view(np.int64)), batch.column(4)], ["part", "hash", "value"])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for batch in batches:
            parts, keys, values = (c.to_numpy() for c in batch.columns)
            for part in np.unique(parts).tolist():
                held[part].append((keys[parts == part].view(np.uint64), values[parts == part]))
        for part, pieces in held.items():
            keys, values = map(np.concatenate, zip(*pieces))
            order = np.argsort(keys)
            file = np.array([len(keys)], "<i8").tobytes() + keys[order].astype("<u8").tobytes() + values[order].astype("<f4").tobytes()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([file], pa.binary())], ["part", "file"])

    spark, parts, level = counts.sparkSession, [], counts
    # All orders together have a few times the groups of the longest.
    bits = min(max((3 * counts.count() // FILE_NUMBERS).bit_length(), 1), MOST_BITS)
    for size in range(ORDER, 0, -1):
        before = F.substring("gram", 1, size - 1)
        discount = F.count_if(F.col("n") == 1) / F.greatest(F.count_if(F.col("n") == 1) + 2 * F.count_if(F.col("n") == 2), F.lit(1))
        discounts = level.groupBy("lang").agg(F.least(F.greatest(discount, F.lit(0.1)), F.lit(0.9)).alias("d")).withColumnRenamed("lang", "of")
        totals = level.groupBy("lang", before.alias("gram")).agg(F.sum("n").alias("total"), F.count("*").alias("types"))
        befores = totals.join(F.broadcast(discounts), F.col("lang") == F.col("of"))
        shares = level.withColumn("before", before).join(
            befores.select(F.col("of"), F.col("gram").alias("start"), "total", "d"), (F.col("lang") == F.col("of")) & (F.col("before") == F.col("start")))
        columns = ["lang", F.lit(size).alias("size")]
        parts += [
            shares.select(*columns, F.lit(True).alias("share"), "gram", ((F.col("n") - F.col("d")) / F.col("total")).alias("value")),
            befores.select(*columns, F.lit(False).alias("share"), "gram", (F.col("d") * F.col("types") / F.col("total")).alias("value")),
        ]
        # A shorter group counts by the number of letters that come before it.
        level = level.groupBy("lang", F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    path = scratch_folder(spark, "letter-models")
    dealt = rows.mapInArrow(hashed, "part int, hash long, value double").repartition(1 << bits, "part")
    dealt.mapInArrow(files, "part int, file binary").select("part", F.col("file").cast("string")).write.partitionBy("part").text(path)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path).select("path").collect()
    # Spark names local files file:/..., Arrow file:///...
    return Stored({int(re.search(r"/part=(\d+)/", r[0])[1]): re.sub("^file:/+", "file:///", r[0]) for r in found}, bits)


def _measured(docs: DataFrame, models: list[Model]) -> dict[str, np.ndarray]:
    """For each language and length: texts that are as long, and sums of their nats a letter and of the squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = {m.language: Scorer([m]) for m in models}
        sums: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros((3, LENGTHS)))
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs.tolist()) & set(scorers):
                own = texts[langs == lang].tolist()
                for at in range(0, len(own), 512):
                    for nats, letters in scorers[lang].starts(own[at:at + 512]):
                        each = nats / letters
                        sums[lang][:, :len(each)] += [np.ones(len(each)), each, each ** 2]
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))], ["lang", "sums"])

    found: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros((3, LENGTHS)))
    summed = docs.mapInArrow(run, "lang string, sums array<double>").select("lang", F.posexplode("sums").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x"))
    for lang, at, x in summed.collect():
        found[lang].flat[at] = x
    return found


def _calibrated(counts: DataFrame, models: list[Model], measured: dict[str, np.ndarray]) -> list[Model]:
    """The models with the means and deviations of texts, as measured and as the learned text lets expect."""
    by_name = {m.language: m for m in models}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
        for batch in batches:
            langs, grams, n = np.array(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), object), batch.column(2).to_numpy()
            for lang in set(langs.tolist()):
                own = langs == lang
                points = np.frombuffer("".join(grams[own]).encode("utf-32-le"), np.uint32)
                nats = letter_nats(by_name[lang], points, np.arange(0, len(points), ORDER))
                sums[lang] += [n[own].sum(), (n[own] * nats).sum(), (n[own] * nats ** 2).sum()]
        yield pa.record_batch([pa.array(list(sums), pa.string()), *(pa.array([float(s[k]) for s in sums.values()], pa.float64()) for k in range(3))], ["lang", "n", "s", "q"])

    spread = SPREAD + SHORT_SPREAD / np.sqrt(2.0 ** np.arange(LENGTHS))
    for r in counts.select("lang", "gram", "n").mapInArrow(run, "lang string, n double, s double, q double").groupBy("lang").agg(F.sum("n"), F.sum("s"), F.sum("q")).collect():
        model = by_name[r[0]]
        mean = r[2] / r[1]
        least = max(r[3] / r[1] - mean ** 2, 0) * spread ** 2
        n, total, squares = measured[model.language]
        model.means = (total + PRIOR_TEXTS * mean) / (n + PRIOR_TEXTS)
        some = np.maximum(n, 1)
        model.deviations = np.sqrt(np.maximum(squares / some - (total / some) ** 2, least))
    return models


def letter_nats(model: Model, points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Nats that the last letter of each group starting at ``at`` takes."""
    letters = points[at[:, None] + np.arange(ORDER)].astype(np.uint64)
    keys = []
    for size in range(1, ORDER + 1):
        for share, group in ((True, letters[:, ORDER - size:]), (False, letters[:, ORDER - size:-1])):
            keys.append(_hashes(np.full(len(at), _seed(model.language, size, share), np.uint64), group))
    found = model.stored.find(np.concatenate(keys)).reshape(ORDER, 2, len(at))
    chance = np.full(len(at), 2.0 ** -17)  # any of the letters of all scripts
    for shares, weights in found:
        chance = np.nan_to_num(shares, nan=0.0) + chance * np.nan_to_num(weights, nan=1.0)
    return -np.log(chance)


class Scorer:
    """Adds up the nats of texts; each distinct word is put to the models once."""
    def __init__(self, models: list[Model]):
        self.models, self.index, self.table = models, {}, np.zeros((0, len(models) + 1), np.float32)

    def _add(self, words: list[str]) -> None:
        runs = [LETTERS.findall(w) for w in words]
        flat = [r for own in runs for r in own]
        rows = np.zeros((len(words), len(self.models) + 1), np.float32)
        if flat:
            points, (at, of) = _code_points(flat), _positions(flat)
            word = np.repeat(np.arange(len(words)), [len(own) for own in runs])[of]
            # Words are many, groups of letters few: each group is looked up once.
            first, which = distinct_groups(points, at)
            for n, model in enumerate(self.models):
                rows[:, n] = np.bincount(word, letter_nats(model, points, at[first])[which], len(words))
            rows[:, -1] = np.bincount(word, minlength=len(words))
        self.index.update(zip(words, range(len(self.table), len(self.table) + len(words))))
        self.table = np.concatenate((self.table, rows))

    def _words(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The rows of each text's words in the table."""
        if len(self.index) > KEPT_WORDS:
            self.index, self.table = {}, self.table[:0]
        parts = [(t or "").lower().split() for t in texts]
        if new := [w for w in set().union(*parts) if w not in self.index]:
            self._add(new)
        of = self.index.__getitem__
        return (self.table[list(map(of, p))] for p in parts)

    def nats(self, texts: list[str | None]) -> np.ndarray:
        """For each text the nats by each model and, last, the letters that were predicted."""
        return np.array([rows.sum(0, dtype=np.float64) for rows in self._words(texts)])

    def starts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Nats by the first model, and letters, of each text's first words that have 1, 2, 4 ... letters."""
        for rows in self._words(texts):
            sums = rows.cumsum(0, dtype=np.float64)
            if len(sums) and sums[-1, -1]:
                lengths = 2.0 ** np.arange(min(int(np.log2(sums[-1, -1])) + 1, LENGTHS))
                at = np.searchsorted(sums[:, -1], lengths)
                yield sums[at, 0], sums[at, -1]


def _judge(models: list[Model], scorer: Scorer, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, nats a letter and whether it is rejected, of each text."""
    if not models:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts)), np.ones(len(texts), bool)
    names = np.array([*(m.language for m in models), UNKNOWN], object)
    nats = scorer.nats(texts)
    letters = nats[:, -1]
    known = letters > 0
    each = nats[:, :-1] / np.maximum(letters, 1)[:, None]
    best, least = each.argmin(1), each.min(1)
    # Odds between the languages, as if a text had 64 letters at most: more don't make it surer.
    score = 1 / np.exp((least[:, None] - each) * np.minimum(letters, 64)[:, None]).sum(1)
    far = least > np.array([m.limits(letters) for m in models])[best, np.arange(len(texts))]
    return names[np.where(known, best, -1)], np.where(known, score, 0.0), np.where(known, least, 0.0), ~known | far


def identify(docs: DataFrame, models: list[Model], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``lang_pred``, ``score`` (0 to 1), ``nats`` (a letter) and ``rejected`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                lang, score, nats, rejected = _judge(models, scorer, some.column(1).to_pylist())
                yield pa.record_batch(
                    [some.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(nats), pa.array(rejected)],
                    ["doc", "lang_pred", "score", "nats", "rejected"])

    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, lang_pred string, score double, nats double, rejected boolean")


def in_known_languages(docs: DataFrame, models: list[Model], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't rejected."""
    def start():
        scorer = Scorer(models)
        return lambda texts: np.concatenate([~_judge(models, scorer, texts[n:n + 512])[3] for n in range(0, len(texts), 512)] or [np.zeros(0, bool)])

    return keep_rows(docs, text_col, start)


def id_part(key: Column, parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, of the rows by their key."""
    return F.crc32(key.cast("string").cast("binary")) % parts
