"""Token ids as raw binary files, with keyed access.

A shard file holds, little-endian: a header of four 64-bit numbers (format mark, bytes of
one id, documents, ids), each document's key and the end of its ids, then all ids in a row.
Shards follow the order of the keys, and so do the documents in a shard. Spark writes
them through its own committer, which ends each file with a newline.

The index maps a key to its shard and place in constant time. Keys are dealt into small
buckets; a bucket's minimal perfect hash sends each key to a slot of its own, where a
fingerprint tells known keys from others (one unknown key in 2^32 gets through).

Defined results: NULL and empty texts are documents of the end id alone; a NULL key is
written under the smallest 64-bit number; of rows that share a key each is written, and the
index leads to the first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazet.llm.byte_bpe import encoder

MARK = 0x31534449_4E4B4F54  # "TOKNIDS1"
NO_KEY = -(1 << 63)
# Bytes of ids after which a shard is closed, and keys of one index bucket on average.
SHARD_BYTES = 16 << 20
BUCKET_KEYS = 4096


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every row, the end id last, in ascending order of the keys to files below ``path``.

    The texts are dealt out by key first, so each is encoded once, where its shard is written.
    """
    def shard(keys: list[int], ids: list[np.ndarray], part: int, n: int) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in ids])
        head = np.concatenate(([MARK, ids[0].itemsize, len(keys), ends[-1]], keys, ends)).astype("<i8")
        file = b"".join([head.tobytes(), *(x.tobytes() for x in ids)])
        return pa.record_batch([pa.array([f"{part:06d}-{n:06d}"]), pa.array([file], pa.binary())], ["shard", "file"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, n = encoder(tokenizer), TaskContext.get().partitionId(), 0
        size, keys, ids = 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                found = [np.append(x, x.dtype.type(end_id)) for x in own.encode([t or "" for t in some.column(1).to_pylist()])]
                keys += some.column(0).to_pylist()
                ids += found
                size += sum(x.nbytes for x in found)
                if size >= SHARD_BYTES:
                    yield shard(keys, ids, part, n)
                    n, size, keys, ids = n + 1, 0, [], []
        if keys:
            yield shard(keys, ids, part, n)

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY))
    dealt = docs.select(key.alias("key"), F.col(text_col).cast("string").alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    files = dealt.mapInArrow(run, "shard string, file binary")
    files.select("shard", F.col("file").cast("string")).write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document in the files: ``key``, ``shard``, ``place`` (first id in the shard), ``n_tokens``, ``ids_crc32``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, file in zip(batch.column(0), batch.column(1)):
                raw = memoryview(file.as_buffer())
                mark, id_bytes, docs, total = np.frombuffer(raw, "<i8", 4).tolist()
                if mark != MARK:
                    raise ValueError(f"shard {shard} isn't a token file")
                keys, ends = np.frombuffer(raw, "<i8", 2 * docs, 32).reshape(2, docs)
                ids = np.frombuffer(raw, f"<u{id_bytes}", total, 32 + 16 * docs)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [pa.array(keys), pa.array([shard.as_py()] * docs), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["key", "shard", "place", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", "shard=([0-9-]+)", 1)
    return files.select(shard.alias("shard"), "content").mapInArrow(run, "key long, shard string, place long, n_tokens long, ids_crc32 long")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (the finishing steps of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash of distinct keys: bits set where one key alone falls; others go a level down."""
    levels = []
    while len(keys):
        at = (_mixed(keys, len(levels)) % np.uint64(len(keys) * 2)).astype(np.int64)
        alone = np.bincount(at, minlength=len(keys) * 2) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot, from 0 to the number of keys less one; -1 or any slot for unknown keys."""
    found, base = np.full(len(keys), -1), 0
    for n, alone in enumerate(levels):
        at = (_mixed(keys, n) % np.uint64(len(alone))).astype(np.int64)
        hit = (found < 0) & alone[at]
        found[hit] = base + np.cumsum(alone)[at[hit]] - 1
        base += int(alone.sum())
    return found


def build_index(places: DataFrame, buckets: int) -> DataFrame:
    """A row for each bucket of keys: its hash levels and, by slot, fingerprint, shard and place."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        levels = perfect_hash(keys)
        order = np.argsort(slots(levels, keys))
        return pd.DataFrame([{
            "bucket": rows["bucket"].iloc[0], "sizes": [len(x) for x in levels], "bits": np.packbits(np.concatenate(levels)).tobytes(),
            "prints": (_mixed(keys[order], -2) >> np.uint64(32)).astype(np.int64),
            "shards": rows["shard"].to_numpy()[order], "places": rows["place"].to_numpy()[order],
        }])

    first = places.groupBy("key").agg(F.min(F.struct("shard", "place")).alias("first")).select("key", "first.*")
    return first.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket").applyInPandas(
        build, "bucket long, sizes array<int>, bits binary, prints array<long>, shards array<string>, places array<long>")


def look_up(keys: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``key``, ``shard`` and ``place`` of each distinct key in ``keys`` (one column) that the index knows."""
    def find(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({"key": [], "shard": [], "place": []})
        row = index.iloc[0]
        sizes = np.cumsum(row["sizes"])
        levels = np.split(np.unpackbits(np.frombuffer(row["bits"], np.uint8))[:sizes[-1]].astype(bool), sizes[:-1])
        own = wanted["key"].to_numpy()
        at = slots(levels, own)
        known = (at >= 0) & (row["prints"][at] == (_mixed(own, -2) >> np.uint64(32)).astype(np.int64))
        return pd.DataFrame({"key": own[known], "shard": row["shards"][at[known]], "place": row["places"][at[known]]})

    wanted = keys.toDF("key").select(F.coalesce(F.col("key").cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    wanted = wanted.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find, "key long, shard string, place long")


def shard_starts(places: DataFrame) -> DataFrame:
    """``shard`` and ``before``, the number of ids in all shards before it: one row a shard."""
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return places.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
