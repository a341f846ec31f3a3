"""Numbers under 64-bit hashes, in sorted files of the shared folder.

The files are as many as the numbers need. A task maps the ones it looks into into memory,
so its own memory doesn't grow with them; from a store that can't be mapped it reads them whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazet.session import scratch_folder

# Numbers in a file, on average.
FILE_NUMBERS = 1 << 20


class HashFiles:
    """Looks up numbers; ``files`` are named by the ``bits`` that their hashes begin with."""
    def __init__(self, files: dict[int, str], bits: int):
        self.files, self.bits, self.open = files, bits, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _file(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n not in self.open:
            store, path = pa.fs.FileSystem.from_uri(self.files[n])
            if isinstance(store, pa.fs.LocalFileSystem):
                store = pa.fs.LocalFileSystem(use_mmap=True)
            with store.open_input_file(path) as file:
                raw = file.read_buffer()
            size = int(np.frombuffer(raw, "<i8", 1)[0])
            self.open[n] = np.frombuffer(raw, "<u8", size, 8), np.frombuffer(raw, "<i8", size, 8 + 8 * size)
        return self.open[n]

    def find(self, wanted: np.ndarray, missing: int) -> np.ndarray:
        """The number under each hash, ``missing`` where there is none."""
        order = np.argsort(wanted)
        wanted, found = wanted[order], np.full(len(wanted), missing, np.int64)
        edges = np.searchsorted(wanted, np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits))
        for n, (a, b) in enumerate(zip(edges, [*edges[1:], len(wanted)])):
            if a < b and n in self.files:
                keys, values = self._file(n)
                at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                found[order[a:b]] = np.where(keys[at] == wanted[a:b], values[at], missing)
        return found


def store(rows: DataFrame, name: str) -> HashFiles:
    """Write ``rows`` (``hash`` and ``value``, both long) below the shared folder; ``name`` begins the folder's name."""
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for batch in batches:
            parts, keys, values = (c.to_numpy() for c in batch.columns)
            for part in np.unique(parts).tolist():
                held[part].append((keys[parts == part].view(np.uint64), values[parts == part]))
        for part, pieces in held.items():
            keys, values = map(np.concatenate, zip(*pieces))
            order = np.argsort(keys)
            file = np.array([len(keys)], "<i8").tobytes() + keys[order].astype("<u8").tobytes() + values[order].astype("<i8").tobytes()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([file], pa.binary())], ["part", "file"])

    spark, path, rows = rows.sparkSession, scratch_folder(rows.sparkSession, name), rows.checkpoint()
    bits = max((rows.count() // FILE_NUMBERS).bit_length(), 1)
    dealt = rows.select(F.shiftrightunsigned("hash", 64 - bits).cast("int").alias("part"), "hash", "value").repartition(1 << bits, "part")
    dealt.mapInArrow(files, "part int, file binary").select("part", F.col("file").cast("string")).write.partitionBy("part").text(path)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path).select("path").collect()
    # Spark names local files file:/..., Arrow file:///...
    return HashFiles({int(re.search(r"/part=(\d+)/", r[0])[1]): re.sub("^file:/+", "file:///", r[0]) for r in found}, bits)
