"""Durable table sinks: search tables, postings and batch-committed appends.

``BatchTable`` appends a DataFrame as one batch. The batch's files go to a
fresh attempt folder; only after Spark's write job has committed is a small
commit record published (written under a temporary name and renamed, which
is atomic on distributed file systems). Readers see committed batches only,
so an interrupted write is never half visible, and a batch name that is
already committed is never written again - which makes re-running a stopped
job safe. Nothing is ever deleted: abandoned attempts stay invisible.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gazet.schemas import SEARCH_SCHEMA
from gazet.session import scratch_folder


class FileSystem:
    """Minimal Hadoop file-system access through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        self.Path = self.jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.Path(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.Path(path))

    def list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self.Path(path)))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.Path(path))
        try:
            reader = self.jvm.java.io.BufferedReader(
                self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` atomically; False when ``path`` already exists."""
        parent = path.rsplit("/", 1)[0]
        tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self.Path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(self.fs.rename(self.Path(tmp), self.Path(path)))


def table_version(spark: SparkSession, tables: list[DataFrame]) -> str:
    """A name that changes when a file of ``tables`` is added, removed or written anew."""
    found = []
    for path in sorted({p for t in tables for p in t.inputFiles()}):
        fs = FileSystem(spark, path)
        status = fs.fs.getFileStatus(fs.Path(path))
        found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


def staged(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read from there, so later jobs only read the parts they need."""
    path = scratch_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BatchTable:
    """An append-only table made of committed batches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.fs = FileSystem(spark, self.root)

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> dict[str, dict]:
        out = {}
        for name in self.fs.list(self._commits):
            if name.startswith("."):
                continue
            out[name] = json.loads(self.fs.read_text(f"{self._commits}/{name}"))
        return out

    def is_committed(self, batch: str) -> bool:
        return self.fs.exists(f"{self._commits}/{batch}")

    def append(self, df: DataFrame, batch: str, files: DataFrame | None = None) -> bool:
        """Write ``df`` as batch ``batch`` unless that batch is already committed; ``files`` are the paths it comes from."""
        if self.is_committed(batch):
            return False
        # Batches of a partitioned table sit below one base folder as values of
        # a hidden ``_batch`` partition, so any set of them reads as one table.
        attempt = f"{batch}-{uuid.uuid4().hex[:8]}"
        data = f"data/_batch={attempt}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{data}")
        self.fs.mkdirs(self._commits)
        record = {"data": data}
        if files is not None:
            record["files"] = f"files/{attempt}"
            files.select("path").write.parquet(f"{self.root}/{record['files']}")
        return self.fs.publish(f"{self._commits}/{batch}", json.dumps(record, ensure_ascii=False))

    def loaded_files(self) -> DataFrame:
        """``path`` of every file in a committed batch."""
        folders = [f"{self.root}/{c['files']}" for c in self.commits().values() if "files" in c]
        return self.spark.read.schema("path string").parquet(*folders) if folders else self.spark.createDataFrame([], "path string")

    def read(self, batches=None) -> DataFrame:
        """Committed batches (all of them, or only those named in ``batches``)."""
        chosen = {b: c for b, c in self.commits().items() if batches is None or b in batches}
        paths = [f"{self.root}/{c['data']}" for c in chosen.values()]
        if not paths:
            if self.schema is None:
                raise ValueError(f"{self.root} has no committed batch and no schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.partition_by:
            reader = reader.option("basePath", f"{self.root}/data")
            if self.schema is not None:
                reader = reader.schema(T.StructType(list(self.schema.fields) + [T.StructField("_batch", T.StringType())]))
            return reader.parquet(*paths).drop("_batch")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)


def write_search_tables(docs: DataFrame, out: str, by_region: bool = True, flat: bool = True) -> None:
    """Write the same documents to a region-partitioned and a flat table.

    The documents are computed once: with both tables, the one by region is made from the flat one.
    """
    if flat:
        docs.write.mode("errorifexists").parquet(f"{out}/flat")
        docs = docs.sparkSession.read.schema(docs.schema).parquet(f"{out}/flat")
    if by_region:
        docs.write.mode("errorifexists").partitionBy("regioncode").parquet(f"{out}/by_region")


def read_search_table(spark: SparkSession, out: str, which: str = "flat") -> DataFrame:
    """Read a stored search table; region codes stay text, '07' is not '7'."""
    df = spark.read.schema(SEARCH_SCHEMA).parquet(f"{out}/{which}")
    return df.select(*[f.name for f in SEARCH_SCHEMA.fields])


def write_postings(postings: DataFrame, out: str) -> None:
    """Store postings range-partitioned and sorted by lexeme, so lookups skip by min/max.

    The row id in the key lets a lexeme that most documents hold fill many files.
    """
    (postings.repartitionByRange("lexeme", "hier_id").sortWithinPartitions("lexeme", "hier_id")
     .write.mode("errorifexists").parquet(out))
