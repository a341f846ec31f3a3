"""Continuous ingest of archive files as they arrive.

The files table is read as a Structured Streaming source. Each micro-batch
drops paths seen in earlier batches (an anti-join against the committed file
log, so the check stays distributed), validates the new files and appends
every wholly valid file to its table; rejected records go to quarantine with
their reasons. All writes are batch-committed appends named after the batch
id, and the file log is written last, so a batch replayed after a stop skips
what it already committed and no file is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.operators import ingest as I
from gazet.schemas import ALL_TARGETS
from gazet.sources.store import BatchTable, staged

FILE_LOG_SCHEMA = "path string, target string, rows_appended bigint, records_rejected bigint"


def file_log(spark: SparkSession, out: str) -> BatchTable:
    from pyspark.sql.types import _parse_datatype_string

    return BatchTable(spark, f"{out}/_files", _parse_datatype_string(FILE_LOG_SCHEMA))


def ingest_file_stream(spark: SparkSession, source: str, store, checkpoint: str,
                       pattern: str = "*.parquet", max_files: int | None = None) -> BatchTable:
    """Run the file stream into ``store`` (a ``RegistryStore``) until no input is left."""
    log = file_log(spark, store.root)
    from gazet.streaming.search import file_stream

    stream = file_stream(spark, "path string, modified timestamp, body string", source, pattern, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"
        if log.is_committed(name):
            return
        seen = log.read().select("path")
        fresh = batch.join(seen, "path", "left_anti")
        checked = staged(I.checked_records(fresh), "checked-records", "target")
        for target in ALL_TARGETS:
            store.table(target).append(I.typed_rows(I.valid_records(checked.where(F.col("target") == target)), target), name)
        store.quarantine().append(I.quarantine(checked), name)
        status = I.file_status(checked, fresh).select(
            "path", "target",
            F.when(F.col("rejected") == 0, F.col("records")).otherwise(0).cast("bigint").alias("rows_appended"),
            F.col("rejected").cast("bigint").alias("records_rejected"))
        log.append(status, name)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return log
