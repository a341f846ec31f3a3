"""Whole rows kept or dropped by their text, without a join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, text_col: str, start: Callable[[], Callable[[list[str | None]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` for whose texts the function that ``start`` makes, once a task, gives True."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
