"""Token counts of the sections of a text.

A document is encoded once and whole, as a model would read it. Its tokens' spans are
then joined to the spans of its sections, so the counts of all sections add up to the
document's. Tokens over a boundary go by the rule ``crossing``:

- ``start``: to the section that holds the token's first byte
- ``end``: to the section that holds its last byte
- ``share``: to each section by the share of bytes that lie in it

Sections are a document's paragraphs (lines that end in a newline, which counts to its
line), or any columns joined by newlines, as given by ``fields``. Defined results: NULL
and empty texts have one empty section; NULL fields are empty; repeated rows are counted
each; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazet.llm.byte_bpe import byte_lengths, encoder

RULES = ("start", "end", "share")


def section_counts(token_ends: np.ndarray, section_ends: np.ndarray, crossing: str) -> np.ndarray:
    """Tokens of each section; both arrays hold ascending ends, in bytes, of spans that follow each other."""
    if crossing == "end":
        return np.diff(np.searchsorted(token_ends, section_ends, "right"), prepend=0).astype(float)
    starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    if crossing == "start":
        return np.diff(np.searchsorted(starts, section_ends, "left"), prepend=0).astype(float)
    # The number of tokens before each boundary, a cut token by its share.
    ends = np.concatenate(([0], token_ends))
    return np.diff(np.interp(section_ends, ends, np.arange(len(ends))), prepend=0)


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",),
    crossing: str = "start",
) -> DataFrame:
    """``doc``, ``n_tokens``, ``sections`` (number, tokens) for every row; ``tokenizer`` is a file's content.

    With one field the sections are its lines, with several they are the fields.
    """
    if crossing not in RULES:
        raise ValueError(f"crossing must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, encode = byte_lengths(tokenizer), encoder(tokenizer).encode
        for batch in batches:
            columns = [[x or "" for x in c.to_pylist()] for c in batch.columns[1:]]
            texts = columns[0] if len(columns) == 1 else ["\n".join(row) for row in zip(*columns)]
            totals, counts = [], []
            for row, (text, ids) in enumerate(zip(texts, encode(texts))):
                parts = text.split("\n") if len(columns) == 1 else [c[row] for c in columns]
                ends = np.cumsum([len(p.encode()) + 1 for p in parts])
                ends[-1] -= 1
                totals.append(len(ids))
                counts.append(section_counts(np.cumsum(lengths[ids]), ends, crossing))
            offsets = np.cumsum([0, *map(len, counts)])
            values = pa.array(np.concatenate(counts) if counts else np.zeros(0))
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["doc", "n_tokens", "sections"])

    docs = docs.select(F.col(id_col).alias("doc"), *[F.col(f).cast("string").alias(f"f{n}") for n, f in enumerate(fields)])
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n_tokens long, sections array<double>")
