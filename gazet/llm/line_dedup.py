"""Removal of lines that repeat across documents.

A line is known by a 128-bit hash of its key: the line without white space at its
ends, A-Z in lower case. The hashes are dealt out by range and sorted by document
and position, so that one pass over each range meets a line's first occurrence
first and can count its documents. What comes back is not text but a bitmap for each
document that loses lines, and ``apply_bitmaps`` cuts the text with it.

Defined results: a NULL or empty text is one empty line; lines whose key is
shorter than ``min_chars`` are never dropped; rows equal in id and text count as one
document and lose the same lines; NULL ids are ids like any other; an empty table
gives an empty result. Other columns pass through ``drop_repeated_lines`` as they are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space as in the class [\x20\x09-\x0D].
WHITE_SPACE = " \t\n\x0b\f\r"
# Occurrences of one line are spread over this many ranges, so a line that a third
# of all documents share is not one task's work.
SPREAD = 32
WORD_BITS = 62


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_docs: int = 2, min_chars: int = 1, keep_first: bool = True,
) -> DataFrame:
    """One row for each document that loses lines: ``doc``, ``text_hash``, ``dropped``.

    A line repeats if at least ``min_docs`` documents hold it. With ``keep_first`` its
    first occurrence, in order of document and position, stays. ``dropped`` is a
    bitmap of 62 lines a word, cut after the last dropped line; lines beyond it stay.
    """
    doc = [F.col("doc"), F.col("text_hash")]
    lines = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), text_lines(F.col(text_col)).alias("lines"))
        .select(*doc, F.posexplode("lines").alias("pos", "line"))
        .select(*doc, "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= max(min_chars, 1))
        .select(
            *doc, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("doc", "text_hash"), F.lit(SPREAD)).cast("tinyint").alias("part"),
        )
    )
    # Sorted by document within a range, a document's first line of a key differs from the row before.
    ordered = Window.partitionBy("h1", "h2", "part").orderBy("doc", "text_hash", "pos")
    before = F.lag(F.struct("doc", "text_hash")).over(ordered)
    seen = lines.repartitionByRange("h1", "h2", "part").withColumn("opens", ~before.eqNullSafe(F.struct("doc", "text_hash")))
    repeated = (
        seen.where("opens").groupBy("h1", "h2")
        .agg(F.count("*").alias("docs"), F.min(F.struct("doc", "text_hash", "pos")).alias("first"))
        .where(F.col("docs") >= min_docs)
        .select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), "first")
    )
    dropped = seen.join(repeated, (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")))
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "text_hash", "pos").eqNullSafe(F.col("first")))
    # Repeated rows bring the same positions again; OR takes them once.
    words = dropped.groupBy(*doc, F.expr(f"cast(pos div {WORD_BITS} as int)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits"))
    return words.groupBy(*doc).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("sparse")).select(
        *doc,
        F.transform(
            F.sequence(F.lit(0), F.array_max(F.map_keys("sparse"))),
            lambda word: F.coalesce(F.element_at("sparse", word), F.lit(0).cast("bigint")),
        ).alias("dropped"),
    )


def kept_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines that the bitmap marks, joined by newlines."""
    def stays(_: Column, pos: Column) -> Column:
        word = F.coalesce(F.get(dropped, F.floor(pos / WORD_BITS).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(word, pos % WORD_BITS) == 0

    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(text_lines(text), stays), "\n"))


def dropped_count(dropped: Column) -> Column:
    return F.coalesce(F.aggregate(dropped, F.lit(0).cast("bigint"), lambda n, word: n + F.bit_count(word)), F.lit(0).cast("bigint"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the bitmap of its document as ``__dropped`` (NULL: no line goes)."""
    marks = bitmaps.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped"))
    return docs.join(
        marks.hint("shuffle_hash"),
        (F.xxhash64(docs[text_col]) == F.col("__hash")) & docs[id_col].eqNullSafe(F.col("__doc")), "left",
    ).drop("__doc", "__hash")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """``docs`` with the repeated lines cut from its text; ``rule`` as in ``repeated_line_bitmaps``."""
    # The row goes as one column, so no name of its own can clash.
    bitmaps, row = repeated_line_bitmaps(docs, id_col, text_col, **rule), F.col("row")
    marked = docs.select(F.struct("*").alias("row")).join(
        bitmaps.hint("shuffle_hash"), (F.xxhash64(row[text_col]) == F.col("text_hash")) & row[id_col].eqNullSafe(F.col("doc")), "left")
    text = F.when(F.col("dropped").isNull(), row[text_col]).otherwise(kept_lines(row[text_col], F.col("dropped")))
    return marked.select(*[(text if c == text_col else row[c]).alias(c) for c in docs.columns])
