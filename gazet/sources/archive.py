"""Archive files of the registry: routing and XML record extraction.

An archive is a set of files, each a flat XML document with one element per
record and every value in a string attribute. Files arrive as rows of
``path, modified, body``, or lie in a folder, where ``folder_records`` reads them in
splits, so that one file may be larger than any task's memory.

Records are cut out of a file body with regular expressions evaluated in the
JVM: one element per record tag (any namespace prefix), its attributes as a
map of strings, child elements by tag. Values are XML-decoded but otherwise
kept exactly; nothing is type-inferred, so ``PATH="1.10"`` stays ``'1.10'``.
A file's elements become rows before their attributes are read, so no row holds
more than a file's text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.schemas import ROUTING_ORDER, TABLES
from gazet.sources.store import FileSystem

_NS = r"(?:[A-Za-z_][\w.-]*:)?"
_ATTRS = r"""((?:\s+[^\s=/>]+\s*=\s*(?:"[^"]*"|'[^']*'))*)"""
_ATTR_NAME = r"""([^\s=]+)\s*=\s*(?:"[^"]*"|'[^']*')"""
_ATTR_VALUE = r"""[^\s=]+\s*=\s*("[^"]*"|'[^']*')"""
_CHILD = r"<" + _NS + r"([A-Za-z_][\w.-]*)" + _ATTRS + r"\s*/?>"


def route(path: Column) -> tuple[Column, Column]:
    """(target table, record tag) of a file path; NULL when no rule matches."""
    target = None
    tag = None
    for name in reversed(ROUTING_ORDER):
        t = TABLES[name]
        cond = path.rlike(t.rule)
        target = F.when(cond, F.lit(name)) if target is None else F.when(cond, F.lit(name)).otherwise(target)
        tag = F.when(cond, F.lit(t.tag)) if tag is None else F.when(cond, F.lit(t.tag)).otherwise(tag)
    return target, tag


def routed_files(files: DataFrame, only: tuple[str, str, str] | None = None) -> DataFrame:
    """Distinct routed files: ``path, modified, target, tag, body``; of a repeated path the earliest delivery counts.

    ``only`` routes by a rule of its own instead: target, record tag, and what a path must contain.
    """
    target, tag = route(F.col("path")) if only is None else (F.when(F.col("path").rlike(only[2]), F.lit(x)) for x in only[:2])
    first = (files.where(target.isNotNull()).groupBy("path")
             .agg(F.min(F.struct("modified", "body")).alias("first")).select("path", "first.*"))
    return first.select("path", "modified", target.alias("target"), tag.alias("tag"), "body")


def decode_value(quoted: Column) -> Column:
    """Attribute value without its quotes, with XML normalisation and entity decoding."""
    inner = quoted.substr(F.lit(2), F.length(quoted) - 2)
    spaced = F.regexp_replace(inner, r"\r\n|[\t\n\r]", " ")
    decoded = F.xpath_string(F.concat(F.lit("<v>"), spaced, F.lit("</v>")), F.lit("/v"))
    return F.when(spaced.contains("&"), decoded).otherwise(spaced)


def attribute_map(start_tag_attrs: Column) -> Column:
    names = F.regexp_extract_all(start_tag_attrs, F.lit(_ATTR_NAME), 1)
    values = F.transform(F.regexp_extract_all(start_tag_attrs, F.lit(_ATTR_VALUE), 1), decode_value)
    return F.map_from_arrays(names, values)


def without_comments(body: Column) -> Column:
    """The body without comments and character data, whose tags are no elements."""
    return F.when(body.contains("<!"), F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")).otherwise(body)


def _element_pattern(tag: Column) -> Column:
    return F.concat(
        F.lit("(?s)<" + _NS), tag, F.lit(r"(?=[\s/>])" + _ATTRS + r"\s*(?:/>|>(.*?)</" + _NS), tag,
        F.lit(r"\s*>)"),
    )


def record_elements(body: Column, tag: Column) -> Column:
    """Every record element of the body as text, in document order."""
    return F.regexp_extract_all(body, _element_pattern(tag), 0)


def _start_attrs(element: Column) -> Column:
    return F.regexp_extract(element, r"^<[^\s/>]+" + _ATTRS, 1)


def child_elements(element: Column) -> Column:
    """Children of a record element: ``array<struct<tag, attrs>>`` in document order."""
    content = F.regexp_extract(element, r"(?s)^<[^>]*?(?<!/)>(.*)</[^>]+>\s*$", 1)
    kids = F.regexp_extract_all(content, F.lit(_CHILD), 0)
    return F.transform(kids, lambda k: F.struct(
        F.regexp_extract(k, r"^<" + _NS + r"([A-Za-z_][\w.-]*)", 1).alias("tag"),
        attribute_map(F.regexp_extract(k, r"^<[^\s/>]+" + _ATTRS, 1)).alias("attrs"),
    ))


def scanned_records(files: DataFrame, with_children: bool = False, only: tuple[str, str, str] | None = None) -> DataFrame:
    """One row per record of every routed file: ``path, modified, target, rec_no, attrs`` (and ``element``).

    Elements without attributes are not records; ``rec_no`` doesn't count them.
    """
    elements = F.filter(record_elements(without_comments(F.col("body")), F.col("tag")), lambda e: _start_attrs(e) != "")
    rows = routed_files(files, only).select("path", "modified", "target", F.posexplode(elements).alias("rec_no", "element"))
    found = rows.withColumn("attrs", attribute_map(_start_attrs(F.col("element"))))
    return found.select("path", "modified", "target", "rec_no", "attrs", *(["element"] if with_children else []))


# --- folders of large files ----------------------------------------------------

# Rows that say where a comment or character data with tags inside begins or ends.
MARK = "_mark"
LAST = (1 << 63) - 1
_ENDS = {"!--": "-->", "![CDATA[": "]]>"}


def folder_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every routed file below ``root``: ``path`` (below it), ``modified, target, block, rec_no, attrs``.

    A file is read as the pieces between one ``<`` and the next. Spark cuts it into splits, so
    many tasks share a large file and none holds more than a piece. ``block`` (the split's
    first byte) and ``rec_no`` give the order in the file. Rows with the target ``MARK``
    are for ``outside_comments``, which must follow once the rows are stored.
    """
    fs = FileSystem(spark, root)
    below = fs.fs.makeQualified(fs.Path(root)).toUri().getPath().rstrip("/") + "/"
    pieces = spark.read.option("lineSep", "<").option("recursiveFileLookup", "true").text(root)
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = pieces.select(
        file.alias("file"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("rec_no"), F.col("value").alias("piece"))
    found = found.withColumn("path", F.substr("file", F.instr("file", below) + len(below)))
    target, tag = route(F.col("path"))
    element = F.concat(F.lit("<"), F.col("piece"))
    attrs = F.when(F.rlike(element, F.concat(F.lit("^<" + _NS), tag, F.lit(r"(?=\s)" + _ATTRS + r"\s*/?>"))), _start_attrs(element))
    opens = F.coalesce(*[F.when(F.startswith("piece", F.lit(start)) & ~F.contains("piece", F.lit(end)), F.lit(end)) for start, end in _ENDS.items()])
    closes = F.array_join(F.array(*[F.when(F.contains("piece", F.lit(end)), F.lit(end)) for end in _ENDS.values()]), "")
    empty = F.lit(None).cast("map<string,string>")
    rows = F.array_compact(F.array(
        F.when(F.length(attrs) > 0, F.struct(target.alias("target"), attribute_map(attrs).alias("attrs"))),
        F.when(opens.isNotNull() | (closes != ""), F.struct(F.lit(MARK).alias("target"), F.create_map(F.lit("opens"), opens, F.lit("closes"), closes).alias("attrs"))),
    ))
    return found.where(target.isNotNull()).select("path", "modified", "block", "rec_no", F.explode(rows).alias("row")).select("path", "modified", "row.target", "block", "rec_no", "row.attrs")


def _hidden(marks: DataFrame) -> DataFrame:
    """Stretches of files inside a comment or character data: ``file, first, last`` (block and piece)."""
    def run(batches):
        file, waits, first = None, None, None
        for batch in batches:
            found = []
            for path, block, at, opens, closes in zip(*(c.to_pylist() for c in batch.columns)):
                if path != file:
                    if waits:
                        found.append((file, *first, LAST, LAST))
                    file, waits = path, None
                if waits and waits in closes:
                    found.append((file, *first, block, at))
                    waits = None
                elif not waits and opens:
                    waits, first = opens, (block, at)
            yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema)
        if waits:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (file, *first, LAST, LAST)))], schema)

    names = ["file", "b1", "n1", "b2", "n2"]
    schema = pa.schema([("file", pa.string()), *((n, pa.int64()) for n in names[1:])])
    own = marks.select("path", "block", "rec_no", F.col("attrs")["opens"].alias("opens"), F.col("attrs")["closes"].alias("closes"))
    # Most marks are ends of comments without tags; only files with others need a look.
    some = own.join(own.where("opens is not null").select("path").distinct(), "path", "left_semi").repartition("path").sortWithinPartitions("path", "block", "rec_no")
    found = some.mapInArrow(run, "file string, b1 long, n1 long, b2 long, n2 long")
    return found.select("file", F.struct(F.col("b1").alias("block"), F.col("n1").alias("rec_no")).alias("first"), F.struct(F.col("b2").alias("block"), F.col("n2").alias("rec_no")).alias("last"))


def outside_comments(records: DataFrame) -> DataFrame:
    """The stored ``folder_records`` without marks and without records inside comments or character data."""
    hidden = _hidden(records.where(F.col("target") == MARK)).checkpoint()
    rows = records.where(F.col("target") != MARK)
    if hidden.isEmpty():
        return rows
    place = F.struct("block", "rec_no")
    return rows.join(hidden, (F.col("path") == F.col("file")) & (place >= F.col("first")) & (place <= F.col("last")), "left_anti")
