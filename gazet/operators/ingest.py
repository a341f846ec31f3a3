"""Typing and validation of raw archive records.

Raw records are maps from attribute name to string. ``normalized`` maps the
names to column names (lower case; exactly ``id`` and ``desc`` become ``id_``
and ``desc_``). ``typed_value`` casts one raw value to its declared type and
says whether the cast worked; ``reasons`` lists every reason a record cannot
be loaded. Both are plain column expressions over one row per record.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazet.schemas import TABLES, Column as Declared, Table

TRUE_WORDS = ["1", "true", "t", "yes", "y", "on"]
FALSE_WORDS = ["0", "false", "f", "no", "n", "off"]
INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PATH = r"^[+-]?[0-9]+(?:\.[+-]?[0-9]+)*$"
REGION = r"^(?:[1-9][0-9]?|100)$"

Getter = Callable[[str], Column]


def column_name(attribute: Column) -> Column:
    low = F.lower(attribute)
    return F.when(low == "id", "id_").when(low == "desc", "desc_").otherwise(low)


def normalized(attrs: Column) -> Column:
    """The attribute map keyed by column names."""
    return F.transform_keys(attrs, lambda k, v: column_name(k))


def decode_path(raw: Column) -> Column:
    """``'1.2.3'`` to ``[1, 2, 3]``, ``''`` to ``[]``; NULL when a piece is not a 64-bit integer."""
    pieces = F.transform(F.split(raw, r"\."), lambda p: p.try_cast("bigint"))
    parsed = F.when(F.exists(pieces, lambda x: x.isNull()), F.lit(None)).otherwise(pieces)
    return (F.when(raw == "", F.array().cast("array<bigint>"))
            .when(raw.rlike(PATH), parsed))


def typed_value(raw: Column, col: Declared) -> Column:
    """The cast value of ``raw`` (NULL when absent or not castable)."""
    if col.type in ("bigint", "int"):
        return F.regexp_extract(raw, INTEGER, 1).try_cast(col.type)
    if col.type == "boolean":
        word = F.lower(F.regexp_replace(raw, r"^\s+|\s+$", ""))
        return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    if col.type == "date":
        return F.when(raw.rlike(DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if col.type == "path":
        return decode_path(raw)
    return raw


def rendered(value: Column, col: Declared) -> Column:
    """A cast value as text: decimal integers, true/false, yyyy-mm-dd, ``[1,2]``."""
    if col.type == "path":
        return F.concat(F.lit("["), F.array_join(value, ","), F.lit("]"))
    if col.type == "date":
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def _too_long(raw: Column, limit: int) -> Column:
    return (F.length(raw) > limit) & raw.substr(limit + 1, 1 << 30).rlike("[^ ]")


def reasons_for(table: Table, get: Getter) -> Column:
    """Sorted distinct reasons why a record of ``table`` cannot be loaded."""
    out = []
    for col in table.columns:
        raw = get(col.name)
        if col.type != "string":
            out.append(F.when(raw.isNotNull() & typed_value(raw, col).isNull(), F.lit(f"cast:{col.name}")))
        if col.required:
            out.append(F.when(raw.isNull(), F.lit(f"missing:{col.name}")))
        if col.type == "string" and col.limit:
            out.append(F.when(_too_long(raw, col.limit), F.lit(f"long:{col.name}")))
    if table.target == "item_adm":
        region = get("regioncode")
        out.append(F.when(region.isNull() | ~region.rlike(REGION), F.lit("region")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*out))))


def reasons(target: Column, get: Getter) -> Column:
    """Reasons for a record of any table; ``target`` names its table."""
    expr = F.array().cast("array<string>")
    for name, table in TABLES.items():
        expr = F.when(target == name, reasons_for(table, get)).otherwise(expr)
    return expr


def map_getter(norm: Column) -> Getter:
    return lambda name: F.try_element_at(norm, F.lit(name))


def checked_records(files: DataFrame) -> DataFrame:
    """Every record of every routed file with the reasons why it cannot be loaded, one row per record.

    Columns: ``path, modified, target, rec_no, attrs, norm, record_id, reasons``.
    """
    from gazet.sources.archive import scanned_records

    return with_reasons(scanned_records(files))


def with_reasons(records: DataFrame) -> DataFrame:
    """Add ``norm, record_id, reasons`` to rows of ``target, attrs``."""
    named = records.withColumn("norm", normalized(F.col("attrs")))
    return named.select("*", F.try_element_at("attrs", F.lit("ID")).alias("record_id"),
                        reasons(F.col("target"), map_getter(F.col("norm"))).alias("reasons"))


def file_status(checked: DataFrame, files: DataFrame) -> DataFrame:
    """Per routed path of ``files``: ``target, records, rejected`` (records failing a check); 0 for files without records."""
    from gazet.sources.archive import route

    counts = checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.size("reasons") > 0, 1).otherwise(0)).alias("rejected"),
    )
    routed = files.select("path", route(F.col("path"))[0].alias("target")).where(F.col("target").isNotNull()).distinct()
    return routed.join(counts, "path", "left").na.fill(0, ["records", "rejected"])


def valid_records(checked: DataFrame) -> DataFrame:
    """Records of files none of whose records fails: a file loads wholly or not at all."""
    return checked.join(checked.where(F.size("reasons") > 0).select("path"), "path", "left_anti")


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected records with their reasons: ``path, target, record_id, rec_no, reasons, attrs``."""
    return checked.where(F.size("reasons") > 0).select("path", "target", "record_id", F.col("rec_no").cast("bigint").alias("rec_no"), "reasons", "attrs")


def typed_rows(rows: DataFrame, target: str, *others: Column) -> DataFrame:
    """Rows of one table typed per its declared columns (from ``norm``), after the ``others`` as they are."""
    table = TABLES[target]
    get = map_getter(F.col("norm"))
    return rows.where(F.col("target") == target).select(
        *others, *[typed_value(get(c.name), c).alias(c.name) for c in table.columns]
    )


def conform_rows(checked: DataFrame) -> DataFrame:
    """One row per record and declared column: ``path, target, record_id, column, raw, ok, value``."""
    parts = []
    for name, table in TABLES.items():
        get = map_getter(F.col("norm"))
        cells = F.array(*[
            F.struct(
                F.lit(c.name).alias("column"), get(c.name).alias("raw"),
                (get(c.name).isNull() | typed_value(get(c.name), c).isNotNull()).alias("ok"),
                rendered(typed_value(get(c.name), c), c).alias("value"),
            )
            for c in table.columns
        ])
        parts.append(F.when(F.col("target") == name, cells))
    cells = F.coalesce(*parts)
    return checked.select("path", "target", "record_id", F.explode(cells).alias("c")).select(
        "path", "target", "record_id", F.col("c.column").alias("column"), F.col("c.raw").alias("raw"),
        F.col("c.ok").alias("ok"), F.when(F.col("c.ok"), F.col("c.value")).alias("value"),
    )
