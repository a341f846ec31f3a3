"""Data-quality audits of a loaded registry and of its search documents.

All audits are single distributed aggregations: hot keys (a region's id
heads every path of its region) are reduced map-side before the shuffle, and
no group is ever collected into one task.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazet.operators import registry as R
from gazet.schemas import KIND_ORDER, ENTITY_KINDS, TABLES
from gazet.session import checkpoint_root
from gazet.sources.store import staged
from gazet.sources.tables import Registry

# Tables checked for repeated loads, in the order they are reported.
LOADED_TABLES = ("object", "house", "apartment", "room", "item_adm")


def duplicate_loads(reg: Registry) -> DataFrame:
    """Rows present more than once with equal values in every column.

    Grouping on every column treats NULLs as equal and compares arrays
    element by element; partial aggregation keeps the shuffle to one row per
    distinct row and map task.
    """
    out = None
    for target in LOADED_TABLES:
        df = reg.table(target)
        rep = (
            df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(TABLES[target].stored).alias("table_name"), "id_", "objectid", "copies")
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def unresolved_path_elements(reg: Registry) -> DataFrame:
    """Path elements without a component, with why: unknown, not_current or untyped."""
    elements = (
        reg.item_adm.where(F.col("path").isNotNull())
        .select(F.explode(F.array_distinct("path")).alias("element"))
        .groupBy("element").agg(F.count(F.lit(1)).alias("rows"))
    )
    comp = R.components(reg).select(F.col("objectid").alias("element"))
    missing = elements.join(comp, "element", "left_anti")
    known = None
    for kind in KIND_ORDER:
        ids = reg.table(ENTITY_KINDS[kind][0]).select(
            F.col("objectid").alias("element"), R.is_current().alias("cur"))
        known = ids if known is None else known.unionByName(ids)
    status = known.groupBy("element").agg(F.max(F.col("cur").cast("int")).alias("cur"))
    labelled = missing.join(status, "element", "left")
    reason = (F.when(F.col("cur").isNull(), "unknown").when(F.col("cur") == 0, "not_current")
              .otherwise("untyped"))
    return labelled.select("element", reason.alias("reason"), "rows")


def descendant_counts(reg: Registry) -> DataFrame:
    """Distinct current houses, apartments and rooms below each current address object."""
    cur = R.current_versions(reg)
    h = reg.item_adm.where(F.col("isactive") & F.col("path").isNotNull()).select("objectid", "path").distinct()
    # (ancestor, descendant) for every element before the last one.
    pairs = h.select(
        "objectid",
        F.explode(F.array_distinct(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))))).alias("ancestor"),
    )
    below = cur.where(F.col("kind") != "object").select("kind", "objectid")
    tagged = pairs.join(below, "objectid").select("ancestor", "kind", "objectid").distinct()
    counts = tagged.groupBy("ancestor").agg(*[
        F.count(F.when(F.col("kind") == k, 1)).alias(k + "s") for k in ("house", "apartment", "room")
    ])
    objects = cur.where(F.col("kind") == "object").select("objectid")
    out = objects.join(counts, objects["objectid"] == counts["ancestor"], "left")
    return out.select("objectid", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("houses", "apartments", "rooms")])


# Relative standard deviation of the distinct-count sketch. A 2% bound at
# 99% confidence needs rsd <= 0.02 / 2.58; 0.005 leaves ample margin.
DISTINCT_RSD = 0.005


def approx_distinct_per_region(hierarchy: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct objects per region, merged map-side."""
    return hierarchy.groupBy("regioncode").agg(
        F.approx_count_distinct("objectid", rsd=rsd).cast("bigint").alias("est_objects"))


def path_consistency(hierarchy: DataFrame) -> DataFrame:
    """Rows whose path disagrees with their own object and parent columns."""
    p = F.col("path")
    last = ~F.try_element_at(p, F.lit(-1)).eqNullSafe(F.col("objectid"))
    parent = ~F.try_element_at(p, F.lit(-2)).eqNullSafe(F.col("parentobjid"))
    repeat = F.size(F.array_distinct(p)) < F.size(p)
    rules = F.array_compact(F.array(
        F.when(last, F.lit("last")), F.when(parent, F.lit("parent")), F.when(repeat, F.lit("repeat"))))
    reasons = F.when(F.size(p) == 0, F.array(F.lit("empty"))).otherwise(rules)
    return (hierarchy.where(p.isNotNull())
            .select(F.col("id_").alias("hier_id"), "objectid", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def region_summary(docs: DataFrame) -> DataFrame:
    """Per region: documents, active ones, empty addresses, distinct objects and lexemes."""
    # Written once, as documents cost far more to make than to read for each of the two counts.
    docs = staged(docs.select("regioncode", F.col("struct.isactive").alias("active"), (F.col("fulladdress") == "").alias("empty"),
                              F.col("struct.objectid").alias("objectid"), F.col("fts.lexeme").alias("lexemes")), "region-summary")
    base = docs.groupBy("regioncode").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if("active").alias("active"),
        F.count_if("empty").alias("empty_address"),
        F.countDistinct("objectid").alias("objects"),
    )
    lex = (docs.select("regioncode", F.explode("lexemes").alias("lexeme")).distinct()
           .groupBy("regioncode").agg(F.count(F.lit(1)).alias("lexemes")))
    return base.join(lex, "regioncode", "left").select(
        "regioncode", *[F.col(c).cast("bigint").alias(c) for c in ("docs", "active", "empty_address", "objects")],
        F.coalesce("lexemes", F.lit(0)).cast("bigint").alias("lexemes"))


def geocoder_export(docs: DataFrame) -> DataFrame:
    """Distinct geocoder strings of active documents per region, with their document counts."""
    active = docs.where(F.col("struct.isactive") & (F.col("for_nominatim") != ""))
    return active.groupBy("regioncode", "for_nominatim").agg(F.count(F.lit(1)).alias("docs"))


def lexeme_document_frequency(docs: DataFrame) -> DataFrame:
    """Per lexeme: documents holding it, total positions and share of all documents."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("fts").checkpoint(eager=True)  # built once for both the count and the counts
    n = docs.count()
    freq = (docs.select(F.inline("fts"))
            .groupBy("lexeme").agg(F.count(F.lit(1)).alias("docs"),
                                   F.sum(F.size("positions")).cast("bigint").alias("occurrences")))
    return freq.select("lexeme", "docs", "occurrences",
                       (F.col("docs") / F.lit(float(n) if n else float("nan"))).alias("share"))


def stop_word_candidates(frequency: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Lexemes whose document share is at least ``threshold``."""
    return frequency.where(F.col("share") >= threshold).select("lexeme", "docs", "share")


# --- frequent lexemes without exact counting ---------------------------------

FREQUENT_SCHEMA = T.StructType([
    T.StructField("lexeme", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("n_docs", T.LongType()),
])


def _summary_rows(lexemes: list[str], counts: list[int], n_docs: int) -> pa.RecordBatch:
    """Counters, and a row without lexeme that holds the number of documents."""
    return pa.RecordBatch.from_arrays(
        [pa.array([*lexemes, None], pa.string()), pa.array([*counts, 0], pa.int64()), pa.array([0] * len(lexemes) + [n_docs], pa.int64())],
        names=["lexeme", "count", "n_docs"])


def _frequent_summary(error: float):
    """Per-partition Misra-Gries summary, scaled so its error stays below ``error`` per document.

    A partition with D documents and W lexeme occurrences keeps k = ceil(W /
    (error * D)) counters: it subtracts the (k+1)-th largest count from all
    counts and drops those left at zero, so every kept count undercounts by
    at most W / (k+1) <= error * D. Summed over partitions the error stays
    within error * N and no estimate ever exceeds its true count.
    """

    def run(batches):
        counts: dict[str, int] = {}
        n_docs = 0
        for b in batches:
            n_docs += b.num_rows
            # Arrow counts a batch, so Python sees each of its lexemes once.
            found = b.column(0).flatten().value_counts()
            for x, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                counts[x] = counts.get(x, 0) + n
        if not counts:
            yield _summary_rows([], [], n_docs)
            return
        s = pd.Series(counts)
        total = int(s.sum())
        k = max(1, math.ceil(total / (error * n_docs)))
        if len(s) > k:
            cut = int(s.nlargest(k + 1).iloc[-1])
            s = s[s > cut] - cut
        yield _summary_rows(list(s.index), s.tolist(), n_docs)

    return run


def approx_lexeme_frequency(docs: DataFrame, phi: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Lexemes held by at least ``phi`` of the documents, by mergeable frequent-item summaries.

    Estimates never exceed the true document count and fall short of it by
    at most ``error`` times the number of documents, so every lexeme at or
    above ``phi`` is reported and none below ``phi - error``.
    """
    summaries = docs.select(F.col("fts.lexeme").alias("lexemes")).mapInArrow(
        _frequent_summary(error), FREQUENT_SCHEMA)
    merged = summaries.groupBy("lexeme").agg(F.sum("count").alias("est_docs"), F.sum("n_docs").alias("n"))
    checkpoint_root(docs.sparkSession)
    merged = merged.checkpoint(eager=True)
    n = merged.where(F.col("lexeme").isNull()).select("n").first()
    total = (n[0] or 0) if n else 0
    return (merged.where(F.col("lexeme").isNotNull() & (F.col("est_docs") >= (phi - error) * total))
            .select("lexeme", F.col("est_docs").cast("bigint").alias("est_docs")))
