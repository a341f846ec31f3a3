"""Audit jobs: repeated loads, broken paths, chains, region and lexeme statistics.

Each job takes a SparkSession and the folder holding the registry tables and
returns a DataFrame. Jobs over search documents build them from the registry
the same way the search-table build does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazet.operators import audit as U
from gazet.operators import graph as G
from gazet.operators.documents import search_documents
from gazet.schemas import ENTITY_KINDS, KIND_ORDER
from gazet.sources.tables import Registry


def _docs(spark: SparkSession, folder: str, *texts: str) -> DataFrame:
    return search_documents(Registry.from_folder(spark, folder), texts=texts)


def duplicate_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded more than once into the entity and hierarchy tables."""
    return U.duplicate_loads(Registry.from_folder(spark, folder))


def unresolved_path_elements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Path elements that no current registry entry resolves, and why."""
    return U.unresolved_path_elements(Registry.from_folder(spark, folder))


def descendant_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active houses, apartments and rooms under each current address object."""
    return U.descendant_counts(Registry.from_folder(spark, folder))


def approx_distinct_per_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct objects per region, within two percent."""
    return U.approx_distinct_per_region(Registry.from_folder(spark, folder).item_adm)


def path_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy rows whose path contradicts their object or parent column."""
    return U.path_consistency(Registry.from_folder(spark, folder).item_adm)


def paths_from_parents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paths rebuilt from parent links, compared with the stored ones."""
    return G.paths_from_parents(Registry.from_folder(spark, folder).item_adm)


def version_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Version chains of every entity table with each chain's latest version."""
    reg = Registry.from_folder(spark, folder)
    out = None
    for kind in KIND_ORDER:
        part = G.version_chains(reg.table(ENTITY_KINDS[kind][0]), kind)
        out = part if out is None else out.unionByName(part)
    return out


def region_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, active documents, empty addresses, objects and lexemes per region."""
    return U.region_summary(_docs(spark, folder, "fulladdress", "fts"))


def geocoder_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct geocoder strings of active documents per region."""
    return U.geocoder_export(_docs(spark, folder, "for_nominatim"))


def lexeme_document_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Document count, occurrences and share of every lexeme."""
    return U.lexeme_document_frequency(_docs(spark, folder, "fts"))


def approx_lexeme_frequency_job(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Lexemes in at least ``phi`` of the documents, estimated without exact counts."""
    return U.approx_lexeme_frequency(_docs(spark, folder, "fts"), phi)


def stop_word_candidates_job(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Lexemes common enough to be stop-list candidates."""
    return U.stop_word_candidates(U.lexeme_document_frequency(_docs(spark, folder, "fts")), threshold)


# --- statements of the same results in plain SQL (DuckDB dialect) --------------
# Used by the test suite to check the jobs on small tables.

PATH_CONSISTENCY_SQL = """
SELECT hier_id, objectid, reasons FROM (
    SELECT id_ AS hier_id, objectid,
           CASE WHEN len(path) = 0 THEN ['empty'] ELSE list_filter([
               CASE WHEN path[-1] IS DISTINCT FROM objectid THEN 'last' END,
               CASE WHEN (CASE WHEN len(path) >= 2 THEN path[-2] END) IS DISTINCT FROM parentobjid
                    THEN 'parent' END,
               CASE WHEN len(list_distinct(path)) < len(path) THEN 'repeat' END], lambda x: x IS NOT NULL)
           END AS reasons
    FROM adm_hierarchy WHERE path IS NOT NULL
) WHERE len(reasons) > 0
"""

DUPLICATE_LOADS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, r.id_, r.objectid, copies FROM "
    f"(SELECT r, count(*) AS copies FROM {t} r GROUP BY r HAVING count(*) > 1)"
    for t in ("addr_objects", "houses", "apartments", "rooms", "adm_hierarchy")
)


def _descendant_counts_sql() -> str:
    from gazet.plans.assembly import CURRENT_VERSIONS_SQL

    return f"""
WITH cur AS ({CURRENT_VERSIONS_SQL}),
h AS (SELECT DISTINCT objectid, path FROM adm_hierarchy WHERE isactive AND path IS NOT NULL),
pairs AS (
    SELECT DISTINCT a.ancestor, c.kind, h.objectid
    FROM h, LATERAL (SELECT unnest(list_distinct(list_slice(h.path, 1, len(h.path) - 1))) AS ancestor) a,
         cur c
    WHERE c.objectid = h.objectid AND c.kind <> 'object' AND len(h.path) > 1
)
SELECT o.objectid,
       count(p.kind) FILTER (WHERE p.kind = 'house') AS houses,
       count(p.kind) FILTER (WHERE p.kind = 'apartment') AS apartments,
       count(p.kind) FILTER (WHERE p.kind = 'room') AS rooms
FROM (SELECT objectid FROM cur WHERE kind = 'object') o LEFT JOIN pairs p ON p.ancestor = o.objectid
GROUP BY o.objectid
"""


DESCENDANT_COUNTS_SQL = _descendant_counts_sql()
