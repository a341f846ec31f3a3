"""Jobs that assemble addresses and search documents from a loaded registry.

Each job takes a SparkSession and the folder holding the registry tables and
returns a DataFrame; parameters have defaults suited to routine runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.operators import registry as R
from gazet.operators.documents import (
    PART_FIELDS,
    TAKES,
    assembled_rows,
    document_columns,
    document_json,
    full_addresses,
    resolve_elements,
    search_documents,
)
from gazet.operators.history import address_history
from gazet.session import scratch_folder
from gazet.sources.store import read_search_table, staged, write_search_tables
from gazet.sources.tables import Registry


def current_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen current version of every object, per entity kind."""
    return R.current_versions(Registry.from_folder(spark, folder))


def one_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The single dictionary row each join key resolves to."""
    return R.one_per_key_report(Registry.from_folder(spark, folder))


def object_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """'type name' + name for every current address object whose type is known."""
    return R.entity_labels(Registry.from_folder(spark, folder), "object")


def house_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """'type name' + house number for every current house whose type is known."""
    return R.entity_labels(Registry.from_folder(spark, folder), "house")


def apartment_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """'type name' + number for every current apartment whose type is known."""
    return R.entity_labels(Registry.from_folder(spark, folder), "apartment")


def room_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """'type name' + number for every current room whose type is known."""
    return R.entity_labels(Registry.from_folder(spark, folder), "room")


def component_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label, term and geocoder value of every id, each from the first kind that has one."""
    return R.components(Registry.from_folder(spark, folder)).select("objectid", "label", "term", "geo")


def untyped_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current entities whose type is missing from its dictionary."""
    return R.untyped_entities(Registry.from_folder(spark, folder))


def resolve_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every hierarchy path with its component, in path order."""
    reg = Registry.from_folder(spark, folder)
    comp = R.components(reg)
    h = reg.item_adm.where(F.col("path").isNotNull())
    el = h.select(F.col("id_").alias("hier_id"), "objectid",
                  F.posexplode("path").alias("pos0", "element"))
    joined = resolve_elements(el, comp)
    return joined.select("hier_id", "objectid", (F.col("pos0") + 1).cast("int").alias("pos"),
                         "element", "label", "term", "geo")


def _rows(spark: SparkSession, folder: str, fields: tuple[str, ...] = PART_FIELDS) -> DataFrame:
    return document_columns(assembled_rows(Registry.from_folder(spark, folder), fields=fields))


def full_address_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable full address of every hierarchy row."""
    return _rows(spark, folder, TAKES["fulladdress"]).select(F.col("id_").alias("hier_id"), "objectid", "regioncode",
                                       "fulladdress")


def search_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bare names and numbers of every hierarchy row, the text that is indexed."""
    return _rows(spark, folder, TAKES["search_text"]).select(F.col("id_").alias("hier_id"), "objectid",
                                       F.col("search_text").alias("text"))


def address_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every object's full address from its first day on, with a row for each day that changes it."""
    return address_history(Registry.from_folder(spark, folder))


def geocoder_address_job(spark: SparkSession, folder: str) -> DataFrame:
    """Object names and house numbers of every hierarchy row, for a geocoder."""
    return _rows(spark, folder, TAKES["for_nominatim"]).select(F.col("id_").alias("hier_id"), "objectid", "for_nominatim")


def lexeme_vector_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexemes and positions of every hierarchy row's search text."""
    return _rows(spark, folder, TAKES["fts"]).select(F.col("id_").alias("hier_id"), "objectid", "fts")


def hierarchy_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and level of each path element, to audit the registry's shape."""
    rows = assembled_rows(Registry.from_folder(spark, folder), fields=("kind", "level"))
    shape = F.transform(
        "parts",
        lambda p: F.when(p["kind"] == "object", p["level"]).when(p["kind"].isNull(), F.lit("?"))
        .otherwise(p["kind"]),
    )
    return rows.select(F.col("id_").alias("hier_id"), "objectid",
                       F.size("path").cast("int").alias("depth"), shape.alias("shape"))


def document_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bookkeeping object of every document, as a struct and as JSON text."""
    h = Registry.from_folder(spark, folder).item_adm.where(F.col("path").isNotNull())
    s = F.struct(F.col("isactive"), F.col("updatedate"), F.col("objectid"), F.col("id_").alias("id"))
    return h.select(s.alias("struct")).select("struct", document_json("struct").alias("json"))


def search_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of the registry, built in memory (no tables written)."""
    return search_documents(Registry.from_folder(spark, folder))


def search_table_build_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the search documents and write them by region and flat; return the flat table."""
    out = out or scratch_folder(spark, "search-table")
    docs = search_documents(Registry.from_folder(spark, folder))
    write_search_tables(docs, out)
    return read_search_table(spark, out, "flat")


def address_preview_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Full addresses of the ``n`` hierarchy rows with the smallest ids."""
    reg = Registry.from_folder(spark, folder)
    # The rows are written once, so all that follows sees the same choice among equal ids.
    first = staged(reg.item_adm.where(F.col("path").isNotNull()).orderBy(F.col("id_").asc_nulls_last()).limit(n), "first-rows")
    return full_addresses(reg, first, "id_").select("id_", "fulladdress")


def postings_build_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invert the documents into one row per document and lexeme, stored sorted by lexeme."""
    from gazet.sources.store import write_postings

    out = out or scratch_folder(spark, "postings")
    docs = search_documents(Registry.from_folder(spark, folder), texts=("fts",))
    postings = docs.select(
        F.col("struct.id").alias("hier_id"), F.col("struct.objectid").alias("objectid"), "regioncode",
        F.inline("fts"),
    )
    write_postings(postings, out)
    return spark.read.parquet(out)



# --- statements of the same results in plain SQL (DuckDB dialect) --------------
# Used by the test suite to check the jobs on small tables.

CURRENT_ROWS_SQL = """
    SELECT DISTINCT 'object' AS kind, objectid, id_, updatedate, name AS value, level, typename AS type_value
    FROM addr_objects WHERE isactive AND isactual
    UNION ALL SELECT DISTINCT 'house', objectid, id_, updatedate, housenum, NULL, CAST(housetype AS VARCHAR)
    FROM houses WHERE isactive AND isactual
    UNION ALL SELECT DISTINCT 'apartment', objectid, id_, updatedate, number, NULL, CAST(aparttype AS VARCHAR)
    FROM apartments WHERE isactive AND isactual
    UNION ALL SELECT DISTINCT 'room', objectid, id_, updatedate, number, NULL, CAST(roomtype AS VARCHAR)
    FROM rooms WHERE isactive AND isactual
"""

CURRENT_VERSIONS_SQL = f"""
SELECT kind, objectid, id_, updatedate, value FROM ({CURRENT_ROWS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY kind, objectid ORDER BY updatedate DESC, id_ DESC) = 1
"""

ONE_PER_KEY_SQL = """
SELECT family, level, shortname, key_id, id_, name FROM (
    SELECT 'addr_object_types' AS family, level, shortname, CAST(NULL AS BIGINT) AS key_id, id_, name,
           isactive, updatedate FROM addr_object_types
    UNION ALL SELECT 'house_types', NULL, NULL, id_, id_, name, isactive, updatedate FROM house_types
    UNION ALL SELECT 'apartment_types', NULL, NULL, id_, id_, name, isactive, updatedate FROM apartment_types
    UNION ALL SELECT 'room_types', NULL, NULL, id_, id_, name, isactive, updatedate FROM room_types
) d
QUALIFY row_number() OVER (PARTITION BY family, level, shortname, key_id
                           ORDER BY isactive DESC, updatedate DESC, id_ DESC) = 1
"""

OBJECT_LABELS_SQL = f"""
WITH cur AS (
    SELECT objectid, value, level, type_value FROM ({CURRENT_ROWS_SQL}) r WHERE kind = 'object'
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY updatedate DESC, id_ DESC) = 1
), types AS ({ONE_PER_KEY_SQL})
SELECT c.objectid, lower(t.name) || ' ' || c.value AS label
FROM cur c JOIN types t
  ON t.family = 'addr_object_types' AND TRY_CAST(c.level AS INTEGER) = t.level AND c.type_value = t.shortname
"""
