"""Addresses for the post and of the municipal hierarchy, with the update archives applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazet.operators import ingest as I
from gazet.operators.documents import full_addresses
from gazet.plans.ingest import RegistryStore, updated_registry
from gazet.schemas import TABLES
from gazet.session import scratch_folder
from gazet.sources.archive import child_elements, scanned_records
from gazet.sources.store import BatchTable, staged
from gazet.sources.tables import read_registry_files

DATE, NUMBER = TABLES["house"].column("updatedate"), TABLES["house"].column("objectid")


def latest_paths(hierarchy: DataFrame) -> DataFrame:
    """Of each object's active rows with a path, the one updated last, then with the greatest id."""
    rows = hierarchy.where("isactive AND path IS NOT NULL")
    whole = F.struct(*rows.columns)
    return rows.groupBy("objectid").agg(F.max_by(whole, F.struct("updatedate", "id_", "path")).alias("row")).select("row.*")


def house_parameters(files: DataFrame) -> DataFrame:
    """``objectid, updatedate, type, value`` of every parameter that has them all.

    Parameters come in files of their own and as children of house records; those take the id
    and date of their house, and count only if its file is valid.
    """
    def value(attrs: str, name: str) -> Column:
        return F.try_element_at(F.col(attrs), F.lit(name))

    own = scanned_records(files, only=("param", "PARAM", r"AS_HOUSES_PARAMS_\d")).select(
        value("attrs", "OBJECTID").alias("objectid"), value("attrs", "UPDATEDATE").alias("updatedate"), "attrs")
    rule = TABLES["house"]
    houses = I.valid_records(staged(I.with_reasons(scanned_records(files, with_children=True, only=("house", rule.tag, rule.rule))), "house-records"))
    inside = houses.select("attrs", F.explode(child_elements(F.col("element"))).alias("child")).where("child.tag = 'PARAM'").select(
        value("attrs", "OBJECTID").alias("objectid"), value("attrs", "UPDATEDATE").alias("updatedate"), F.col("child.attrs").alias("attrs"))
    return own.unionByName(inside).select(
        I.typed_value(F.col("objectid"), NUMBER).alias("objectid"), I.typed_value(F.col("updatedate"), DATE).alias("updatedate"),
        I.typed_value(value("attrs", "TYPEID"), NUMBER).alias("type"), value("attrs", "VALUE").alias("value")).dropna()


def postal_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Postcode and full address of every house with a delivered postcode; the latest postcode counts."""
    registry = updated_registry(spark, folder)
    types = registry.paramtype.where("code = 'PostIndex'").select(F.col("id_").alias("type")).distinct()
    codes = house_parameters(read_registry_files(spark, folder)).join(types, "type", "left_semi")
    # The latest, then the smallest in code-point order.
    latest = codes.groupBy("objectid").agg(F.min(F.struct(-F.unix_date("updatedate"), "value")).alias("first")).select("objectid", F.col("first.value").alias("postcode")).checkpoint()
    rows = latest_paths(registry.item_adm.join(latest, "objectid", "left_semi"))
    return latest.join(full_addresses(registry, rows), "objectid", "left").select("objectid", "postcode", "fulladdress")


def municipal_addresses_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The municipal full address of every object of that hierarchy, beside the administrative one.

    The municipal rows are kept in a table of their own below ``out``, with a quarantine. Both
    addresses are built in one pass over the same components.
    """
    out = out or scratch_folder(spark, "municipal")
    registry, table = updated_registry(spark, folder), TABLES["item_adm"]
    checked = staged(I.with_reasons(scanned_records(read_registry_files(spark, folder), only=("item_adm", table.tag, "AS_MUN_HIERARCHY"))), "municipal-records")
    stored = BatchTable(spark, f"{out}/item_mun", table.schema, ["regioncode"])
    stored.append(I.typed_rows(I.valid_records(checked), "item_adm"), "load")
    RegistryStore(spark, out).quarantine().append(I.quarantine(checked), "load")
    municipal = latest_paths(stored.read().select(*table.names)).withColumn("source", F.lit("municipal"))
    administrative = latest_paths(registry.item_adm.join(municipal, "objectid", "left_semi")).withColumn("source", F.lit("administrative"))
    both = full_addresses(registry, municipal.unionByName(administrative).checkpoint(), "source")
    return both.groupBy("objectid").agg(*[F.max(F.when(F.col("source") == s, F.col("fulladdress"))).alias(s) for s in ("municipal", "administrative")])
