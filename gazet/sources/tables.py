"""Access to a loaded registry: the ten typed tables as DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gazet.schemas import TABLES


def _table_path(folder: str, stored: str) -> str:
    for candidate in (f"{stored}.parquet", stored):
        full = os.path.join(folder, candidate)
        if os.path.exists(full) or "://" in folder:
            return full
    return os.path.join(folder, f"{stored}.parquet")


def read_table(spark: SparkSession, folder: str, stored: str) -> DataFrame:
    """Read one stored table (``<folder>/<stored>.parquet``) with its declared schema.

    Declared schemas keep region codes as text and paths as arrays, whatever a
    schema inference would guess.
    """
    for t in TABLES.values():
        if t.stored == stored:
            return spark.read.schema(t.schema).parquet(_table_path(folder, stored))
    return spark.read.parquet(_table_path(folder, stored))


@dataclass
class Registry:
    """The five type dictionaries, four entity tables and the hierarchy."""

    addressobjecttype: DataFrame
    housetype: DataFrame
    apartmenttype: DataFrame
    roomtype: DataFrame
    paramtype: DataFrame
    object: DataFrame
    house: DataFrame
    apartment: DataFrame
    room: DataFrame
    item_adm: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Registry":
        return cls(**{target: read_table(spark, folder, t.stored) for target, t in TABLES.items()})

    def table(self, target: str) -> DataFrame:
        return getattr(self, target)

    def replace(self, **tables: DataFrame) -> "Registry":
        current = {target: self.table(target) for target in TABLES}
        current.update(tables)
        return Registry(**current)


def read_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored free-text searches: ``query_id, asked_at, text``."""
    return spark.read.parquet(_table_path(folder, "address_queries"))


def read_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files as rows of ``path, modified, body``."""
    return spark.read.parquet(_table_path(folder, "registry_files"))
