"""Addresses through time.

An object's address changes on the days when its path changes or when a part of the path
gets another label. Only those days are looked at: each object's path versions are
joined to the label versions of their elements, the days on which one of them starts are
collected, and the address is built for each.

A version holds from its start until the next start; the first one also holds before. Of rows
that start on one day the last updated counts, then the greatest id.

An element meets one row, with all its label versions, so a region on every path is no
hot key that adaptive execution couldn't split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazet.operators.registry import labelled
from gazet.schemas import ENTITY_KINDS, KIND_ORDER
from gazet.sources.tables import Registry


def versions(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``keys`` and ``versions``: the value in force from each ``start`` on, in order."""
    latest = rows.groupBy(*keys, "startdate").agg(F.max_by(F.struct(value.alias("value")), F.struct("updatedate", "id_", value)).alias("v"))
    return latest.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("startdate").alias("start"), F.col("v.value").alias("value")))).alias("versions"))


def label_versions(reg: Registry) -> DataFrame:
    """``element`` and the ``versions`` of its label, from the first entity table that holds the id."""
    every = None
    for n, kind in enumerate(KIND_ORDER):
        part = labelled(reg, kind, reg.table(ENTITY_KINDS[kind][0]), "startdate").select(F.lit(n).alias("kind"), F.col("objectid").alias("element"), "id_", "updatedate", "startdate", "label")
        every = part if every is None else every.unionByName(part)
    found = versions(every, ["element", "kind"], F.col("label"))
    return found.groupBy("element").agg(F.min_by("versions", "kind").alias("versions"))


def address_history(reg: Registry) -> DataFrame:
    """``objectid, since, fulladdress``: each object's address on its first day and on every day that changes it."""
    paths = versions(reg.item_adm.where("path IS NOT NULL"), ["objectid"], F.col("path"))
    # A path holds from its own start to the day before the next path's.
    held = paths.select("objectid", F.posexplode("versions").alias("n", "v"), "versions").select(
        "objectid", "n", F.col("v.start").alias("start"), F.get("versions", F.col("n") + 1)["start"].alias("next"), F.col("v.value").alias("path"))
    elements = held.select("objectid", "n", "start", "next", F.posexplode_outer("path").alias("pos", "element"))
    parts = elements.join(label_versions(reg), "element", "left").groupBy("objectid", "n", "start", "next").agg(
        F.array_sort(F.collect_list(F.when(F.col("versions").isNotNull(), F.struct("pos", "versions")))).alias("parts"))

    def days(start: Column, end: Column) -> Column:
        starts = F.flatten(F.transform("parts", lambda p: p["versions"]["start"]))
        return F.array_union(F.array(start), F.filter(starts, lambda d: (d > start) & (end.isNull() | (d < end))))

    def label(versions: Column, day: Column) -> Column:
        begun = F.filter(versions, lambda v: v["start"] <= day)
        return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(versions, F.lit(0)))["value"]

    daily = parts.select("objectid", "parts", F.explode(days(F.col("start"), F.col("next"))).alias("since"))
    address = F.array_join(F.transform("parts", lambda p: label(p["versions"], F.col("since"))), ", ")
    found = daily.select("objectid", "since", address.alias("fulladdress"))
    before = F.lag("fulladdress").over(Window.partitionBy("objectid").orderBy("since"))
    return found.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("fulladdress"))).drop("before")
