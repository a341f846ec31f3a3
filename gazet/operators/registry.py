"""Current versions, type dictionaries and the address component of each id.

The registry keeps every version of every entity. An address is assembled
from the *current* version of each object on a path (active and actual), and
an entity's label needs its type name from a dictionary. These operators
resolve both with one aggregation over all entity kinds, keyed by objectid:
each kind's best current row is picked with ``max_by`` (which combines
partially before the shuffle), and the small dictionaries are joined before
that shuffle so no second pass over the entities is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazet.schemas import ENTITY_KINDS, KIND_ORDER
from gazet.sources.tables import Registry

DICTIONARY_FAMILIES = {
    "addressobjecttype": ("addr_object_types", ["level", "shortname"]),
    "housetype": ("house_types", ["id_"]),
    "apartmenttype": ("apartment_types", ["id_"]),
    "roomtype": ("room_types", ["id_"]),
}


def is_current(df: DataFrame | None = None) -> Column:
    """A version is current when it is both active and actual; dates play no part."""
    return F.coalesce(F.col("isactive") & F.col("isactual"), F.lit(False))


def one_per_key(dictionary: DataFrame, keys: list[str]) -> DataFrame:
    """One dictionary row per join key: active first, then latest update, then highest id."""
    cols = dictionary.columns
    best = F.max_by(F.struct(*cols), F.struct("isactive", "updatedate", "id_"))
    return dictionary.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def resolved_dictionaries(reg: Registry) -> dict[str, DataFrame]:
    return {
        name: one_per_key(reg.table(name), keys) for name, (_, keys) in DICTIONARY_FAMILIES.items()
    }


def one_per_key_report(reg: Registry) -> DataFrame:
    """All four families' kept rows: ``family, level, shortname, key_id, id_, name``."""
    parts = []
    for name, (family, keys) in DICTIONARY_FAMILIES.items():
        d = one_per_key(reg.table(name), keys)
        if name == "addressobjecttype":
            parts.append(d.select(F.lit(family).alias("family"), F.col("level").cast("int"),
                                  "shortname", F.lit(None).cast("bigint").alias("key_id"), "id_", "name"))
        else:
            parts.append(d.select(F.lit(family).alias("family"), F.lit(None).cast("int").alias("level"),
                                  F.lit(None).cast("string").alias("shortname"),
                                  F.col("id_").alias("key_id"), "id_", "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_versions(reg: Registry, kind: str) -> DataFrame:
    """Current-candidate versions of one kind with their label.

    Returns ``objectid, id_, updatedate, value, type_value, label, level`` for
    every active and actual row.
    """
    return labelled(reg, kind, reg.table(ENTITY_KINDS[kind][0]).where(is_current()))


def labelled(reg: Registry, kind: str, rows: DataFrame, *others: str) -> DataFrame:
    """Rows of one entity table with their label, as ``labelled_versions`` returns them, and ``others``.

    The label is the lower-cased type name, a space and the value; it is NULL when the type does not join.
    """
    _, value_col, type_col, dict_name = ENTITY_KINDS[kind]
    d = one_per_key(reg.table(dict_name), DICTIONARY_FAMILIES[dict_name][1])
    if kind == "object":
        d = d.select(F.col("level").alias("_dlevel"), F.col("shortname").alias("_dshort"),
                     F.col("name").alias("_tname"))
        cond = (F.expr("try_cast(level as int)") == F.col("_dlevel")) & (
            F.col("typename") == F.col("_dshort"))
        level = F.col("level")
        type_value = F.col("typename")
    else:
        d = d.select(F.col("id_").alias("_did"), F.col("name").alias("_tname"))
        cond = F.col(type_col) == F.col("_did")
        level = F.lit(None).cast("string")
        type_value = F.col(type_col).cast("string")
    joined = rows.join(d, cond, "left")
    label = F.when(F.col("_tname").isNotNull(), F.concat_ws(" ", F.lower("_tname"), F.col(value_col)))
    return joined.select(
        "objectid", "id_", "updatedate", F.col(value_col).alias("value"),
        type_value.alias("type_value"), label.alias("label"), level.alias("level"), F.lower("_tname").alias("type"), *others,
    )


def current_by_object(reg: Registry) -> DataFrame:
    """One row per objectid with a current row of any kind.

    Columns: ``objectid`` and one struct per kind (``object``, ``house``,
    ``apartment``, ``room``) holding the chosen current row's ``id_,
    updatedate, value, type_value, label, level``, or NULL when that kind has
    no current row for the id. The chosen row is the one with the latest
    ``updatedate`` and then the greatest ``id_``; exact repeats are one row.
    """
    union = None
    for kind in KIND_ORDER:
        part = labelled_versions(reg, kind).withColumn("kind", F.lit(kind))
        union = part if union is None else union.unionByName(part)
    payload = F.struct("id_", "updatedate", "value", "type_value", "label", "level", "type")
    order = F.struct("updatedate", "id_")
    aggs = [
        F.max_by(payload, F.when(F.col("kind") == kind, order)).alias(kind) for kind in KIND_ORDER
    ]
    return union.groupBy("objectid").agg(*aggs)


def _first_non_null(fields: list[Column]) -> Column:
    return F.coalesce(*fields)


def _first_kind(cur: DataFrame, field: str, kinds) -> Column:
    expr = None
    for kind in reversed(kinds):
        cond = F.col(f"{kind}.{field}").isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else F.when(cond, F.lit(kind)).otherwise(expr)
    return expr


def components_from_current(cur: DataFrame) -> DataFrame:
    """Label, search term and geocoder value of every id, each from the first kind that has one."""
    label = _first_non_null([F.col(f"{k}.label") for k in KIND_ORDER])
    term = _first_non_null([F.col(f"{k}.value") for k in KIND_ORDER])
    geo = _first_non_null([F.col("object.value"), F.col("house.value")])
    term_kind = _first_kind(cur, "value", KIND_ORDER)
    label_kind = _first_kind(cur, "label", KIND_ORDER)
    kind = F.coalesce(term_kind, label_kind)
    level = F.when(kind == "object", F.col("object.level"))
    type_name = F.coalesce(*[F.when(kind == k, F.col(f"{k}.type")) for k in KIND_ORDER])
    return cur.select(
        "objectid", label.alias("label"), term.alias("term"), geo.alias("geo"),
        kind.alias("kind"), level.alias("level"), type_name.alias("type"),
        F.col("object").isNotNull().alias("is_object"),
    )


def components(reg: Registry) -> DataFrame:
    """``objectid, label, term, geo, kind, level, type, is_object`` for ids with any of the three."""
    comp = components_from_current(current_by_object(reg))
    return comp.where(
        F.col("label").isNotNull() | F.col("term").isNotNull() | F.col("geo").isNotNull()
    )


def current_versions(reg: Registry) -> DataFrame:
    """``kind, objectid, id_, updatedate, value`` of the chosen current row per kind and id."""
    cur = current_by_object(reg)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("row")) for k in KIND_ORDER
    ]))
    return (
        cur.select("objectid", stacked.alias("s"))
        .where(F.col("s.row").isNotNull())
        .select(F.col("s.kind").alias("kind"), "objectid", F.col("s.row.id_").alias("id_"),
                F.col("s.row.updatedate").alias("updatedate"), F.col("s.row.value").alias("value"))
    )


def entity_labels(reg: Registry, kind: str) -> DataFrame:
    """``objectid, label`` of current entities of one kind whose type joins its dictionary."""
    cur = labelled_versions(reg, kind)
    best = F.max_by(F.struct("label"), F.struct("updatedate", "id_"))
    return (
        cur.groupBy("objectid").agg(best.alias("b"))
        .select("objectid", F.col("b.label").alias("label"))
        .where(F.col("label").isNotNull())
    )


def untyped_entities(reg: Registry) -> DataFrame:
    """Current entities whose type does not join: ``kind, objectid, type_value``."""
    parts = []
    for kind in KIND_ORDER:
        cur = labelled_versions(reg, kind)
        best = F.max_by(F.struct("label", "type_value"), F.struct("updatedate", "id_"))
        parts.append(
            cur.groupBy("objectid").agg(best.alias("b"))
            .where(F.col("b.label").isNull())
            .select(F.lit(kind).alias("kind"), "objectid", F.col("b.type_value").alias("type_value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
