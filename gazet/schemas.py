"""Declared tables of the address registry.

Every registry table is described once here: its stored name, the XML record
tag and file-name rule that feed it, and its columns with type, whether a
value is required and the longest text it may hold. Loaders, validators and
readers all derive their behaviour from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # bigint, int, boolean, date, string, path
    required: bool = False
    limit: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            "bigint": T.LongType(),
            "int": T.IntegerType(),
            "boolean": T.BooleanType(),
            "date": T.DateType(),
            "string": T.StringType(),
            "path": T.ArrayType(T.LongType()),
        }[self.type]


@dataclass(frozen=True)
class Table:
    target: str  # logical table name used by routing and loaders
    stored: str  # name of the stored table (parquet folder or file stem)
    tag: str  # XML record element of its archive files
    rule: str  # Java regex a file path must contain to feed this table
    columns: tuple[Column, ...] = field(default_factory=tuple)
    kind: str = ""  # dictionary, entity or hierarchy

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, type_, required=False, limit=None):
    return Column(name, type_, required, limit)


def _text(name, required=False, limit=50):
    return Column(name, "string", required, limit)


def _directory(*own: Column, tail: tuple[Column, ...] = ()) -> tuple[Column, ...]:
    return (
        _c("id_", "bigint", True),
        _text("name", True, 250),
        _text("shortname"),
        _text("desc_", False, 250),
        *own,
        _c("updatedate", "date", True),
        _c("startdate", "date", True),
        _c("enddate", "date", True),
        _c("isactive", "boolean", True),
    )


def _entity(*own: Column) -> tuple[Column, ...]:
    return (
        _c("id_", "bigint", True),
        _c("objectid", "bigint", True),
        _text("objectguid", True, 36),
        _c("changeid", "bigint", True),
        *own,
        _c("opertypeid", "bigint", True),
        _c("previd", "bigint"),
        _c("nextid", "bigint"),
        _c("updatedate", "date", True),
        _c("startdate", "date", True),
        _c("enddate", "date", True),
        _c("isactual", "boolean", True),
        _c("isactive", "boolean", True),
    )


HIERARCHY_CODES = ("regioncode", "areacode", "citycode", "placecode", "plancode", "streetcode")

TABLES: dict[str, Table] = {
    t.target: t
    for t in (
        Table("addressobjecttype", "addr_object_types", "ADDRESSOBJECTTYPE", r"AS_ADDR_OBJ_TYPES_\d",
              _directory(_c("level", "int", True)), "dictionary"),
        Table("apartmenttype", "apartment_types", "APARTMENTTYPE", r"AS_APARTMENT_TYPES_\d",
              _directory(), "dictionary"),
        Table("housetype", "house_types", "HOUSETYPE", r"AS_HOUSE_TYPES_\d", _directory(), "dictionary"),
        Table("roomtype", "room_types", "ROOMTYPE", r"AS_ROOM_TYPES_\d", _directory(), "dictionary"),
        Table("paramtype", "param_types", "PARAMTYPE", r"AS_PARAM_TYPES_\d",
              _directory(_text("code", True)), "dictionary"),
        Table("house", "houses", "HOUSE", r"AS_HOUSES_\d",
              _entity(_text("housenum"), _text("addnum1"), _text("addnum2"),
                      _c("housetype", "bigint"), _c("addtype1", "bigint"), _c("addtype2", "bigint")),
              "entity"),
        Table("object", "addr_objects", "OBJECT", r"AS_ADDR_OBJ_\d",
              _entity(_text("name", True, 250), _text("typename", True), _text("level", True, 10)),
              "entity"),
        Table("apartment", "apartments", "APARTMENT", r"AS_APARTMENTS_\d",
              _entity(_text("number", True), _c("aparttype", "bigint", True)), "entity"),
        Table("room", "rooms", "ROOM", r"AS_ROOMS_\d",
              _entity(_text("number", True), _c("roomtype", "bigint", True)), "entity"),
        Table("item_adm", "adm_hierarchy", "ITEM", r"AS_ADM_HIERARCHY",
              (
                  _c("id_", "bigint"),
                  _c("objectid", "bigint", True),
                  _c("parentobjid", "bigint"),
                  _c("changeid", "bigint", True),
                  *(_text(code, False, 4) for code in HIERARCHY_CODES),
                  _c("previd", "bigint"),
                  _c("nextid", "bigint"),
                  _c("updatedate", "date", True),
                  _c("startdate", "date", True),
                  _c("enddate", "date", True),
                  _c("isactive", "boolean", True),
                  _c("path", "path", True),
              ),
              "hierarchy"),
    )
}

# Routing order: the first rule a path contains decides its table.
ROUTING_ORDER = (
    "addressobjecttype", "apartmenttype", "housetype", "roomtype", "paramtype",
    "house", "object", "apartment", "room", "item_adm",
)
DICTIONARIES = ("addressobjecttype", "apartmenttype", "housetype", "roomtype", "paramtype")
ENTITIES = ("object", "house", "apartment", "room")
FIRST_STAGE = DICTIONARIES + ENTITIES
ALL_TARGETS = FIRST_STAGE + ("item_adm",)

# Entity kind -> (table, value column, type column, dictionary table).
ENTITY_KINDS = {
    "object": ("object", "name", "typename", "addressobjecttype"),
    "house": ("house", "housenum", "housetype", "housetype"),
    "apartment": ("apartment", "number", "aparttype", "apartmenttype"),
    "room": ("room", "number", "roomtype", "roomtype"),
}
KIND_ORDER = ("object", "house", "apartment", "room")

# Search documents: one per hierarchy row.
FTS_TYPE = T.ArrayType(T.StructType([
    T.StructField("lexeme", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
]))
DOC_STRUCT_TYPE = T.StructType([
    T.StructField("isactive", T.BooleanType()),
    T.StructField("updatedate", T.DateType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("id", T.LongType()),
])
SEARCH_SCHEMA = T.StructType([
    T.StructField("fulladdress", T.StringType()),
    T.StructField("fts", FTS_TYPE),
    T.StructField("for_nominatim", T.StringType()),
    T.StructField("struct", DOC_STRUCT_TYPE),
    T.StructField("regioncode", T.StringType()),
])
SEARCH_COLUMNS = [f.name for f in SEARCH_SCHEMA.fields]
