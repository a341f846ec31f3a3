"""From hierarchy paths to search documents.

Every hierarchy row lists the object ids from its region down to itself. The
document of a row joins, in path order, the labels of those ids (the display
address), their bare terms (the text that is indexed) and their object names
and house numbers (the geocoder string).

Plan: rows with the same parent share the path above them, and there are far fewer
such paths than rows. Each is exploded to (path, position, element) once, joined to the
components of the registry and folded back into its position-sorted parts. A row then
meets one component, its own, and the parts of the path above it. The terms of the
components are analysed once per distinct term, before the join, and a document's lexeme
positions are the term positions shifted by the positions the earlier terms used. For
search documents, the texts and lexemes of a path above are made once, too, and a row only
adds its own component to them. Every
row goes its own way through the joins, so exact repeated rows stay repeated.

Skew: a region's id starts every path of its region, but it is only looked up once for
each distinct path, and no group grows with a region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazet.functions.text import DEFAULT_CLASSES
from gazet.operators.analysis import lexemes_of
from gazet.operators.registry import KIND_ORDER, components
from gazet.session import checkpoint_root
from gazet.sources.store import staged
from gazet.sources.tables import Registry

# Columns of a hierarchy row that its document is made of.
DOC_KEY = ["id_", "objectid", "isactive", "updatedate", "regioncode", "path"]

# Texts that join one field of the components on a path.
JOINED = {"fulladdress": ("label", ", "), "search_text": ("term", " "), "for_nominatim": ("geo", " ")}

# What each text of a document takes from the components on its path.
TAKES = {"fulladdress": ("label",), "search_text": ("term",), "for_nominatim": ("geo",), "fts": ("toks", "ntok")}
PART_FIELDS = ("label", "term", "geo", "kind", "level", "toks", "ntok")


def analysed_components(reg: Registry, stop_words=None, classes=DEFAULT_CLASSES) -> DataFrame:
    comp = components(reg)
    terms = comp.select("term").where(F.col("term").isNotNull()).distinct()
    lex = lexemes_of(terms, "term", "term", stop_words, classes)
    return comp.join(lex, "term", "left")


def on_paths(reg: Registry, hierarchy: DataFrame) -> Registry:
    """``reg`` with the entities alone that stand on a path of ``hierarchy``.

    The ids are written first, so Spark knows their size when it chooses how to join them.
    """
    ids = staged(hierarchy.select(F.explode("path").alias("objectid")).distinct(), "path-elements")
    return reg.replace(**{kind: reg.table(kind).join(ids, "objectid", "left_semi") for kind in KIND_ORDER})


def resolve_elements(elements: DataFrame, comp: DataFrame) -> DataFrame:
    """Left-join exploded path elements (column ``element``) to their components."""
    renamed = comp.withColumnRenamed("objectid", "_cid")
    return elements.join(renamed, elements["element"] == renamed["_cid"], "left").drop("_cid")


def _positioned_lexemes() -> Column:
    """Lexemes of the position-sorted ``parts`` with their positions in the whole document, repeats included."""
    empty = "cast(array() as array<struct<lexeme:string,pos:int>>)"
    return F.expr(f"""aggregate(parts,
        named_struct('off', 0, 'acc', {empty}),
        (s, x) -> named_struct(
            'off', s.off + coalesce(x.ntok, 0),
            'acc', concat(s.acc, transform(coalesce(x.toks, cast(array() as array<struct<pos:int,lexeme:string>>)),
                                           t -> named_struct('lexeme', t.lexeme, 'pos', t.pos + s.off)))),
        s -> s.acc)""")


def _lexeme_vector(found: str) -> Column:
    """``array<struct<lexeme, positions>>`` of the column ``found`` of positioned lexemes."""
    return F.expr(f"""transform(
        array_sort(array_distinct({found}.lexeme)),
        l -> named_struct('lexeme', l, 'positions',
             array_sort(array_distinct(transform(filter({found}, a -> a.lexeme = l), a -> a.pos)))))""")


def resolved_rows(reg: Registry, stop_words, classes, hierarchy: DataFrame | None, comp: DataFrame | None,
                  keys: list[str], fields: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Hierarchy rows with their own component, and the distinct paths ``above`` them with their ``parts``.

    A row has its ``keys`` without ``path``, the path ``above`` it, its last element as ``end``
    (NULL for an empty path) and that element's ``part``.
    """
    h = (hierarchy if hierarchy is not None else reg.item_adm).where(F.col("path").isNotNull())
    h = h.select(*keys)
    if comp is None:
        known = reg if hierarchy is None else on_paths(reg, h)
        if "toks" in fields:
            # Cutting the lineage keeps the four entity tables from being scanned
            # and grouped again if an executor is lost later.
            checkpoint_root(h.sparkSession)
            comp = analysed_components(known, stop_words, classes).select("objectid", *fields).checkpoint(eager=True)
        else:
            comp = components(known)
    comp = comp.select("objectid", *fields)
    above = F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0)))
    part = F.struct(F.col("pos").cast("int").alias("pos"), *fields)
    shared = resolve_elements(
        h.select(above.alias("above")).distinct().select("above", F.posexplode_outer("above").alias("pos0", "element")).withColumn("pos", F.col("pos0") + 1), comp
    ).groupBy("above").agg(F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), part))).alias("parts"))
    last = h.withColumns({"element": F.try_element_at("path", F.lit(-1)), "pos": F.size("path")})
    own = resolve_elements(last, comp).select(
        *[c for c in keys if c != "path"], above.alias("above"), F.when(F.col("pos") > 0, F.array("element")).alias("end"), part.alias("part"))
    return own, shared


def whole_path() -> Column:
    """The path of a row of ``resolved_rows``."""
    return F.when(F.col("end").isNull(), F.col("above")).otherwise(F.concat("above", "end"))


def assembled_rows(reg: Registry, stop_words=None, classes=DEFAULT_CLASSES,
                   hierarchy: DataFrame | None = None,
                   comp: DataFrame | None = None, extra_keys: tuple[str, ...] = (),
                   fields: tuple[str, ...] = PART_FIELDS) -> DataFrame:
    """Per hierarchy row with a path: ``DOC_KEY`` columns and ``parts`` sorted by position.

    ``parts`` holds, for each path element, its ``pos`` and the component's ``fields``
    (all NULL but ``pos`` when the element is unresolved).
    One output row per input row, exact repeats included. ``extra_keys``
    carries more hierarchy columns through (a row id, for instance). For a
    ``hierarchy`` of its own, only entities on its paths are read further.
    """
    keys = DOC_KEY + list(extra_keys)
    own, shared = resolved_rows(reg, stop_words, classes, hierarchy, comp, keys, fields)
    # An empty path has no end and no parts.
    parts = F.when(F.col("end").isNull(), F.col("parts")).otherwise(F.concat("parts", F.array("part")))
    return own.join(shared, "above").withColumns({"path": whole_path(), "parts": parts}).select(*keys, "parts")


def document_columns(rows: DataFrame) -> DataFrame:
    """Add the bookkeeping struct and those of ``fulladdress, search_text, for_nominatim, fts`` that ``parts`` has the fields for."""
    held = rows.schema["parts"].dataType.elementType.names
    made = [F.array_join(F.col("parts")[field], by).alias(name) for name, (field, by) in JOINED.items() if field in held]
    if "toks" in held:
        # A column of its own, so it is made once for a document and not again for each lexeme.
        rows = rows.withColumn("_found", _positioned_lexemes())
        made.append(_lexeme_vector("_found").alias("fts"))
    return rows.select(
        "*", *made, bookkeeping(),
    ).drop("_found")


def bookkeeping() -> Column:
    return F.struct("isactive", "updatedate", "objectid", F.col("id_").alias("id")).alias("struct")


def _texts_above(shared: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    """``above`` and what its parts give to each of ``texts``: a text is NULL when no part has a value for it."""
    made = []
    for name in texts:
        if name in JOINED:
            field, by = JOINED[name]
            made.append(F.when(F.exists(F.col("parts")[field], lambda x: x.isNotNull()), F.array_join(F.col("parts")[field], by)).alias(f"_{name}"))
    if "fts" in texts:
        shared = shared.withColumn("_found", _positioned_lexemes())
        made += [_lexeme_vector("_found").alias("_fts"), F.expr("aggregate(parts, 0, (n, x) -> n + coalesce(x.ntok, 0))").alias("_ntok")]
    return shared.select("above", *made)


def _with_own_lexemes(rows: DataFrame) -> DataFrame:
    """Add ``fts``: the vector ``_fts`` of the path above, which takes ``_ntok`` positions, and the lexemes of the row's own part.

    Most parts bring one or two lexemes that the path above lacks. Only for the others the vector is made anew.
    """
    toks = "coalesce(part.toks, cast(array() as array<struct<pos:int,lexeme:string>>))"
    rows = rows.withColumn("_own", F.expr(f"transform({toks}, t -> named_struct('lexeme', t.lexeme, 'pos', t.pos + _ntok))"))
    new = "NOT arrays_overlap(_fts.lexeme, _own.lexeme) AND size(array_distinct(_own.lexeme)) = size(_own)"
    above = "flatten(transform(_fts, v -> transform(v.positions, p -> named_struct('lexeme', v.lexeme, 'pos', p))))"
    rows = rows.withColumn("_all", F.expr(f"CASE WHEN NOT ({new}) THEN concat({above}, _own) END"))
    joined = F.expr("sort_array(concat(_fts, transform(_own, t -> named_struct('lexeme', t.lexeme, 'positions', array(t.pos)))))")
    return rows.withColumn("fts", F.when(F.col("_all").isNull(), joined).otherwise(_lexeme_vector("_all")))


def search_documents(reg: Registry, stop_words=None, classes=DEFAULT_CLASSES,
                     hierarchy: DataFrame | None = None, others: tuple[str, ...] = (),
                     texts: tuple[str, ...] = ("fulladdress", "fts", "for_nominatim")) -> DataFrame:
    """The search table: its ``texts``, ``struct, regioncode`` and ``others`` of the hierarchy's columns.

    One document per hierarchy row whose path is not NULL, active or not,
    exact repeats included.
    """
    keys = DOC_KEY + [c for c in others if c not in DOC_KEY]
    own, shared = resolved_rows(reg, stop_words, classes, hierarchy, None, keys, tuple(f for t in texts for f in TAKES[t]))
    rows = own.join(_texts_above(shared, texts), "above").withColumn("path", whole_path())
    if "fts" in texts:
        rows = _with_own_lexemes(rows)
    made = [F.concat_ws(JOINED[t][1], f"_{t}", F.col("part")[JOINED[t][0]]).alias(t) if t in JOINED else F.col(t) for t in texts]
    return rows.select(*made, bookkeeping(), "regioncode", *others)


def full_addresses(reg: Registry, hierarchy: DataFrame, *others: str) -> DataFrame:
    """``objectid, fulladdress`` and ``others`` for each row of ``hierarchy``; only entities on its paths are read."""
    rows = assembled_rows(reg, hierarchy=hierarchy, extra_keys=tuple(c for c in others if c not in DOC_KEY), fields=TAKES["fulladdress"])
    return document_columns(rows).select("objectid", "fulladdress", *others)


def document_json(struct_col: str = "struct") -> Column:
    """The bookkeeping object as JSON text, keeping a NULL id as ``null``."""
    return F.to_json(F.col(struct_col), {"ignoreNullFields": "false"})
