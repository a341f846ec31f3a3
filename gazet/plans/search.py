"""Search jobs: analysis reports, single and bulk ranked search, geocoding.

Jobs with a query parameter ``q`` search that text. Without ``q`` they pick
the most frequently stored query of the matching form (plain words, ``or``,
an exclusion, a quoted phrase), so that routine runs exercise real traffic.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazet.functions.text import DEFAULT_CLASSES, stem_vocabulary
from gazet.operators import search as S
from gazet.operators import typos
from gazet.operators.analysis import stemmed_token_rows
from gazet.operators.documents import on_paths, search_documents
from gazet.operators.registry import components
from gazet.schemas import ALL_TARGETS, SEARCH_COLUMNS
from gazet.session import checkpoint_root, scratch_folder
from gazet.sources.store import FileSystem, read_search_table, table_version, write_search_tables
from gazet.sources.tables import Registry, read_queries

QUERY_FORMS = {
    "plain": r'^[^"]*$',
    "or": r"(?i)(^|\s)or(\s|$)",
    "not": r"(^|\s)-\S",
    "phrase": r'"',
}


# So many of the most frequent texts are analysed before all others.
MOST_FREQUENT = 1_000


def stored_once(spark: SparkSession, folder: str, name: str, write: Callable[[str], None]) -> str:
    """What ``write`` has stored for the folder's registry: written on first use and kept below the shared folder.

    It is found again by the version of the registry's files, so nothing made from older
    files is ever read. It becomes visible only once it is whole.
    """
    registry = Registry.from_folder(spark, folder)
    root = f"{checkpoint_root(spark)}/search-index"
    version = table_version(spark, [registry.table(t) for t in ALL_TARGETS])
    fs, mark = FileSystem(spark, root), f"{root}/{version}-{name}"
    if not fs.exists(mark):
        path = f"{root}/data-{uuid.uuid4().hex}"
        write(path)
        fs.publish(mark, path)
    return fs.read_text(mark)


def index_layers(spark: SparkSession, folder: str, classes: tuple[str, ...] = DEFAULT_CLASSES) -> list[str]:
    """The folders of the registry's search index, which is built on first use."""
    def write(path: str) -> None:
        registry = Registry.from_folder(spark, folder)
        S.SearchIndex.build(search_documents(registry, classes=classes, others=("path",)), materialize=False).save(path)

    return stored_once(spark, folder, "-".join(("signed-documents", *classes)), write).split("\n")


def documents_by_region(spark: SparkSession, folder: str, codes: list[str], docs: DataFrame | None = None) -> DataFrame:
    """The search documents of the regions ``codes``, from a table that is kept by region; only their files are read.

    On first use it is made from ``docs`` where the caller has the registry's documents at hand.
    """
    def write(path: str) -> None:
        every = search_documents(Registry.from_folder(spark, folder)) if docs is None else docs.select(*SEARCH_COLUMNS)
        write_search_tables(every, path, flat=False)

    stored = read_search_table(spark, stored_once(spark, folder, "by-region", write), "by_region")
    return stored.where(F.col("regioncode").isin(codes))


def stored_index(spark: SparkSession, folder: str, classes: tuple[str, ...] = DEFAULT_CLASSES) -> S.SearchIndex:
    """The search index of the folder's registry, built on first use; ``classes`` are the kinds of tokens that it holds."""
    return S.SearchIndex.load(spark, *index_layers(spark, folder, classes))


def _texts(spark: SparkSession, q: str) -> DataFrame:
    return spark.createDataFrame([(q,)], "text string")


def most_asked(spark: SparkSession, folder: str, form: str | None = None) -> DataFrame:
    """One-row DataFrame with the most frequent stored text that analyses to a lexeme.

    Ties go to the smallest text in code-point order; ``form`` restricts the
    texts to one query form.
    """
    queries = read_queries(spark, folder).where(F.col("text").isNotNull())
    if form is not None:
        queries = queries.where(F.col("text").rlike(QUERY_FORMS[form]))
    checkpoint_root(spark)
    counts = queries.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("text").asc()]

    def first_of(texts: DataFrame) -> DataFrame:
        analysable = S.query_plans(texts.select("text")).select("text")
        return texts.join(analysable, "text", "left_semi").orderBy(*order).limit(1).select("text").checkpoint()

    # Nearly always one of the most frequent texts has a lexeme, so the others need no analysis.
    found = first_of(counts.orderBy(*order).limit(MOST_FREQUENT).checkpoint())
    return first_of(counts) if found.isEmpty() else found


def _query(spark, folder, q, form):
    return _texts(spark, q) if q is not None else most_asked(spark, folder, form)


def ranked_search_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """All documents matching ``q``, ranked: best first, houses before their flats."""
    index = stored_index(spark, folder)
    plans = S.query_plans(_query(spark, folder, q, None)).persist()
    out = S.ranked(index.of_query(plans), plans, columns=("fulladdress", "fts", "for_nominatim"))
    return out.select("pos", "objectid", "hier_id", "fulladdress", "fts", "for_nominatim", "rank")


def _matches(spark, folder, q, form):
    index = stored_index(spark, folder)
    plans = S.query_plans(_query(spark, folder, q, form)).persist()
    shown = ("fulladdress", "fts", "for_nominatim")
    return S.match(index.of_query(plans), plans, "text", *shown).select("objectid", "hier_id", *shown)


def search_all_terms_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """Documents holding every lexeme of a plain query, in any order."""
    return _matches(spark, folder, q, "plain")


def search_or_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """Documents matching any alternative of an ``a or b`` query."""
    return _matches(spark, folder, q, "or")


def search_not_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """Documents matching a query while lacking its excluded terms."""
    return _matches(spark, folder, q, "not")


def search_phrase_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """Documents holding a quoted phrase's lexemes at the query's relative positions."""
    return _matches(spark, folder, q, "phrase")


def relevance_rank_job(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """Cover-density distance of every match of ``q``."""
    index = stored_index(spark, folder)
    plans = S.query_plans(_query(spark, folder, q, None)).persist()
    return S.match(index.of_query(plans), plans).select("objectid", "hier_id", "rank")


def regions_with_most_matches(index: S.SearchIndex, plans: DataFrame, n: int = 3) -> list[str]:
    """Region codes with the most matching documents (ties by code), as a short list."""
    m = S.match(index, plans, "text", "regioncode")
    top = m.groupBy("regioncode").count().orderBy(F.col("count").desc(), "regioncode").limit(n).collect()
    return [r.regioncode for r in top]


def largest_regions(hierarchy: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` region codes with the most hierarchy rows (ties by code), as a list."""
    top = (hierarchy.where(F.col("regioncode").isNotNull()).groupBy("regioncode").count()
           .orderBy(F.col("count").desc(), "regioncode").limit(n).collect())
    return [r.regioncode for r in top]


def search_in_regions_job(spark: SparkSession, folder: str, q: str | None = None, codes=None) -> DataFrame:
    """Ranked search over the stored partitions of chosen regions only.

    With no ``codes`` the three regions holding most matches of the query are
    chosen, so the restricted answer is the part of the full one a regional
    user would see.
    """
    plans, docs = S.query_plans(_query(spark, folder, q, None)).persist(), None
    if codes is None:
        index = stored_index(spark, folder)
        codes, docs = regions_with_most_matches(index.of_query(plans), plans), index.docs
    found = S.ranked(S.SearchIndex.for_one_query(documents_by_region(spark, folder, list(codes), docs)), plans, columns=("fulladdress", "fts", "for_nominatim", "regioncode"))
    return found.select("pos", "objectid", "hier_id", "fulladdress", "fts", "for_nominatim", "regioncode", "rank")


def region_partition_job(spark: SparkSession, folder: str, codes=None) -> DataFrame:
    """Documents of chosen regions, read from the table that is kept by region.

    The codes are literal partition values, so only their partitions are listed and
    read. With no ``codes`` the three largest regions are used.
    """
    codes = largest_regions(Registry.from_folder(spark, folder).item_adm) if codes is None else list(codes)
    return documents_by_region(spark, folder, codes)


# So many of a search's matches meet its queries in one piece.
PIECE = 1_000


def bulk_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored query's ranked matches.

    A search with many matches meets its queries in pieces, so no task makes all rows of a popular one.
    """
    index, queries = stored_index(spark, folder), read_queries(spark, folder)
    searches, asked = S.shared_searches(S.query_plans(S.distinct_texts(queries)))
    piece = F.floor((F.col("pos") - 1) / PIECE)
    found = S.ranked(index, searches, "search").select("search", piece.alias("piece"), "pos", "objectid", "hier_id", "rank").checkpoint()
    pieces = asked.join(found.select("search", "piece").distinct(), "search")
    return (S.per_query(queries, pieces).join(found.hint("merge"), ["search", "piece"])
            .select("query_id", "pos", "objectid", "hier_id", "rank"))


def search_top_k_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best documents of every stored query."""
    index = stored_index(spark, folder)
    found = S.answers(read_queries(spark, folder), lambda searches: S.ranked(index, searches, "search", k, ("fulladdress",)))
    return found.select("query_id", "pos", "objectid", "hier_id", "fulladdress", "rank")


def bulk_geocode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best address and geocoder string of every stored query, with its match count."""
    index = stored_index(spark, folder)
    best = S.answers(read_queries(spark, folder), lambda searches: S.best_matches(index, searches, "search", "for_nominatim"), "left")
    return best.select("query_id", "objectid", "hier_id", "fulladdress", "for_nominatim", "rank",
                       F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def unmatched_queries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored queries that find nothing: empty text, nothing left after analysis, or no match."""
    index = stored_index(spark, folder)
    flagged = S.answers(read_queries(spark, folder), lambda searches: S.match(index, searches, "search").select("search").distinct().withColumn("_m", F.lit(True)), "left")
    empty = F.col("text").isNull() | ~F.col("text").rlike(r"\S")
    reason = F.when(empty, "empty").when(F.col("search").isNull(), "no_terms").otherwise("no_match")
    return flagged.where(F.col("_m").isNull()).select("query_id", "text", reason.alias("reason"))


def flagship_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked addresses for the most frequently asked query."""
    q = most_asked(spark, folder)
    index = stored_index(spark, folder)
    plans = S.query_plans(q).persist()
    out = S.ranked(index.of_query(plans), plans, columns=("fulladdress", "for_nominatim"))
    return out.select(F.col("text").alias("q"), "pos", "objectid", "fulladdress", "for_nominatim")


def structured_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best match of every stored query, as the parts of its address: level, type and name of each.

    House numbers with letters (``40а``) are searched for, too.
    """
    registry, classes = Registry.from_folder(spark, folder), (*DEFAULT_CLASSES, "alnum")
    index = stored_index(spark, folder, classes)

    def addressed(searches: DataFrame) -> DataFrame:
        best = S.best_matches(index, searches, "search", "path").select("search", "objectid", "path").checkpoint()
        elements = best.select("search", F.posexplode("path").alias("pos", "element"))
        level = F.when(F.col("kind") == "object", F.col("level")).otherwise(F.col("kind"))
        parts = elements.join(components(on_paths(registry, best)), F.col("element") == F.col("objectid")).select(
            "search", F.struct("pos", F.struct("objectid", level.alias("level"), "type", F.col("term").alias("name")).alias("part")).alias("p"))
        found = parts.groupBy("search").agg(F.array_sort(F.collect_list("p"))["part"].alias("address"))
        none = F.array().cast(found.schema["address"].dataType)
        return best.select("search", "objectid").join(found, "search", "left").withColumn("address", F.coalesce("address", none))

    return S.answers(read_queries(spark, folder), addressed, "left", classes).select("query_id", "objectid", "address")


def search_typo_tolerant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored query's matches, also where a word has two letters swapped, one missing, or Latin letters.

    ``corrected`` is the number of words that had to be corrected; the fewest come first.
    """
    registry = Registry.from_folder(spark, folder)
    words = typos.document_words(components(on_paths(registry, registry.item_adm)).where("term IS NOT NULL"))
    queries = read_queries(spark, folder)
    found = typos.ranked(stored_index(spark, folder), S.distinct_texts(queries), words)
    return S.per_query(queries, found).select("query_id", "pos", "objectid", "hier_id", "corrected", "rank")


def search_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well the search finds active addresses by their own full text, per region.

    ``found`` addresses appear among their results, ``first`` of them at the top;
    ``mean_reciprocal_rank`` is the mean of 1 / place, 0 where an address isn't found.
    """
    index = stored_index(spark, folder)
    asked = (index.docs.where(F.col("struct.isactive") & (F.col("fulladdress") != ""))
             .select("regioncode", F.col("objectid").alias("wanted"), F.col("fulladdress").alias("text")).distinct())
    found = asked.join(S.places(index, asked), ["text", "wanted"], "left")
    return found.groupBy("regioncode").agg(
        F.count("*").alias("addresses"), F.count("place").alias("found"), F.count_if(F.col("place") == 1).alias("first"),
        (F.sum(F.coalesce(1 / F.col("place"), F.lit(0.0))) / F.count("*")).alias("mean_reciprocal_rank"))


# --- analysis reports over the stored queries --------------------------------

def tokens_job(spark: SparkSession, folder: str, classes=DEFAULT_CLASSES) -> DataFrame:
    """Positioned tokens of every stored query; stop words keep their position but give no row."""
    rows = stemmed_token_rows(read_queries(spark, folder), ["query_id"], "text", None, classes)
    return rows.where(~F.col("stop")).select("query_id", "pos", "token", "cls").withColumnRenamed("cls", "class")


def compound_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hyphenated compounds of the stored queries: the whole, then each part."""
    rows = stemmed_token_rows(read_queries(spark, folder), ["query_id"], "text")
    w = Window.partitionBy("query_id").orderBy("pos")
    # A part belongs to the closest compound before it.
    marked = rows.withColumn(
        "compound", F.last(F.when(F.col("cls") == "compound", F.col("token")), ignorenulls=True).over(w))
    return (marked.where(F.col("cls").isin("compound", "part") & ~F.col("stop"))
            .select("query_id", "compound", "pos", "token"))


def stop_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the stored queries left after stop-word removal, positions unchanged."""
    rows = stemmed_token_rows(read_queries(spark, folder), ["query_id"], "text")
    return rows.where(~F.col("stop")).select("query_id", "pos", "token")


def stem_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexeme of every distinct non-stop token in the stored queries and the search texts."""
    from gazet.operators.documents import TAKES, assembled_rows, document_columns

    reg = Registry.from_folder(spark, folder)
    q = stemmed_token_rows(read_queries(spark, folder), ["query_id"], "text").where(~F.col("stop"))
    texts = document_columns(assembled_rows(reg, fields=TAKES["search_text"])).select("search_text").distinct()
    d = stemmed_token_rows(texts, ["search_text"], "search_text").where(~F.col("stop"))
    return stem_vocabulary(q.select("token").unionByName(d.select("token")))


def query_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored query parsed into clauses of required, excluded and phrase terms."""
    queries = read_queries(spark, folder)
    terms = S.query_terms_table(S.query_plans(S.distinct_texts(queries)))
    return (S.per_query(queries, terms)
            .select("query_id", "clause", "grp", "negated", "phrase", "offset", "lexeme"))


