"""Free-text search over the search documents, for one query or a whole table.

Query syntax: words are ANDed; the standalone word ``or`` separates
alternatives (it binds looser than AND); a ``-`` at the start of a word or a
quoted phrase excludes documents holding it; a quoted phrase needs its
lexemes at the same relative positions as in the query, stop words leaving
their gaps. Queries are analysed exactly like documents.

Bulk plan (also used for a single query):

1. distinct query texts are parsed and analysed once (``query_plans``);
2. texts that ask for the same are searched for once (``shared_searches``);
3. for each clause, the required lexeme with the fewest documents is looked
   up in the postings, giving candidate documents - a popular word never
   drives the fan-out unless it is the clause's only word;
4. candidates are checked against the whole clause on their lexeme vector;
5. matches are ranked by cover density (how tightly the query's lexemes
   cluster in the document) and numbered per query.

Clauses made only of exclusions have no lexeme to start from; they are
checked against every document, as their meaning requires.

A single query with many candidates tests the documents where they are stored
(``scan``), so it moves nothing but its matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazet.functions.text import DEFAULT_CLASSES
from gazet.operators.analysis import stemmed_token_rows
from gazet.session import checkpoint_root

NEG = "\u0001"
GROUP_PATTERN = NEG + r'?(?:"[^"]*"?|[^\s"' + NEG + r"]+)"


# --- query analysis ---------------------------------------------------------

def distinct_texts(queries: DataFrame) -> DataFrame:
    """The different ``text`` values of stored queries.

    Their analysis costs far more than their size tells, so they are dealt to a fixed number of tasks.
    """
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return queries.where(F.col("text").isNotNull()).select("text").repartition(parts, "text").distinct()


def per_query(queries: DataFrame, answers: DataFrame, how: str = "inner") -> DataFrame:
    """``query_id``, ``text`` and the text's ``answers`` for each stored query.

    Queries grow with use, so they are never sent to every task, however small their files are.
    """
    return queries.select("query_id", "text").hint("merge").join(answers.hint("merge"), "text", how)


def query_groups(queries: DataFrame, key: str = "text") -> DataFrame:
    """Split query texts into groups: ``key, gi, clause_raw, negated, phrase, body``."""
    marked = F.regexp_replace(F.col(key), r"(^|\s)-(?=\S)", "$1" + NEG)
    # Each step is a projection of its own, so a long text is split once and not again for each of its groups.
    split = queries.select(key, F.regexp_extract_all(marked, F.lit(GROUP_PATTERN), 0).alias("_groups"))
    ors = F.filter(F.transform("_groups", lambda g, i: F.when(F.lower(g) == "or", i)), lambda i: i.isNotNull())
    rows = split.withColumn("_ors", ors).select(key, "_ors", F.posexplode("_groups").alias("gi", "g")).select(
        key, F.struct("gi", "g", F.size(F.filter("_ors", lambda i: i < F.col("gi"))).alias("clause_raw")).alias("x"))
    g = F.col("x.g")
    negated = g.startswith(NEG)
    body = F.regexp_replace(g, "^" + NEG, "")
    phrase = body.startswith('"')
    inner = F.when(phrase, F.regexp_replace(body, r'^"|"$', "")).otherwise(body)
    is_or = ~negated & ~phrase & (F.lower(body) == "or")
    return rows.select(
        key, F.col("x.gi").alias("gi"), F.col("x.clause_raw").alias("clause_raw"),
        negated.alias("negated"), phrase.alias("phrase"), inner.alias("body"), is_or.alias("_or"),
    ).where(~F.col("_or")).drop("_or")


def query_term_rows(queries: DataFrame, key: str = "text", stop_words=None,
                    classes=DEFAULT_CLASSES) -> DataFrame:
    """Surviving analysed terms: ``key, clause_raw, gi, negated, phrase, offset, lexeme``."""
    groups = query_groups(queries, key)
    keys = [key, "gi", "clause_raw", "negated", "phrase"]
    rows = stemmed_token_rows(groups, keys, "body", stop_words, classes)
    return rows.where(F.col("lexeme").isNotNull()).select(
        *keys, (F.col("pos") - 1).cast("int").alias("offset"), "lexeme"
    )


def query_plans(queries: DataFrame, key: str = "text", stop_words=None,
                classes=DEFAULT_CLASSES) -> DataFrame:
    """One row per query text with a surviving lexeme: ``key, clauses``.

    ``clauses`` is ``array<struct<clause, groups: array<struct<grp, negated,
    phrase, terms: array<struct<offset, lexeme>>>>>>``, numbered from 0 over
    the surviving clauses and groups in text order.
    """
    terms = query_term_rows(queries, key, stop_words, classes)
    groups = terms.groupBy(key, "clause_raw", "gi", "negated", "phrase").agg(
        F.array_sort(F.collect_set(F.struct("offset", "lexeme"))).alias("terms"))
    clauses = groups.groupBy(key, "clause_raw").agg(
        F.array_sort(F.collect_list(F.struct("gi", "negated", "phrase", "terms"))).alias("groups"))
    plans = clauses.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("clause_raw", "groups"))).alias("_c"))
    renumbered = F.transform(
        "_c",
        lambda c, i: F.struct(
            i.alias("clause"),
            F.transform(c["groups"], lambda g, j: F.struct(
                j.alias("grp"), g["negated"].alias("negated"), g["phrase"].alias("phrase"),
                g["terms"].alias("terms"))).alias("groups"),
        ),
    )
    return plans.select(key, renumbered.alias("clauses"))


def is_plain() -> Column:
    """True for ``clauses`` that ask for lexemes alone, in any order."""
    return F.expr("size(clauses) = 1 AND forall(clauses[0].groups, g -> NOT g.negated AND (NOT g.phrase OR size(g.terms) = 1))")


def shared_searches(plans: DataFrame, key: str = "text") -> tuple[DataFrame, DataFrame]:
    """What the plans ask for: ``search, clauses``, each search once, and the ``search`` of every ``key``.

    However they are worded, texts that ask for the same lexemes find the same documents in the
    same order. A document holds few sets of lexemes, so matches of different searches grow with the
    documents, while matches of all texts grow with documents times texts.
    """
    lexemes = F.transform(F.array_sort(positive_lexemes()), lambda x, i: F.struct(
        i.alias("grp"), F.lit(False).alias("negated"), F.lit(False).alias("phrase"),
        F.array(F.struct(F.lit(0).alias("offset"), x.alias("lexeme"))).alias("terms")))
    alike = F.when(is_plain(), F.array(F.struct(F.lit(0).alias("clause"), lexemes.alias("groups")))).otherwise(F.col("clauses"))
    checkpoint_root(plans.sparkSession)
    asked = plans.select(key, alike.alias("clauses")).checkpoint()
    searches = asked.select("clauses").distinct().select(F.monotonically_increasing_id().alias("search"), "clauses").checkpoint()
    return searches, asked.join(searches, "clauses").select(key, "search")


def answers(queries: DataFrame, find: Callable[[DataFrame], DataFrame], how: str = "inner", classes=DEFAULT_CLASSES) -> DataFrame:
    """``query_id``, ``text`` and, for each stored query, the rows that ``find`` returns for its ``search``."""
    searches, asked = shared_searches(query_plans(distinct_texts(queries), classes=classes))
    return per_query(queries, asked, how).join(find(searches).hint("merge"), "search", how)


def query_terms_table(plans: DataFrame, key: str = "text") -> DataFrame:
    """Flatten plans to ``key, clause, grp, negated, phrase, offset, lexeme``."""
    c = plans.select(key, F.explode("clauses").alias("c"))
    g = c.select(key, F.col("c.clause").alias("clause"), F.explode("c.groups").alias("g"))
    t = g.select(key, "clause", F.col("g.grp").alias("grp"), F.col("g.negated").alias("negated"),
                 F.col("g.phrase").alias("phrase"), F.explode("g.terms").alias("t"))
    return t.select(key, "clause", "grp", "negated", "phrase",
                    F.col("t.offset").alias("offset"), F.col("t.lexeme").alias("lexeme"))


# --- matching and ranking ---------------------------------------------------

_POSITIONS_OF = ("coalesce(try_element_at(filter(fts, e -> e.lexeme = {lex}), 1).positions, "
                 "cast(array() as array<int>))")


def _fits(g: str) -> str:
    first = f"try_element_at({g}.terms, 1)"
    return f"""(CASE WHEN {g}.phrase AND size({g}.terms) > 1 THEN
        exists({_POSITIONS_OF.format(lex=first + '.lexeme')}, p ->
            forall({g}.terms, t -> array_contains({_POSITIONS_OF.format(lex='t.lexeme')},
                                                   p - {first}.offset + t.offset)))
      ELSE forall({g}.terms, t -> exists(fts, e -> e.lexeme = t.lexeme)) END)"""


def _whole(groups: str) -> str:
    return f"forall({groups}, g -> IF(g.negated, NOT {_fits('g')}, {_fits('g')}))"


def clause_matches() -> Column:
    """True when the document's ``fts`` satisfies every group of the clause and no clause before it.

    So a document that several alternatives of a query match counts for the first of them alone.
    """
    return F.expr(f"{_whole('groups')} AND NOT exists(prior, c -> {_whole('c.groups')})")


def groups_match() -> str:
    """SQL: the document's ``fts`` satisfies every one of ``groups``."""
    return _whole("groups")


def query_matches() -> Column:
    """True when the document's ``fts`` satisfies one of the query's ``clauses``."""
    return F.expr(f"exists(clauses, c -> {_whole('c.groups')})")


def positive_lexemes(clauses_col: str = "clauses") -> Column:
    return F.expr(f"""array_distinct(flatten(transform({clauses_col}, c ->
        flatten(transform(filter(c.groups, g -> NOT g.negated), g -> transform(g.terms, t -> t.lexeme))))))""")


def relevance(qlex_col: str = "qlex") -> Column:
    """Cover-density distance: ``(span - m + 1) / m``; NULL when no query lexeme is present."""
    return F.expr(relevance_sql(qlex_col))


def relevance_sql(qlex_col: str) -> str:
    # The positions of the query's lexemes are bound to a name, so they are looked up once.
    hits = f"filter(fts, e -> array_contains({qlex_col}, e.lexeme)).positions"
    span = """array_min(transform(flatten(h), a -> CASE WHEN exists(h, p -> array_max(p) < a) THEN NULL
        ELSE array_max(transform(h, p -> array_min(filter(p, x -> x >= a)))) - a + 1 END))"""
    return f"""transform(array({hits}), h -> CASE WHEN size(h) = 0 THEN CAST(NULL AS DOUBLE)
        ELSE CAST({span} - size(h) + 1 AS DOUBLE) / size(h) END)[0]"""


def signature(lexemes: str) -> str:
    """SQL: two of 64 bits for each of ``lexemes``. A document that lacks a bit of a query's signature can't match it."""
    bit = "shiftleft(1L, cast({} & 63 AS INT))"
    return f"aggregate(transform({lexemes}, x -> xxhash64(x)), 0L, (bits, h) -> bits | {bit.format('h')} | {bit.format('shiftright(h, 32)')})"


@dataclass
class SearchIndex:
    """Search documents with a stable ``doc_id``, their postings and lexeme counts.

    A posting holds its document's ``signature``, so most documents without a query's other lexemes are never looked up.
    """

    docs: DataFrame
    postings: DataFrame | None
    lexeme_docs: DataFrame | None
    one_query: bool = False

    @classmethod
    def build(cls, documents: DataFrame, materialize: bool = True) -> "SearchIndex":
        """Number the documents and invert them.

        Ids come from ``monotonically_increasing_id`` and are frozen by a
        reliable checkpoint (in the session's checkpoint folder), so every
        later join sees the same numbering even if tasks are re-run.
        """
        docs = cls.numbered(documents)
        if materialize:
            checkpoint_root(documents.sparkSession)
            docs = docs.checkpoint(eager=True)
        postings = docs.select("doc_id", "signature", F.inline("fts"))
        lexeme_docs = postings.groupBy("lexeme").agg(F.count(F.lit(1)).alias("docs"))
        return cls(docs, postings, lexeme_docs)

    @staticmethod
    def numbered(documents: DataFrame) -> DataFrame:
        """The documents with an id, their signature and the columns that order results."""
        return documents.select(
            F.monotonically_increasing_id().alias("doc_id"), "*",
            F.col("struct.objectid").alias("objectid"), F.col("struct.id").alias("hier_id"),
            F.size("fts").alias("nlex"), F.expr(signature("fts.lexeme")).alias("signature"),
        )

    @classmethod
    def for_one_query(cls, documents: DataFrame) -> "SearchIndex":
        """Documents without postings, which are not worth making for a single query."""
        return cls(cls.numbered(documents), None, None, one_query=True)

    def save(self, path: str) -> None:
        """Write the three tables below ``path``, postings and counts sorted by lexeme."""
        self.docs.write.parquet(f"{path}/docs")
        stored = self.docs.sparkSession.read.parquet(f"{path}/docs")
        # With the document in the key, a lexeme that most documents hold fills many files.
        postings = stored.select("doc_id", "signature", F.explode("fts.lexeme").alias("lexeme")).repartitionByRange("lexeme", "doc_id").sortWithinPartitions("lexeme", "doc_id")
        postings.write.parquet(f"{path}/postings")
        counts = self.docs.sparkSession.read.parquet(f"{path}/postings").groupBy("lexeme").agg(F.count(F.lit(1)).alias("docs"))
        counts.repartitionByRange("lexeme").sortWithinPartitions("lexeme").write.parquet(f"{path}/lexeme_docs")

    @classmethod
    def load(cls, spark: SparkSession, *layers: str) -> "SearchIndex":
        """The stored index; each layer after the first names documents to leave out (``gone``) and adds others.

        Postings of documents that are gone find no document, so they stay where they are.
        """
        def every(name: str) -> DataFrame:
            return reduce(DataFrame.unionByName, [spark.read.parquet(f"{layer}/{name}") for layer in layers])

        if len(layers) == 1:
            return cls(*map(every, ("docs", "postings", "lexeme_docs")))
        gone = reduce(DataFrame.unionByName, [spark.read.parquet(f"{layer}/gone") for layer in layers[1:]])
        counts = every("lexeme_docs").groupBy("lexeme").agg(F.sum("docs").alias("docs"))
        return cls(every("docs").join(gone, "doc_id", "left_anti"), every("postings"), counts)

    @classmethod
    def add_layer(cls, path: str, number: int, gone: DataFrame, documents: DataFrame) -> None:
        """Write a layer below ``path``: the ids of documents that are ``gone``, and new documents with their postings."""
        gone.select("doc_id").distinct().write.parquet(f"{path}/gone")
        new = cls.build(documents, materialize=False)
        # Ids of a layer begin where no other layer's can be.
        cls(new.docs.withColumn("doc_id", F.col("doc_id") + (number << 56)), new.postings, new.lexeme_docs).save(path)

    def of_query(self, plans: DataFrame) -> "SearchIndex":
        """The index with only the lexemes that one query's plan requires, so files of others are skipped."""
        wanted = [r.lexeme for r in plans.select(F.explode(positive_lexemes()).alias("lexeme")).distinct().collect()]
        own = F.col("lexeme").isin(wanted)
        return SearchIndex(self.docs, self.postings.where(own), self.lexeme_docs.where(own), one_query=True)


# So many candidates of one query are sent to all documents at once. With more, every document is tested.
FEW_CANDIDATES = 50_000


def clause_lexemes() -> Column:
    """Distinct lexemes a clause requires: every term of its groups that are not negated."""
    return F.expr(
        "array_distinct(flatten(transform(filter(c.groups, g -> NOT g.negated), g -> transform(g.terms, t -> t.lexeme))))"
    )


def lexeme_pairs(index: SearchIndex) -> DataFrame:
    """Postings of every two lexemes of a document: ``pair, doc_id, signature``.

    ``pair`` is a hash of both, as the words themselves would make most of what is shuffled.
    """
    pairs = F.expr("flatten(transform(fts, (a, i) -> transform(slice(fts, i + 2, size(fts)), b -> xxhash64(a.lexeme, b.lexeme))))")
    return index.docs.select("doc_id", "signature", F.explode(pairs).alias("pair"))


# The document holds no lexeme of the query but the clause's only one, so it matches, and its rank is 1.
_SURE = "coalesce(forall(rest, w -> signature & w != w), false)"


def lone_matches(index: SearchIndex, lone: DataFrame, key: str) -> DataFrame:
    """Matches of clauses that are one ``lexeme``, in documents without the query's other lexemes (``rest``).

    These are most of all matches. They are made where the documents of a lexeme come together, so
    whoever counts or compares them next to this does so before anything is sent on.
    """
    holders = index.docs.select("doc_id", "nlex", "objectid", "hier_id", "signature", F.explode("fts.lexeme").alias("lexeme"))
    return lone.join(holders, "lexeme").where(_SURE).select(key, "doc_id", F.lit(1.0).alias("rank"), "nlex", "objectid", "hier_id")


def scan(index: SearchIndex, plans: DataFrame, key: str, *others: str) -> DataFrame:
    """The matches of one query, as ``match`` returns them, by a test of every document where it is stored."""
    lexemes = "flatten(transform(filter(c.groups, g -> NOT g.negated), g -> transform(g.terms, t -> t.lexeme)))"
    query = plans.select(key, "clauses", positive_lexemes().alias("qlex"), F.expr(f"transform(clauses, c -> {signature(lexemes)})").alias("wanted"))
    found = index.docs.join(F.broadcast(query), F.expr("exists(wanted, w -> signature & w = w)") & query_matches())
    return found.select(key, "doc_id", relevance().alias("rank"), "nlex", "objectid", "hier_id", *others)


def match(index: SearchIndex, plans: DataFrame, key: str = "text", *others: str, by_pairs: bool = False) -> DataFrame:
    """Matching ``(key, doc_id)`` pairs, each once, with ``rank`` and the columns that order results: ``nlex, objectid, hier_id``.

    ``others`` are more columns of the documents. With ``by_pairs`` a clause starts from its two
    rarest lexemes instead of one: that pays once there are about as many queries as documents.
    """
    plans = plans.checkpoint()
    if index.postings is None:
        return scan(index, plans, key, *others)
    # Most clauses ask for lexemes alone. Those need no groups, so little is carried to the documents.
    plain = F.col("plain")
    clauses = plans.select(key, "clauses", is_plain().alias("plain"), positive_lexemes().alias("qlex"), F.explode("clauses").alias("c")).select(
        key, "qlex", F.col("c.clause").alias("clause"), F.when(~plain, F.col("c.groups")).alias("groups"),
        F.when(~plain, F.slice("clauses", 1, F.col("c.clause"))).alias("prior"),
        clause_lexemes().alias("clex"),
        F.expr("forall(clauses, c -> forall(c.groups, g -> NOT g.negated AND (NOT g.phrase OR size(g.terms) = 1)))").alias("positive"),
        F.slice("clauses", 1, F.col("c.clause")).alias("before"),
    ).withColumn("wanted", F.expr(signature("clex")))
    # Clauses of one lexeme, unless an earlier one is the same.
    lone = F.expr("positive AND size(clex) = 1 AND NOT exists(before, c -> forall(c.groups, g -> forall(g.terms, t -> t.lexeme = clex[0])))")
    apart = not others and not index.one_query
    rest = F.expr(f"transform(array_except(qlex, clex), x -> {signature('array(x)')})")
    clauses = clauses.withColumn("rest", F.when(lone & F.lit(apart), rest)).drop("positive", "before")
    positive = clauses.where(F.size("clex") > 0)
    exclusions_only = clauses.where(F.size("clex") == 0)
    if index.one_query and not exclusions_only.isEmpty():
        return scan(index, plans, key, *others)
    found = [key, "doc_id", relevance().alias("rank"), "nlex", "objectid", "hier_id", *others]
    docs = index.docs.select("doc_id", "fts", "nlex", "objectid", "hier_id", *[c for c in others if c != "fts"])

    # Rarest required lexeme of each clause; a lexeme no document has ends the clause.
    lex = positive.select(key, "clause", F.explode("clex").alias("lexeme"))
    counted = lex.join(index.lexeme_docs, "lexeme", "left")
    rare = counted.groupBy(key, "clause").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("docs", "lexeme"))), 1, 2 if by_pairs else 1)["lexeme"].alias("rare"),
        F.sum(F.when(F.col("docs").isNull(), 1).otherwise(0)).alias("_absent"),
    ).where(F.col("_absent") == 0).drop("_absent")
    driven = rare.join(positive.select(key, "clause", "groups", "prior", "qlex", "wanted", "rest"), [key, "clause"])
    start = [key, "groups", "prior", "qlex", "doc_id"]
    may_match = F.expr(f"signature & wanted = wanted AND NOT {_SURE}")
    first = driven.withColumn("lexeme", F.get("rare", F.lit(0)))
    candidates = first.where(F.size("rare") == 1).join(index.postings.select("lexeme", "doc_id", "signature"), "lexeme").where(may_match).select(*start)
    if by_pairs:
        two = driven.where(F.size("rare") == 2).withColumn("pair", F.xxhash64(F.array_min("rare"), F.array_max("rare")))
        candidates = candidates.unionByName(two.join(lexeme_pairs(index), "pair").where(may_match).select(*start))
    if index.one_query:
        candidates = candidates.checkpoint()
        if candidates.count() > FEW_CANDIDATES:
            return scan(index, plans, key, *others)
        # One query's few candidates go to the documents, which stay where they are.
        met = docs.join(F.broadcast(candidates), "doc_id")
    else:
        # Candidates are dealt out by document, so that the match test, which costs the most, is
        # shared by all tasks, and documents are read once.
        met = candidates.join(docs.hint("merge"), "doc_id")
    has_all = F.expr("size(array_except(qlex, fts.lexeme)) = 0")
    checked = met.where(F.when(F.col("groups").isNull(), has_all).otherwise(clause_matches())).select(*found)
    if apart:
        checked = checked.unionByName(lone_matches(index, positive.where("rest IS NOT NULL").select(key, F.col("clex")[0].alias("lexeme"), "rest"), key))
    if exclusions_only.isEmpty():
        return checked
    # A clause of exclusions only admits every document it does not exclude.
    # Each such clause is copied to every bucket of the documents, so the
    # check is an ordinary distributed equi-join over all documents.
    buckets = int(index.docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = exclusions_only.select(
        key, "groups", "prior", "qlex", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_b"))
    every = docs.withColumn("_b", F.pmod("doc_id", F.lit(buckets))).join(replicated, "_b").where(clause_matches()).select(*found)
    return checked.unionByName(every)


def place(*others: str) -> Column:
    """The order of results as a value: the smaller comes first. NULLs come last, so a flag stands before them."""
    return F.struct(F.col("rank").isNull(), "rank", "nlex", "objectid", F.col("hier_id").isNull(), "hier_id", *others)


def places(index: SearchIndex, targets: DataFrame) -> DataFrame:
    """Where each query finds a known object: ``text, wanted, place`` (1: first) for rows of ``text, wanted`` that are found at all.

    The object's own best match is looked up by its id. Then the query's better matches are
    counted, so no list of results is sorted or kept.
    """
    plans, asked = shared_searches(query_plans(distinct_texts(targets)))
    sought = targets.select("text", "wanted").distinct().join(asked, "text").checkpoint()
    docs = index.docs.select("fts", "nlex", "objectid", "hier_id")
    own = sought.select("search", "wanted").distinct().join(plans, "search").join(docs, F.col("wanted") == F.col("objectid")).where(query_matches())
    ranked_own = own.withColumn("qlex", positive_lexemes()).withColumn("rank", relevance())
    known = ranked_own.groupBy("search", "wanted").agg(F.min(place()).alias("own")).checkpoint()
    better = match(index, plans, "search", by_pairs=True).select("search", place().alias("other")).join(known, "search").where("other < own")
    ahead = better.groupBy("search", "wanted").agg(F.count("*").alias("ahead"))
    found = known.join(ahead, ["search", "wanted"], "left").select("search", "wanted", (F.coalesce("ahead", F.lit(0)) + 1).alias("place"))
    return sought.join(found, ["search", "wanted"]).select("text", "wanted", "place")


def best_matches(index: SearchIndex, plans: DataFrame, key: str = "text", *others: str) -> DataFrame:
    """The first document of each query that has one, and the number of its ``matches``: ``key, matches, rank, objectid, hier_id, fulladdress`` and ``others``.

    Documents that tie in the order of results go by address. Texts are read for the first documents alone.
    """
    found = match(index, plans, key).groupBy(key).agg(F.min(place()).alias("first"), F.count("*").alias("matches"))
    first = found.select(key, "matches", *[F.col("first")[c].alias(f"_{c}") for c in ("rank", "nlex", "objectid", "hier_id")]).checkpoint()
    docs = index.docs.select("fts", "nlex", "objectid", "hier_id", "fulladdress", *others)
    tied = first.join(plans, key).join(docs, (F.col("_objectid") == F.col("objectid")) & F.col("_hier_id").eqNullSafe(F.col("hier_id")) & (F.col("_nlex") == F.col("nlex")))
    same = tied.where(query_matches()).withColumn("qlex", positive_lexemes()).where(relevance().eqNullSafe(F.col("_rank")))
    shown = same.groupBy(key, "matches", F.col("_rank").alias("rank"), "objectid", "hier_id").agg(F.min(F.struct("fulladdress", *others)).alias("shown"))
    return shown.select(key, "matches", "rank", "objectid", "hier_id", *[F.col("shown")[c].alias(c) for c in ("fulladdress", *others)])


def result_order() -> list[Column]:
    """Best first: tightest relevance, shortest document, then stable ids."""
    return [
        F.col("rank").asc_nulls_last(), F.col("nlex").asc(), F.col("objectid").asc(),
        F.col("hier_id").asc_nulls_last(), F.col("doc_id").asc(),
    ]


def dense_positions(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add ``pos``, the 1-based place of each row within its ``key`` under ``order``.

    A window over ``key`` would sort each key's rows in one task, and one
    popular query may match a large share of all documents. Instead the rows
    are sorted globally (range partitioning splits a hot key over many
    tasks), each row's global index is its partition's offset plus its index
    inside the partition, and ``pos`` is that index minus the key's first
    index. The sorted rows are checkpointed so both uses see the same order.
    """
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(F.col(key).asc_nulls_first(), *order).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    ranked = ranked.checkpoint(eager=True)
    sizes = ranked.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: prefix sums over them are cheap.
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    indexed = ranked.join(F.broadcast(offsets), "_p").withColumn(
        "_g", F.col("_off") + F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33))
    first = indexed.groupBy(key).agg(F.min("_g").alias("_first"))
    return indexed.join(first, key).withColumn("pos", (F.col("_g") - F.col("_first") + 1).cast("int")).drop(
        "_p", "_m", "_off", "_g", "_first")


def ranked(index: SearchIndex, plans: DataFrame, key: str = "text", k: int | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Ranked matches per query key: ``key, pos, doc_id, rank, nlex, objectid, hier_id`` and more ``columns`` of the documents.

    With ``k`` only the first ``k`` per key are kept: ``row_number`` under a
    limit is planned as a group limit, so each map task forwards at most
    ``k`` rows per key before the shuffle. Without ``k`` every match is
    numbered by ``dense_positions``, which never sorts a key in one task.
    """
    if k is None:
        found = match(index, plans, key, *columns)
        # A sort reads its input twice. One query's matches are few next to the documents that were searched for them.
        return dense_positions(found.checkpoint() if index.one_query else found, key, result_order())
    w = Window.partitionBy(key).orderBy(*result_order())
    first = match(index, plans, key).withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)
    return first.join(index.docs.select("doc_id", *columns), "doc_id") if columns else first
