"""Query parsing and matching, checked against a direct evaluation over collected documents."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gazet.operators import search as S
from gazet.operators.documents import search_documents
from gazet.plans import search
from gazet.sources.tables import Registry


def test_query_plan_clauses_groups_and_phrases(spark):
    q = spark.createDataFrame([('Ленина or "садовая 5" -москва',)], "text string")
    plan = S.query_plans(q).first().clauses
    assert len(plan) == 2
    assert [(g.negated, g.phrase, [t.lexeme for t in g.terms]) for g in plan[0].groups] == [(False, False, ["ленин"])]
    assert [(g.negated, g.phrase, [(t.offset, t.lexeme) for t in g.terms]) for g in plan[1].groups] == [
        (False, True, [(0, "садов"), (1, "5")]), (True, False, [(0, "москв")]),
    ]


def test_query_without_lexemes_has_no_plan(spark):
    q = spark.createDataFrame([("ул. д. кв",), ("   ",), (None,)], "text string")
    assert S.query_plans(q).count() == 0


def _fits(g, fts):
    if g.phrase and len(g.terms) > 1:
        first = g.terms[0]
        return any(all(p - first.offset + t.offset in fts.get(t.lexeme, ()) for t in g.terms)
                   for p in fts.get(first.lexeme, ()))
    return all(t.lexeme in fts for t in g.terms)


def _matches(plan, fts):
    return any(all(_fits(g, fts) != g.negated for g in c.groups) for c in plan)


def test_matching_equals_direct_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    index = S.SearchIndex.build(search_documents(Registry.from_folder(spark, folder)))
    texts = spark.read.parquet(f"{folder}/address_queries.parquet").where(F.col("text").isNotNull()).select("text").distinct()
    plans = S.query_plans(texts)
    got = {(r.text, r.doc_id) for r in S.match(index, plans).select("text", "doc_id").collect()}
    docs = [(r.doc_id, {e.lexeme: set(e.positions) for e in r.fts}) for r in index.docs.select("doc_id", "fts").collect()]
    want = set()
    for p in plans.collect():
        for doc_id, fts in docs:
            if _matches(p.clauses, fts):
                want.add((p.text, doc_id))
    assert got == want


def test_ranked_positions_are_dense_and_ordered(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    index = S.SearchIndex.build(search_documents(Registry.from_folder(spark, folder)))
    q = spark.createDataFrame([("ленина",), ("садовая",)], "text string")
    rows = S.ranked(index, S.query_plans(q)).select("text", "pos", "rank").collect()
    for text in {r.text for r in rows}:
        mine = sorted((r.pos, r.rank) for r in rows if r.text == text)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
        ranks = [r for _, r in mine]
        assert ranks == sorted(ranks, key=lambda x: (x is None, x))


def test_numbering_spreads_a_hot_query_and_equals_a_window(spark):
    # Nearly all rows belong to one query.
    rows = [("hot" if n % 50 else "rare", (n * 7919) % 4001) for n in range(4000)]
    frame = spark.createDataFrame(rows, "text string, score long").repartition(8)
    numbered = S.dense_positions(frame, "text", [F.col("score")])
    want = frame.withColumn("pos", F.row_number().over(Window.partitionBy("text").orderBy("score")))
    assert {tuple(r) for r in numbered.select("text", "score", "pos").collect()} == {tuple(r) for r in want.collect()}


def test_a_second_search_builds_nothing(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    text = search.most_asked(spark, folder).first().text
    first = {tuple(r)[:4] for r in search.ranked_search_job(spark, folder, text).collect()}
    assert first

    def refuse(*_, **__):
        raise AssertionError("documents are built again")

    monkeypatch.setattr(search, "search_documents", refuse)
    assert {tuple(r)[:4] for r in search.ranked_search_job(spark, folder, text).collect()} == first
    fresh = S.SearchIndex.build(search_documents(Registry.from_folder(spark, folder)))
    plans = S.query_plans(spark.createDataFrame([(text,)], "text string"))
    assert S.match(fresh, plans).count() == len(S.match(search.stored_index(spark, folder), plans).collect())


def test_rank_of_hand_made_documents(spark):
    vector = lambda *words: [(w, [n]) for n, w in enumerate(words, 1)]
    docs = [("a", vector("ленин", "5")), ("b", vector("ленин", "дом", "5")), ("c", vector("5")), ("d", vector("дом"))]
    frame = spark.createDataFrame(docs, "name string, fts array<struct<lexeme:string,positions:array<int>>>")
    ranks = frame.withColumn("qlex", F.array(F.lit("ленин"), F.lit("5"))).select("name", S.relevance().alias("rank")).collect()
    # (span - words + 1) / words: nearer words, smaller distance.
    assert {r.name: r["rank"] for r in ranks} == {"a": 0.5, "b": 1.0, "c": 1.0, "d": None}


def test_postings_lead_only_to_documents_that_may_match(spark):
    vector = lambda *words: [(w, [n]) for n, w in enumerate(words, 1)]
    docs = [((True, None, n, n), vector("5", f"улиц{n}")) for n in range(50)]
    index = S.SearchIndex.build(spark.createDataFrame(
        docs, "struct struct<isactive:boolean,updatedate:date,objectid:bigint,id:bigint>, fts array<struct<lexeme:string,positions:array<int>>>"))
    wanted = F.expr(S.signature("array('5', 'улиц7')"))
    left = index.postings.where((F.col("lexeme") == "5") & (F.col("signature").bitwiseAND(wanted) == wanted)).select("doc_id").collect()
    own = index.docs.where("objectid = 7").first().doc_id
    assert own in {r.doc_id for r in left} and len(left) < 15


def test_texts_that_ask_for_the_same_are_one_search(spark):
    texts = ["ул. Ленина, д. 7", "7 ленина", "ленина 7 -9", '"ленина 7"', '"ленина" 7', "ленина or 7"]
    searches, asked = S.shared_searches(S.query_plans(spark.createDataFrame([(t,) for t in texts], "text string")))
    search = {r.text: r.search for r in asked.collect()}
    assert searches.count() == 4 and len(search) == len(texts)
    assert search[texts[0]] == search[texts[1]] == search[texts[4]]


def test_bulk_search_in_pieces_gives_every_text_its_ranked_matches(spark, data_dir, monkeypatch):
    monkeypatch.setattr(search, "PIECE", 3)
    folder = f"{data_dir}/sf0.001"
    queries = spark.read.parquet(f"{folder}/address_queries.parquet")
    alone = S.ranked(search.stored_index(spark, folder), S.query_plans(S.distinct_texts(queries)))
    columns = ["query_id", "pos", "objectid", "hier_id", "rank"]
    want = queries.join(alone, "text").select(*columns)
    assert sorted(map(str, search.bulk_search_job(spark, folder).select(*columns).collect())) == sorted(map(str, want.collect()))


def test_one_popular_query_leaves_documents_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(S, "FEW_CANDIDATES", 3)
    vector = lambda *words: [(w, [n]) for n, w in enumerate(words, 1)]
    docs = [((True, None, n, n), vector("ленин", str(n % 4), "дом" if n % 3 else "сад")) for n in range(60)]
    index = S.SearchIndex.build(spark.createDataFrame(
        docs, "struct struct<isactive:boolean,updatedate:date,objectid:bigint,id:bigint>, fts array<struct<lexeme:string,positions:array<int>>>"))
    for text in ("ленина", "ленина 3", "ленина or 2", '"ленина 1"'):
        plans = S.query_plans(spark.createDataFrame([(text,)], "text string"))
        found = S.match(index.of_query(plans), plans)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, S.match(index, plans).collect())) != []


def test_one_query_is_matched_once_before_its_results_are_sorted(spark, monkeypatch):
    tested, match = spark.sparkContext.accumulator(0), S.match

    def counted(batches):
        for b in batches:
            tested.add(len(b))
            yield b

    def watched(*args):
        found = match(*args)
        return found.mapInPandas(counted, found.schema)

    monkeypatch.setattr(S, "match", watched)
    docs = [((True, None, n, n), [("ленин", [1])]) for n in range(30)]
    index = S.SearchIndex.build(spark.createDataFrame(
        docs, "struct struct<isactive:boolean,updatedate:date,objectid:bigint,id:bigint>, fts array<struct<lexeme:string,positions:array<int>>>").repartition(3))
    plans = S.query_plans(spark.createDataFrame([("ленина",)], "text string"))
    found = S.ranked(index.of_query(plans), plans)
    assert [r.objectid for r in found.orderBy("pos").collect()] == list(range(30)) and tested.value == 30


def test_one_query_with_an_alternative_of_exclusions_moves_no_documents(spark):
    vector = lambda *words: [(w, [n]) for n, w in enumerate(words, 1)]
    docs = [((True, None, n, n), vector(*(["ленин"] if n % 2 else ["садов"]), str(n % 4))) for n in range(40)]
    index = S.SearchIndex.build(spark.createDataFrame(
        docs, "struct struct<isactive:boolean,updatedate:date,objectid:bigint,id:bigint>, fts array<struct<lexeme:string,positions:array<int>>>"))
    plans = S.query_plans(spark.createDataFrame([("ленина 3 or -ленина",)], "text string"))
    found = S.match(index.of_query(plans), plans)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.objectid for r in found.collect()) == sorted(n for n in range(40) if n % 4 == 3 or n % 2 == 0)


def test_search_in_regions_makes_no_postings(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    text = search.most_asked(spark, folder).first().text
    everywhere = search.ranked_search_job(spark, folder, text).select("objectid", "hier_id").collect()
    codes = [r.regioncode for r in search.stored_index(spark, folder).docs.select("regioncode").distinct().collect()]

    def refuse(*_, **__):
        raise AssertionError("an index is built for one search")

    monkeypatch.setattr(S.SearchIndex, "build", refuse)
    found = search.search_in_regions_job(spark, folder, text, codes).select("objectid", "hier_id").collect()
    assert sorted(map(str, found)) == sorted(map(str, everywhere)) != []


def test_most_asked_text_is_found_beyond_the_first_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "MOST_FREQUENT", 2)
    analysed, plans = [], S.query_plans
    monkeypatch.setattr(S, "query_plans", lambda texts, *a, **k: (analysed.append(texts.count()), plans(texts, *a, **k))[1])
    for name, texts, want, sizes in (("a", ["д."] * 3 + ["Ленина"] * 2 + ["Садовая", "5"], "Ленина", [2]), ("b", ["д."] * 3 + ["ул."] * 2 + ["Садовая", "5"], "5", [2, 4])):
        spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "query_id long, text string").write.parquet(f"{scratch}/{name}/address_queries.parquet")
        analysed.clear()
        assert search.most_asked(spark, f"{scratch}/{name}").first().text == want
        assert analysed == sizes
