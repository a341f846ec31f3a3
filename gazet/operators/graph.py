"""Iterative graph jobs over registry links: parent chains and version chains.

Both run as a short loop of distributed joins whose length grows with the
depth of the links, not with the data: parent chains double the reached
length each round (pointer jumping), version chains spread the smallest id
over their links until nothing changes. Each round's state is written with
a reliable checkpoint, so lineage stays short and lost executors recompute
only the latest round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazet.operators.registry import is_current
from gazet.session import checkpoint_root


def _freeze(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chosen_hierarchy_rows(hierarchy: DataFrame) -> DataFrame:
    """The active row of each objectid with the greatest updatedate, then id_ (NULL lowest)."""
    active = hierarchy.where(F.col("isactive")).select("objectid", "parentobjid", "path", "updatedate", "id_").distinct()
    best = F.max_by(F.struct("parentobjid", "path"), F.struct("updatedate", F.coalesce("id_", F.lit(-(2 ** 63)))
                                                              .alias("_i"), F.col("id_").isNotNull().alias("_n")))
    return active.groupBy("objectid").agg(best.alias("b")).select(
        "objectid", F.col("b.parentobjid").alias("parentobjid"), F.col("b.path").alias("path"))


def paths_from_parents(hierarchy: DataFrame) -> DataFrame:
    """Rebuild every chosen row's path from parent links and compare it with the stored path.

    State per row: the list reached so far (top first), the parent of its top
    element and a status. Each round joins unfinished rows to the state of
    their top's parent and prepends that row's list, so reached length
    doubles; a repeated id marks a cycle, a missing parent a broken chain.
    """
    rows = chosen_hierarchy_rows(hierarchy)
    state = rows.select(
        "objectid", "path", F.array("objectid").alias("lst"), F.col("parentobjid").alias("up"),
        F.when(F.col("parentobjid").isNull(), F.lit("done")).alias("st"),
    )
    state = _freeze(state)
    while state.where(F.col("st").isNull()).limit(1).count() > 0:
        snap = state.select(F.col("objectid").alias("_o"), F.col("lst").alias("_l"),
                            F.col("up").alias("_u"), F.col("st").alias("_s"))
        todo = state.where(F.col("st").isNull())
        done = state.where(F.col("st").isNotNull())
        j = todo.join(snap, todo["up"] == snap["_o"], "left")
        lst = F.concat("_l", "lst")
        cyc = F.size(F.array_distinct(lst)) < F.size(lst)
        st = (F.when(F.col("_o").isNull(), "broken").when(F.col("_s") == "broken", "broken")
              .when(F.col("_s") == "cycle", "cycle").when(cyc, "cycle")
              .when(F.col("_s") == "done", "done").when(F.col("_u").isNull(), "done"))
        step = j.select("objectid", "path", F.when(F.col("_o").isNotNull(), lst).otherwise(F.col("lst")).alias("lst"),
                        F.col("_u").alias("up"), st.alias("st"))
        state = _freeze(done.unionByName(step))
    derived = F.when(F.col("st") == "done", F.col("lst"))
    status = (F.when(F.col("st") != "done", F.col("st"))
              .when(F.col("lst") == F.col("path"), "same").otherwise("differs"))
    return state.select("objectid", "path", derived.alias("derived"), status.alias("status"))


def connected_chains(rows: DataFrame) -> DataFrame:
    """Label every ``id_`` of ``rows`` with the smallest ``id_`` linked to it by previd/nextid.

    Links to ids absent from ``rows`` are ignored. Returns ``id_, chain_id``.
    """
    ids = rows.select("id_").distinct()
    raw = rows.select("id_", F.explode(F.array("previd", "nextid")).alias("other")).where(F.col("other").isNotNull())
    present = ids.select(F.col("id_").alias("other"))
    links = raw.join(present, "other").where(F.col("other") != F.col("id_"))
    edges = links.select(F.col("id_").alias("a"), F.col("other").alias("b"))
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = _freeze(edges)
    label = _freeze(ids.select("id_", F.col("id_").alias("chain_id")))
    while True:
        spread = (edges.join(label.withColumnRenamed("id_", "b"), "b")
                  .groupBy(F.col("a").alias("id_")).agg(F.min("chain_id").alias("_m")))
        nxt = label.join(spread, "id_", "left").select(
            "id_", F.least("chain_id", F.coalesce("_m", "chain_id")).alias("chain_id"),
            (F.coalesce("_m", "chain_id") < F.col("chain_id")).alias("_changed"))
        nxt = _freeze(nxt)
        changed = nxt.where("_changed").limit(1).count()
        label = nxt.drop("_changed")
        if not changed:
            return label


def version_chains(table: DataFrame, kind: str) -> DataFrame:
    """One row per version chain of one entity table."""
    rows = table.select("id_", "objectid", "previd", "nextid", "updatedate", "isactive", "isactual").distinct()
    chains = connected_chains(rows)
    j = rows.join(chains, "id_")
    return j.groupBy("chain_id").agg(
        F.min("objectid").alias("objectid"),
        F.countDistinct("objectid").alias("objects"),
        F.countDistinct("id_").alias("versions"),
        F.max_by("id_", F.struct("updatedate", "id_")).alias("latest_id"),
        F.max(is_current().cast("int")).cast("boolean").alias("current"),
    ).select(F.lit(kind).alias("kind"), "chain_id", "objectid", "objects", "versions", "latest_id", "current")
