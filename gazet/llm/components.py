"""Connected components of a link table, by alternating star contractions.

Each pass points every node at the smallest node it knows of, so long chains shrink by
a constant factor and large stars stay linear. Links never leave the cluster; each
pass is checkpointed, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``a -> b`` with ``least``, the smallest of ``a`` and all it links to."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), "least")
    return links.join(least, F.col("a") == F.col("node")).select("a", "b", F.least("a", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    # Links point from the larger node to the smaller one here.
    stars = _to_smallest(links)
    return stars.select("a", F.col("least").alias("b")).union(stars.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of each node in ``links`` that isn't smallest itself.

    ``links`` has two columns of equal, ordered type. Links with a NULL end or from a
    node to itself say nothing and are left out.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = now.where("a != b").distinct().checkpoint()
    state = None
    while True:
        # Equal in count and in the sum of hashes: the pass has changed nothing.
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        now = _small_star(_large_star(now)).distinct().checkpoint()
