"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between long ids, each linked ``id`` with its ``root``, the smallest id it can reach.

    Links are moved towards smaller neighbours in turns, first those of larger
    ids, then those of smaller ones, until every component is a star around its
    smallest id.  This takes about as many turns as the logarithm of the longest
    path.  Links with a null end or equal ends don't count.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, seen = store(ordered.distinct(), "links"), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _towards_smallest(both, "b > a")
        links = _towards_smallest(links, "b != root")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _towards_smallest(links: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that are ``moved``, and ``a`` itself, to the smallest of them all."""
    # Stored, so that an id with very many links is split among tasks by the join.
    roots = store(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "roots")
    neighbours = links.join(roots, "a").where(moved).select(F.col("b").alias("a"), F.col("root").alias("b"))
    itself = roots.select("a", F.col("root").alias("b"))
    return store(neighbours.unionByName(itself).where("a != b").distinct(), "links")
