"""Connected components of a graph given by its links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links lead to.

    Each round ties every id's greater neighbours, then its smaller ones, to its smallest
    neighbour, until every id has one link, to its component. The rounds needed grow with the
    logarithm of the longest chain. Only minima are gathered per id, never its neighbours. Each
    round is stored in the new folder ``folder``.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for step in itertools.count():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*").where("a > b").distinct()
        links = stored(links, f"{folder}/{step}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
