"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` (columns ``a`` and
    ``b``) reaches; a node that no link names has no row.

    Every round hands each node's smallest neighbour on to its other neighbours, first to
    the larger ones and then to the smaller ones. Chains fold up in a number of rounds that
    grows with the logarithm of their length. A round only ever holds one row of two
    numbers for each link, stored in the shared folder."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select("b", "low")).where("a <> b").distinct()
        links = cut_lineage(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now
