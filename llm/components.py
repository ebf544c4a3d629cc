"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pemonth.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of the links (a, b), the smallest node that it
    can reach. Nodes of no link are left out; null ends and loops are ignored.

    Each round hangs every node's larger neighbours on its smallest one, then does the
    same with the smaller neighbours, until only stars are left. Rounds grow with the
    logarithm of the longest chain; each is written to the shared folder."""
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.union(least.where("low < a")).distinct()
        lows = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lows, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
