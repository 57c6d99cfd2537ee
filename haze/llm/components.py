"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); the component is its smallest node.

    Alternates two steps that rewire links towards smaller nodes until every
    node hangs on its component's smallest: each node links its larger
    neighbours, then its smaller ones, to the smallest it knows. Neighbours are
    never gathered, only their minimum, so a node with very many links is no
    burden. The number of passes grows with the logarithm of the longest path.
    Both sides of every join grow with the links, so none is broadcast.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a")
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        new = staged(small.filter("a <> b").distinct(), "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select("b", "b").distinct())
        links = new
