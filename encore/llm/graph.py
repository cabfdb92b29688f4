"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for each node of ``links`` (``a``, ``b``) but the roots themselves.

    ``root`` is the smallest node reachable. Links are rewritten until they are stars: first each node
    hands its larger neighbours to its smallest one, then its smaller neighbours. That takes few
    steps even for long chains. An empty table gives an empty result.
    """
    def digest(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    before = digest(edges)
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = (both.where("near > node").join(least, "node").where("near <> least")
                 .select(F.col("near").alias("node"), F.col("least").alias("root")).distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node")
        edges = stored(
            small.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(smallest.select("node", "least")).distinct(), "links")
        after = digest(edges)
        if after == before:
            return edges
        before = after
