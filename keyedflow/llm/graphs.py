"""Connected components of a stored graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that
    has a link to a smaller one; roots themselves have no row.

    Alternates two steps until the links stop changing.  The first links the
    larger neighbours of each node to its smallest neighbour, the second does
    the same with its smaller ones.  What remains are stars around the roots.
    Minimums are aggregated before they are joined back, so a node with very
    many links never lies in one task as a whole.
    """
    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("low"))

    down = materialize(links.filter("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    before = state(down)
    while before[0]:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        large = materialize(large, "links")
        small = (large.join(smallest(large), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("l")).select("l.*").filter("a <> b").distinct())
        down = materialize(small, "links")
        after = state(down)
        if after == before:
            break
        before = after
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
