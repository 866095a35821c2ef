"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import LatestTable


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of the links ``(a, b)``; the component is its smallest node.

    Each pass points every node to the best of itself and its neighbours, then
    replaces links by links between what their ends point to.  "Best" is the
    smallest id in one pass, which folds stars at once, and the smallest hash in
    the next, which shortens chains by a constant share, so the number of
    passes grows with the logarithm of the longest chain.  Nodes may be of any
    type that can be ordered; links of a node to itself do not count, and
    repeated links count once.
    """
    spark = links.sparkSession
    tables = {name: LatestTable(spark, f"components-{name}") for name in ("best", "named", "links")}
    links, named, step = links.where(F.col("a") != F.col("b")), None, 0
    while True:
        rank = F.col("b") if step % 2 == 0 else F.xxhash64("b", F.lit(step))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionAll(both.select("a", F.col("a").alias("b")))
        best = tables["best"].write(both.groupBy("a").agg(F.min_by("b", rank).alias("to")))
        if named is None:
            named = best.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = named.join(best, named["root"] == best["a"], "left")
            named = moved.select("node", F.coalesce("to", "root").alias("root"))
        named = tables["named"].write(named)
        ends = best.select("a", F.col("to").alias("to_a")), best.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = links.join(ends[0], "a").join(ends[1], "b").where(F.col("to_a") != F.col("to_b"))
        links = tables["links"].write(links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        step += 1
        if links.isEmpty():
            break
    smallest = named.groupBy("root").agg(F.min("node").alias("component"))
    return named.join(smallest, "root").select("node", "component")
