"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cupstats.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node reachable over ``links`` (``a``, ``b``).

    Every round each node joins its smallest neighbour and the links between
    the merged nodes go on to the next round, so the table of links shrinks to
    nothing in a few rounds and no component is ever gathered in one place.
    A component's smallest node always keeps its name.
    """
    rounds = []
    left = links.select("a", "b").where("a <> b")
    while not left.isEmpty():
        joined = stored(
            left.union(left.select("b", "a")).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("near"))
            .select("node", F.least("node", "near").alias("root")), "component-round")
        rounds.append(joined)
        left = stored(
            left.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "component-links")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = rounds[0]
    for joined in rounds[1:]:
        out = (out.join(joined.toDF("root", "next"), "root", "left")
               .select("node", F.coalesce("next", "root").alias("root")))
    return out
