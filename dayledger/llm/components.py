"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node above the lowest of its component, from links ``a, b``.

    Each round hangs every node, and every lower neighbour of it, under the
    lowest one it knows, until only stars remain; the number of rounds grows with the
    logarithm of the longest path. All steps are joins and partial aggregations,
    and each round starts from a written table. Join keys are inverted so that
    both sides are shuffled for the join, which lets adaptive execution split a
    node with very many links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    while True:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        heads = lowest.select(F.bitwise_not("a").alias("key"), "low", "high")
        below = edges.join(heads, F.bitwise_not("b") == F.col("key"), "left")
        if lowest.where("low < high").isEmpty() and below.where("low IS NOT NULL").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        raised = written(below.select("a", F.coalesce("low", "b").alias("b")).distinct(), "links")
        heads = raised.groupBy("a").agg(F.min("b").alias("low")).select(F.bitwise_not("a").alias("key"), "low")
        hung = raised.join(heads, F.bitwise_not("a") == F.col("key")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge")
        )
        edges = written(hung.select("edge.a", "edge.b").where("a <> b").distinct(), "links")
