"""Connected components of a link table, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.llm.staging import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to the least node around it."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        both = both.union(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    tied = both.join(least.withColumn("least", F.least("least", "node")), "node")
    if larger:
        tied = tied.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("other", "node")).alias("a"), F.col("least").alias("b"))
    return tied.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, its component's least node, for links ``a`` - ``b``; least nodes have no row.

    Every step halves the longest chain or so, and needs sums per node alone,
    so neither a hub nor a long chain lands in one task.
    """
    edges = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = mark
        edges = staged(_star(_star(edges, larger=True), larger=False), "stars")
