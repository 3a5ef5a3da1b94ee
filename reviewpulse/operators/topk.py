"""Top-k, bottom-k and ranking over aggregated rows.

``top_k`` is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so the cut never gathers a whole table.  Ties
are broken by a name column so the cut is deterministic.  Ranks are taken on
the k rows after the cut; every better row is inside it, so the rank (1 +
rows strictly better) is the same as over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def top_k(df: DataFrame, k: int, score: str, tie: str = "app_name") -> DataFrame:
    """The k rows with the highest ``score`` (NULL scores last)."""
    return df.orderBy(F.desc_nulls_last(score), F.asc_nulls_last(tie)).limit(k)


def bottom_k(df: DataFrame, k: int, score: str, tie: str = "app_name") -> DataFrame:
    """The k rows with the lowest ``score`` (NULL scores last)."""
    return df.orderBy(F.asc_nulls_last(score), F.asc_nulls_last(tie)).limit(k)


def rank_by(df: DataFrame, score: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Competition rank (ties share a rank and leave gaps).

    Meant for small, already-cut frames: the window has no partition key.
    """
    order = F.desc(score) if descending else F.asc(score)
    return df.withColumn(name, F.rank().over(Window.orderBy(order)))


def rank_within(df: DataFrame, keys: list[str], score: str, descending: bool = True,
                name: str = "rank", count_name: str | None = None) -> DataFrame:
    """Competition rank of each row's ``score`` within its ``keys`` group.

    Rows are counted per group and score first; the running count over that
    histogram (one row per distinct score in the group) gives each score its
    rank, and an equi-join on the group and score hands it back.  A group
    holding a large share of the rows is still a short histogram, so no
    window ever holds the rows themselves.  ``count_name`` adds the group's
    row count.
    """
    hist = df.groupBy(*keys, F.col(score).alias("_score")).agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc_nulls_last("_score") if descending else F.asc_nulls_last("_score")
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    cols = [*[F.col(k).alias(f"_k_{k}") for k in keys], "_score",
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias(name)]
    if count_name:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(count_name))
    ranks = hist.select(*cols)
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col(score).eqNullSafe(F.col("_score"))]
    joined = df.join(ranks, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in keys], "_score")
