"""Where users end up when they leave an app for its rivals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

DAMPING = 0.85
"""Share of a score that follows the users; the rest is spread evenly over the category."""
PRECISION = 1e-13


def flow_scores(source: np.ndarray, target: np.ndarray, users: np.ndarray, size: int, damping: float = DAMPING) -> np.ndarray:
    """Scores that don't change any more when each app hands its own on to where its users go."""
    leaving = np.bincount(source, users, size)
    share, stuck = users / leaving[source], leaving == 0
    score = np.full(size, 1 / size)
    while True:
        after = (1 - damping + damping * score[stuck].sum()) / size + damping * np.bincount(
            target, score[source] * share, size)
        if np.abs(after - score).sum() < PRECISION:
            return after / after.sum()
        score = after


def rival_flow_rank(switches: DataFrame) -> DataFrame:
    """Each category's apps ranked by where users end up after bad reviews.

    ``switches`` has one row per ordered pair of apps with the ``users`` who
    went from one to the other.  An app scores high when many switch to it, and
    higher when they come from apps that score high themselves.  A category is one
    group: its size follows the catalog (20 bytes for each pair of rivals that anyone
    switched between), not the reviews.
    """
    def scored(pairs: pd.DataFrame) -> pd.DataFrame:
        apps, place = np.unique(np.concatenate([pairs["from_app"], pairs["to_app"]]).astype(str), return_inverse=True)
        source, target = place[:len(pairs)], place[len(pairs):]
        users = pairs["users"].to_numpy(float)
        return pd.DataFrame({
            "category": pairs["category"].iat[0], "app_name": apps,
            "arrivals": np.bincount(target, users, len(apps)).astype(np.int64),
            "departures": np.bincount(source, users, len(apps)).astype(np.int64),
            "score": flow_scores(source, target, users, len(apps))})

    by_score = Window.partitionBy("category").orderBy(F.desc("score"), "app_name")
    return (switches.groupBy("category")
            .applyInPandas(scored, "category string, app_name string, arrivals long, departures long, score double")
            .withColumn("rank", F.row_number().over(by_score)))
