"""Approximate and sampled estimates that merge across partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def approx_quantiles(df: DataFrame, by: list[str], value: str, quantiles=(0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per group; rank error at most n / accuracy.

    The sketches are built per partition and merged, so no group's values
    are ever gathered in one place.
    """
    qs = F.percentile_approx(value, list(quantiles), accuracy)
    return df.groupBy(*by).agg(F.count(value).alias("values"), qs.alias("_q"))


def uniform_hash(cols: list[str], seed: int) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) per row, from its key."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def multinomial_bootstrap(tallies: DataFrame, key: str = "app_name", resamples: int = 200,
                          seed: int = 7, level: float = 0.95) -> DataFrame:
    """Bootstrap NPS intervals from per-group bucket counts.

    Resampling n reviews with replacement and counting promoters, passives
    and detractors is exactly a multinomial draw with the observed shares,
    so each of the ``resamples`` replicates is drawn from the group's three
    counts; the cost does not depend on how many reviews a group holds.
    Expects ``key, reviews, promoters, passives, detractors``; adds
    ``ci_low_raw`` and ``ci_high_raw`` (unrounded percentile bounds).
    """
    lo_q, hi_q = 100 * (1 - level) / 2, 100 * (1 + level) / 2
    cols = [key, "reviews", "promoters", "passives", "detractors"]

    def intervals(batches):
        import zlib
        for pdf in batches:
            lows, highs = [], []
            for k, n, p, m, d in zip(*(pdf[c] for c in cols)):
                rng = np.random.default_rng([seed, zlib.crc32(str(k).encode())])
                draws = rng.multinomial(int(n), [p / n, m / n, d / n], size=resamples)
                scores = 100.0 * (draws[:, 0] - draws[:, 2]) / n
                lows.append(float(np.percentile(scores, lo_q)))
                highs.append(float(np.percentile(scores, hi_q)))
            yield pdf.assign(ci_low_raw=lows, ci_high_raw=highs)

    out_schema = (f"{key} string, reviews long, promoters long, passives long, detractors long, "
                  "ci_low_raw double, ci_high_raw double")
    return tallies.select(*cols).mapInPandas(intervals, out_schema)
