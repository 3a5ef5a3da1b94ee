"""Approximate and resampled reports checked against brute-force answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from reviewpulse import jobs
from reviewpulse.operators.dedup import current_listings, rated_reviews
from reviewpulse.sources import tables


def _rated_pandas(spark, source):
    return rated_reviews(tables.read_reviews(spark, source)).select(
        "review_id", "app_name", "sentiment_polarity", "derived_rating", "review_date").toPandas()


def test_quartiles_within_rank_bound(spark, sf_mid):
    out = jobs.approx_polarity_quantiles(spark, sf_mid).toPandas()
    r = rated_reviews(tables.read_reviews(spark, sf_mid))
    apps = current_listings(tables.read_catalog(spark, sf_mid)).select("app_name", "category")
    vals = r.where(F.col("sentiment_polarity").isNotNull()).join(apps, "app_name").toPandas()
    assert len(out) == vals["category"].nunique(dropna=False)
    for row in out.itertuples():
        group = vals[vals["category"].isna()] if row.category is None else vals[vals["category"] == row.category]
        v = np.sort(group["sentiment_polarity"].to_numpy())
        n = len(v)
        assert row.values == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = np.nonzero(v == got)[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_apps_within_five_percent(spark, sf_mid):
    out = {r.month: r for r in jobs.approx_distinct_apps_by_month(spark, sf_mid).collect()}
    exact = jobs.daily_review_volume(spark, sf_mid)  # per-day; recount per month exactly below
    pdf = _rated_pandas(spark, sf_mid).dropna(subset=["review_date"])
    pdf["month"] = pdf["review_date"].map(lambda d: d.strftime("%Y-%m"))
    truth = pdf.groupby("month").agg(reviews=("review_id", "size"), apps=("app_name", "nunique"))
    assert exact.count() > 0 and len(out) == len(truth)
    for month, t in truth.iterrows():
        assert out[month].reviews == t.reviews
        assert abs(out[month].apps - t.apps) <= 0.05 * t.apps


def test_heavy_hitters_bounds(spark, odd):
    out = {r.app_name: r.reviews for r in jobs.heavy_hitter_apps(spark, odd).collect()}
    pdf = _rated_pandas(spark, odd).dropna(subset=["app_name"])
    counts = pdf.groupby("app_name").size()
    total = counts.sum()
    for app, c in counts.items():
        if c >= 0.01 * total:
            assert app in out and abs(out[app] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert app not in out


def test_sampled_estimate_close_to_exact(spark, sf_mid):
    row = jobs.sampled_nps_estimate(spark, sf_mid).collect()[0]
    exact = jobs.overall_nps(spark, sf_mid).collect()[0].overall_nps
    assert row.sample_reviews >= 1
    assert abs(row.nps_estimate - exact) <= 300 / math.sqrt(row.sample_reviews)
    again = jobs.sampled_nps_estimate(spark, sf_mid).collect()[0]
    assert again == row


def test_bootstrap_interval_bounds(spark, sf_mid):
    out = jobs.nps_bootstrap_intervals(spark, sf_mid).collect()
    pdf = _rated_pandas(spark, sf_mid)
    pdf["score"] = np.where(pdf["derived_rating"] == 5, 1, np.where(pdf["derived_rating"] <= 2, -1, 0))
    assert out
    for r in out:
        s = pdf[pdf["app_name"] == r.app_name]["score"] if r.app_name is not None else pdf[pdf["app_name"].isna()]["score"]
        n = len(s)
        assert n == r.reviews and n >= 100
        center = 100 * s.mean()
        h = 196 * math.sqrt(s.var(ddof=0) / n)
        assert r.ci_low <= r.ci_high
        assert abs(r.ci_low - (center - h)) <= 0.35 * h + 1
        assert abs(r.ci_high - (center + h)) <= 0.35 * h + 1


def test_text_models_beat_baselines(spark, sf_mid):
    c = jobs.sentiment_text_classifier(spark, sf_mid).collect()[0]
    assert c.test_reviews > 0 and c.accuracy >= c.baseline + 0.05
    m = jobs.polarity_from_text_model(spark, sf_mid).collect()[0]
    assert m.test_reviews > 0 and m.mae <= 0.85 * m.baseline_mae


def test_exact_mean_sql_rounds_like_spark(spark):
    # Values whose mean sits on a rounding half: a double sum may land on
    # either side, the decimal sum does not.
    vals = [-0.45, 1.0, 0.3333333333333333, 0.6666666666666666]
    from reviewpulse.plans.sql_common import exact_mean
    got = duckdb.sql(f"SELECT {exact_mean('x', 3)} FROM (VALUES {', '.join(f'({v}::DOUBLE)' for v in vals)}) t(x)").fetchall()[0][0]
    df = spark.createDataFrame([(v,) for v in vals], "sentiment_polarity double")
    from reviewpulse.operators.tally import avg_polarity
    s = df.agg(F.sum(F.col("sentiment_polarity").try_cast("decimal(38,18)")).alias("polarity_sum"),
               F.count("sentiment_polarity").alias("polarity_n")).select(avg_polarity()).collect()[0][0]
    assert got == s == 0.387
