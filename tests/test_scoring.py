"""Edge cases of the scoring model and the NPS arithmetic, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewpulse.functions import periods, scoring
from reviewpulse.operators.dedup import current_listings, rated_reviews
from reviewpulse.plans import scorecard, segments, trends
from tests.rows import (bucket_rows, catalog_df, listing, review, reviews_df)


def rated(spark, rows, missing=1):
    return rated_reviews(reviews_df(spark, rows), missing)


def test_star_bands(spark):
    pols = [1.0, 0.5, 0.4999, 0.1, 0.0999, -0.1, -0.1001, -0.5, -0.5001, -1.0, None, float("nan"), 1.5]
    rows = [review(i + 1, polarity=p) for i, p in enumerate(pols)]
    got = [r.derived_rating for r in rated(spark, rows).orderBy("review_id").collect()]
    assert got == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1, 1, 1, 5]


def test_missing_polarity_counts_as_detractor(spark):
    rows = [review(1, polarity=0.8), review(2, polarity=None)]
    r = scorecard.app_scorecard(rated(spark, rows), min_reviews=1).collect()[0]
    assert (r.total_reviews, r.nps_score, r.avg_polarity) == (2, 0.0, 0.8)
    dropped = rated(spark, rows, missing=None).where(F.col("derived_rating").isNotNull())
    r = scorecard.app_scorecard(dropped, min_reviews=1).collect()[0]
    assert (r.total_reviews, r.nps_score) == (1, 100.0)


def test_latest_version_wins_and_copies_collapse(spark):
    late = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [review(1, polarity=0.8), review(1, polarity=0.8),
            review(1, polarity=-0.8, loaded=late), review(2, polarity=0.0)]
    out = rated(spark, rows).orderBy("review_id").collect()
    assert [(r.review_id, r.derived_rating) for r in out] == [(1, 1), (2, 3)]


@pytest.mark.parametrize("p,n,d,shares,score", [
    ((4, 1, 1), None, None, ("66.7%", "16.7%", "16.7%"), 50.0),
    ((2, 0, 1), None, None, ("66.7%", "0.0%", "33.3%"), 33.3),
    ((5, 41, 2), None, None, None, 6.3),
    ((2, 41, 5), None, None, None, -6.3),
    ((1, 0, 0), None, None, ("100.0%", "0.0%", "0.0%"), 100.0),
    ((1249, 1251, 0), None, None, None, 50.0),
])
def test_nps_divides_once(spark, p, n, d, shares, score):
    rows = bucket_rows("app_a", *p)
    r = scorecard.app_scorecard(rated(spark, rows), min_reviews=1).collect()[0]
    assert r.nps_score == score
    if shares:
        assert (r.pct_promoters, r.pct_passives, r.pct_detractors) == shares
    if p == (1249, 1251, 0):
        assert r.nps_tier == scoring.TIER_EXCELLENT


def test_tiers(spark):
    df = spark.createDataFrame([(s,) for s in (50.0, 49.9, 20.0, 19.9, 0.0, -0.1)], "nps_score double")
    got = [r.t for r in df.select(scoring.nps_tier("nps_score").alias("t")).collect()]
    assert got == [scoring.TIER_EXCELLENT, scoring.TIER_GOOD, scoring.TIER_GOOD,
                   scoring.TIER_NEEDS_WORK, scoring.TIER_NEEDS_WORK, scoring.TIER_CRITICAL]
    assert scoring.TIER_NEEDS_WORK.endswith("️  Needs Work")


@pytest.mark.parametrize("floor", [20, 50, 100, 200])
def test_volume_floor_is_inclusive(spark, floor):
    rows = bucket_rows("small", floor - 1, 0, 0) + bucket_rows("big", floor, 0, 0, start_id=10_000)
    out = scorecard.app_scorecard(rated(spark, rows), min_reviews=floor).collect()
    assert [r.app_name for r in out] == ["big"]


def test_month_gap_uses_previous_month_with_data(spark):
    months = [(dt.date(2021, 1, 10), (1, 0, 0)), (dt.date(2021, 2, 10), (0, 0, 1)),
              (dt.date(2021, 5, 10), (0, 0, 1)), (dt.date(2021, 6, 10), (1, 0, 1))]
    rows, i = [], 1
    for day, counts in months:
        rows += bucket_rows("a", *counts, start_id=i, date=day)
        i += 100
    out = trends.monthly_nps_trend(rated(spark, rows)).collect()
    assert [r.nps_delta for r in out] == [None, -200.0, 0.0, 100.0]
    assert [r.trend for r in out] == [scoring.TREND_FLAT, scoring.TREND_DOWN, scoring.TREND_FLAT, scoring.TREND_UP]


def test_tied_months_can_give_more_than_three_labels(spark):
    scores = [(9, 0, 1), (8, 0, 2), (7, 0, 3), (7, 0, 3), (5, 0, 5), (3, 0, 7), (2, 0, 8), (1, 0, 9)]
    rows, i = [], 1
    for m, counts in enumerate(scores):
        rows += bucket_rows("a", *counts, start_id=i, date=dt.date(2021, m + 1, 5))
        i += 100
    out = trends.best_worst_months(rated(spark, rows), min_reviews=1).collect()
    labels = [r.performance_label for r in out]
    assert labels.count(scoring.LABEL_TOP) == 4
    assert labels.count(scoring.LABEL_BOTTOM) == 3
    assert labels.count(scoring.LABEL_AVERAGE) == 1


def test_top_beats_bottom(spark):
    rows, i = [], 1
    for m, counts in enumerate([(3, 0, 0), (2, 0, 1), (1, 0, 2), (0, 0, 3)]):
        rows += bucket_rows("a", *counts, start_id=i, date=dt.date(2021, m + 1, 5))
        i += 100
    out = trends.best_worst_months(rated(spark, rows), min_reviews=1).collect()
    labels = [r.performance_label for r in out]
    assert labels.count(scoring.LABEL_TOP) == 3 and labels.count(scoring.LABEL_BOTTOM) == 1


def test_quarter_edges(spark):
    days = [dt.date(2021, 3, 31), dt.date(2021, 4, 1), dt.date(2021, 12, 31), dt.date(2022, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.q for r in df.select(periods.quarter_key("d").alias("q")).collect()] == \
        ["2021-Q1", "2021-Q2", "2021-Q4", "2022-Q1"]


def test_undated_review_kept_only_where_documented(spark):
    rows = [review(1, date=None), review(2)]
    r = rated(spark, rows)
    assert scorecard.overall_nps(r).collect()[0].total_reviews == 2
    assert trends.monthly_bucket_counts(r).collect()[0].total_reviews == 1
    months = {row.month for row in trends.monthly_bucket_long(r).collect()}
    assert None in months


def test_tie_at_the_cut(spark):
    rows, i = [], 1
    for app, counts in [("a", (9, 0, 0)), ("b", (8, 0, 1)), ("c", (8, 0, 1)), ("d", (8, 0, 1))]:
        rows += bucket_rows(app, *counts, start_id=i)
        i += 100
    apps = current_listings(catalog_df(spark, [listing(a) for a in "abcd"]))
    out = segments.top_apps(rated(spark, rows), apps, min_reviews=1, k=3).collect()
    assert [(r.app_name, r.rank) for r in out] == [("a", 1), ("b", 2), ("c", 2)]


def test_unknown_app_and_null_category(spark):
    rows = bucket_rows("known", 2, 0, 0) + bucket_rows("nocat", 1, 0, 1, start_id=50) + \
        bucket_rows("ghost", 1, 0, 0, start_id=100)
    apps = current_listings(catalog_df(spark, [listing("known"), listing("nocat", category=None)]))
    r = rated(spark, rows)
    prof = {x.app_name for x in segments.app_profile(r, apps, min_reviews=1).collect()}
    assert prof == {"known", "nocat", "ghost"}
    cats = {x.category for x in segments.category_nps(r, apps, min_reviews=1).collect()}
    assert cats == {"TOOLS"}
    means = {x.category: x.apps for x in segments.category_mean_app_nps(r, apps, min_reviews=1).collect()}
    assert means == {"TOOLS": 1, None: 2}


def test_odd_app_types_drop_out(spark):
    rows, i = [], 1
    apps = []
    for name, t in [("f", "Free"), ("p", "Paid"), ("x", "free"), ("y", "NaN"), ("z", None)]:
        rows += bucket_rows(name, 1, 0, 0, start_id=i)
        apps.append(listing(name, type_=t))
        i += 10
    out = segments.free_vs_paid(rated(spark, rows), current_listings(catalog_df(spark, apps))).collect()
    assert sorted(r.app_type for r in out) == ["Free", "Paid"]


def test_pooled_against_mean(spark):
    rows = bucket_rows("a", 9, 0, 0) + bucket_rows("b", 0, 0, 1, start_id=100)
    apps = current_listings(catalog_df(spark, [listing("a"), listing("b")]))
    r = rated(spark, rows)
    assert segments.category_nps(r, apps, min_reviews=1).collect()[0].nps_score == 80.0
    assert segments.category_mean_app_nps(r, apps, min_reviews=1).collect()[0].avg_nps == 0.0


def test_empty_input(spark):
    r = rated(spark, [])
    row = scorecard.overall_nps(r).collect()[0]
    assert row.total_reviews == 0 and row.overall_nps is None and row.pct_promoters is None
    s = scorecard.overall_summary(r).collect()[0]
    assert (s.total, s.promoters, s.passives, s.detractors, s.nps) == (0, 0, 0, 0, None)
    assert scorecard.app_scorecard(r).count() == 0


def test_catalog_listing_pick(spark):
    rows = [listing("a", category="B", reviews_count=10), listing("a", category="A", reviews_count=10),
            listing("a", category="Z", reviews_count=None), listing("b", reviews_count=None)]
    out = {r.app_name: r.category for r in current_listings(catalog_df(spark, rows)).collect()}
    assert out == {"a": "A", "b": "TOOLS"}


def test_bucket_counts_add_up_and_repartitioning_changes_nothing(spark, sf_small):
    from reviewpulse import jobs
    monthly = jobs.monthly_bucket_counts(spark, sf_small)
    assert monthly.where("promoters + passives + detractors <> total_reviews").count() == 0
    base = sorted(jobs.app_scorecard(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(jobs.app_scorecard(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
