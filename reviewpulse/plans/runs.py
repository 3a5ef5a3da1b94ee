"""End-to-end report runs: one returned table, companion tables stored beside it.

Each run reduces the reviews to their latest versions once and derives all
its reports from them.  The main result is returned; the companion results are written to the review store as report
tables (``<name>`` under the store database), so a dashboard can read all of
them from one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.plans import overview, scorecard, segments, trends
from reviewpulse.session import computed_once
from reviewpulse.sources.store import ReviewStore


SCORE_COLUMNS = ["review_id", "app_name", "derived_rating", "review_date", "sentiment_polarity"]


def _save(store: ReviewStore, name: str, df: DataFrame) -> None:
    store.publish(name, store.write_files(df, name))


def nps_bucketing_run(store: ReviewStore, reviews: DataFrame) -> DataFrame:
    """Per-app scorecard returned; the overall NPS row stored as ``overall_nps``."""
    reviews = computed_once(reviews.select(*SCORE_COLUMNS))
    _save(store, "overall_nps", scorecard.overall_nps(reviews))
    return scorecard.app_scorecard(reviews)


def monthly_trends_run(store: ReviewStore, reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Monthly NPS trend returned; bucket counts, best/worst months and
    category quarters stored beside it."""
    reviews = computed_once(reviews.select(*SCORE_COLUMNS))
    _save(store, "monthly_bucket_counts", trends.monthly_bucket_counts(reviews))
    _save(store, "best_worst_months", trends.best_worst_months(reviews))
    _save(store, "category_quarter_nps", segments.category_quarter_nps(reviews, apps))
    return trends.monthly_nps_trend(reviews)


def app_rankings_run(store: ReviewStore, reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Top apps returned; bottom apps, category NPS and free-vs-paid stored."""
    reviews = computed_once(reviews.select(*SCORE_COLUMNS))
    _save(store, "bottom_apps", segments.bottom_apps(reviews, apps))
    _save(store, "category_nps", segments.category_nps(reviews, apps))
    _save(store, "free_vs_paid", segments.free_vs_paid(reviews, apps))
    return segments.top_apps(reviews, apps)


def full_analysis_run(store: ReviewStore, reviews: DataFrame, apps: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    """Overall summary returned; snapshot, best/worst profiles, monthly deltas
    and category means stored.

    The latest reviews joined to their listing are computed once and
    checkpointed to the shared checkpoint folder; every output reads that
    one set instead of re-running the dedup and join.
    """
    listing = apps.select("app_name", "category", "type")
    shared = computed_once(reviews.select(*SCORE_COLUMNS).join(listing, "app_name", "left"))
    profiles = segments.profiles_from_enriched(shared)
    _save(store, "dataset_snapshot", overview.dataset_snapshot(shared, catalog))
    _save(store, "top_app_profiles", segments.best_profiles(profiles))
    _save(store, "bottom_app_profiles", segments.worst_profiles(profiles))
    _save(store, "monthly_nps_delta", trends.monthly_nps_delta(shared))
    _save(store, "category_mean_app_nps", segments.category_means_of(profiles)
          .orderBy(F.desc("avg_nps"), F.asc_nulls_first("category")))
    return scorecard.overall_summary(shared)
