"""Entry points: one function per report, taking ``(spark, source_dir)``.

``source_dir`` holds the source tables as Parquet datasets named
``app_reviews.parquet``, ``app_catalog.parquet``, ``review_import_rows.parquet``,
``app_releases.parquet``, ``review_authors.parquet`` and ``app_installs.parquet``.  Each job reads only the tables it needs,
keeps the latest version of every review, cuts the catalog to one listing
per app and hands the DataFrames to the report in ``reviewpulse.plans``.
Nothing is collected: every job returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.operators.dedup import current_listings, rated_reviews
from reviewpulse.plans import (keywords, overview, quality, releases, scorecard,
                               segments, trends)
from reviewpulse.sources import tables


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return rated_reviews(tables.read_reviews(spark, source_dir))


def _apps(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_listings(tables.read_catalog(spark, source_dir))


# Scorecards and overall figures -------------------------------------------

def bucketed_reviews(spark, source_dir):
    return scorecard.bucketed_reviews(_reviews(spark, source_dir))


def app_scorecard(spark, source_dir):
    return scorecard.app_scorecard(_reviews(spark, source_dir))


def overall_nps(spark, source_dir):
    return scorecard.overall_nps(_reviews(spark, source_dir))


def overall_summary(spark, source_dir):
    return scorecard.overall_summary(_reviews(spark, source_dir))


def headline_kpis(spark, source_dir):
    return scorecard.headline_kpis(_reviews(spark, source_dir))


def app_nps_from_stars(spark, source_dir):
    return scorecard.app_nps_from_stars(_reviews(spark, source_dir))


def app_score_counts(spark, source_dir):
    return scorecard.app_score_counts(_reviews(spark, source_dir))


def bucket_distribution(spark, source_dir):
    return scorecard.bucket_distribution(_reviews(spark, source_dir))


def review_length_by_bucket(spark, source_dir):
    return scorecard.review_length_by_bucket(_reviews(spark, source_dir))


def polarity_histogram(spark, source_dir):
    return scorecard.polarity_histogram(_reviews(spark, source_dir))


# Periods ---------------------------------------------------------------------

def monthly_bucket_counts(spark, source_dir):
    return trends.monthly_bucket_counts(_reviews(spark, source_dir))


def monthly_nps_trend(spark, source_dir):
    return trends.monthly_nps_trend(_reviews(spark, source_dir))


def monthly_nps_delta(spark, source_dir):
    return trends.monthly_nps_delta(_reviews(spark, source_dir))


def best_worst_months(spark, source_dir):
    return trends.best_worst_months(_reviews(spark, source_dir))


def monthly_bucket_long(spark, source_dir):
    return trends.monthly_bucket_long(_reviews(spark, source_dir))


def yearly_nps(spark, source_dir):
    return trends.yearly_nps(_reviews(spark, source_dir))


def rolling_quarter_nps(spark, source_dir):
    return trends.rolling_quarter_nps(_reviews(spark, source_dir))


def trend_series(spark, source_dir):
    return trends.trend_series(_reviews(spark, source_dir))


def weekday_nps(spark, source_dir):
    """NPS per day of the week the review was written."""
    return trends.weekday_nps(_reviews(spark, source_dir))


def app_decline_streaks(spark, source_dir):
    """Each app's longest run of months with a falling NPS."""
    return trends.app_decline_streaks(_reviews(spark, source_dir))


def daily_review_volume(spark, source_dir):
    return trends.daily_review_volume(_reviews(spark, source_dir))


def app_monthly_nps(spark, source_dir):
    return trends.app_monthly_nps(_reviews(spark, source_dir))


def app_quarter_nps_change(spark, source_dir):
    return trends.app_quarter_nps_change(_reviews(spark, source_dir))


def approx_distinct_apps_by_month(spark, source_dir):
    return trends.approx_distinct_apps_by_month(_reviews(spark, source_dir))


def late_arrivals(spark, source_dir):
    return trends.late_arrivals(_reviews(spark, source_dir))


# Catalog-joined segments --------------------------------------------------------

def enriched_reviews(spark, source_dir):
    return segments.enriched_reviews(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_quarter_nps(spark, source_dir):
    return segments.category_quarter_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def top_apps(spark, source_dir):
    return segments.top_apps(_reviews(spark, source_dir), _apps(spark, source_dir))


def bottom_apps(spark, source_dir):
    return segments.bottom_apps(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_nps(spark, source_dir):
    return segments.category_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def free_vs_paid(spark, source_dir):
    return segments.free_vs_paid(_reviews(spark, source_dir), _apps(spark, source_dir))


def app_profile(spark, source_dir):
    return segments.app_profile(_reviews(spark, source_dir), _apps(spark, source_dir))


def top_app_profiles(spark, source_dir):
    return segments.top_app_profiles(_reviews(spark, source_dir), _apps(spark, source_dir))


def bottom_app_profiles(spark, source_dir):
    return segments.bottom_app_profiles(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_mean_app_nps(spark, source_dir):
    return segments.category_mean_app_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_extremes(spark, source_dir):
    return segments.category_extremes(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_bands(spark, source_dir):
    return segments.category_bands(_reviews(spark, source_dir), _apps(spark, source_dir))


def app_badges(spark, source_dir):
    return segments.app_badges(_reviews(spark, source_dir), _apps(spark, source_dir))


def update_recency_nps(spark, source_dir):
    return segments.update_recency_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_monthly_nps(spark, source_dir):
    return segments.category_monthly_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_app_ranks(spark, source_dir):
    return segments.category_app_ranks(_reviews(spark, source_dir), _apps(spark, source_dir))


def genre_nps(spark, source_dir):
    return segments.genre_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def subjectivity_band_nps(spark, source_dir):
    """NPS per band of review subjectivity (objective, mixed, subjective, unscored)."""
    return scorecard.subjectivity_band_nps(_reviews(spark, source_dir))


def category_nps_significance(spark, source_dir):
    """Each category's NPS gap to the all-category NPS, with its z-score."""
    return segments.category_nps_significance(_reviews(spark, source_dir), _apps(spark, source_dir))


def app_nps_percentiles(spark, source_dir):
    """Each app's NPS percentile among the apps at the volume floor."""
    return scorecard.app_nps_percentiles(_reviews(spark, source_dir))


def review_length_band_nps(spark, source_dir):
    """NPS per band of review text length."""
    return scorecard.review_length_band_nps(_reviews(spark, source_dir))


def app_nps_confidence(spark, source_dir):
    """Per app: NPS with a 95% normal-approximation interval."""
    return scorecard.app_nps_confidence(_reviews(spark, source_dir))


def category_rank_movement(spark, source_dir):
    """Each app's NPS rank within its category per quarter and its change."""
    return segments.category_rank_movement(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_sentiment_correlation(spark, source_dir):
    """Per category: correlation of review polarity with subjectivity."""
    return segments.category_sentiment_correlation(_reviews(spark, source_dir), _apps(spark, source_dir))


def category_review_concentration(spark, source_dir):
    """Per category: the top app's share of reviews and the HHI of review shares."""
    return segments.category_review_concentration(_reviews(spark, source_dir), _apps(spark, source_dir))


def price_band_nps(spark, source_dir):
    """NPS per price band of the listed apps."""
    return segments.price_band_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def version_nps(spark, source_dir):
    """NPS per app version in effect on each review's date."""
    return releases.version_nps(_reviews(spark, source_dir), tables.read_releases(spark, source_dir))


def content_rating_nps(spark, source_dir):
    return segments.content_rating_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def install_band_nps(spark, source_dir):
    return segments.install_band_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def keyword_nps(spark, source_dir):
    return keywords.keyword_nps(_reviews(spark, source_dir))


# Overview and audits -----------------------------------------------------------

def dataset_snapshot(spark, source_dir):
    return overview.dataset_snapshot(_reviews(spark, source_dir), tables.read_catalog(spark, source_dir))


def table_row_counts(spark, source_dir):
    return overview.table_row_counts(tables.read_catalog(spark, source_dir),
                                     tables.read_reviews(spark, source_dir))


def check_primary_keys(spark, source_dir):
    return quality.check_primary_keys(tables.read_catalog(spark, source_dir),
                                      tables.read_reviews(spark, source_dir))


def check_not_null(spark, source_dir):
    return quality.check_not_null(_reviews(spark, source_dir))


def check_foreign_key(spark, source_dir):
    return quality.check_foreign_key(_reviews(spark, source_dir), tables.read_catalog(spark, source_dir))


def check_domains(spark, source_dir):
    from reviewpulse.operators.dedup import latest_reviews
    return quality.check_domains(tables.read_catalog(spark, source_dir),
                                 latest_reviews(tables.read_reviews(spark, source_dir)))


def label_polarity_mismatch(spark, source_dir):
    return quality.label_polarity_mismatch(_reviews(spark, source_dir))


def duplicate_review_report(spark, source_dir):
    return quality.duplicate_review_report(tables.read_reviews(spark, source_dir))


def catalog_listing_history(spark, source_dir):
    return quality.catalog_listing_history(tables.read_catalog(spark, source_dir))


# Releases ------------------------------------------------------------------------

def update_cadence_nps(spark, source_dir):
    return releases.update_cadence_nps(_reviews(spark, source_dir), tables.read_releases(spark, source_dir))


def update_gap_nps_correlation(spark, source_dir):
    return releases.update_gap_nps_correlation(_reviews(spark, source_dir),
                                               tables.read_releases(spark, source_dir))


def release_window_nps(spark, source_dir):
    return releases.release_window_nps(_reviews(spark, source_dir), tables.read_releases(spark, source_dir))


# Stored tables ---------------------------------------------------------------------

def _store(spark):
    from reviewpulse.sources.store import ReviewStore
    return ReviewStore(spark)


def catalog_load(spark, source_dir):
    from reviewpulse.plans import loading
    return loading.catalog_load(_store(spark), tables.read_catalog(spark, source_dir))


def review_load(spark, source_dir):
    from reviewpulse.plans import loading
    return loading.review_load(_store(spark), tables.read_reviews(spark, source_dir))


def review_store_rebuild(spark, source_dir):
    from reviewpulse.plans import loading
    return loading.review_store_rebuild(_store(spark), tables.read_catalog(spark, source_dir),
                                        tables.read_reviews(spark, source_dir))


def review_batch_merge(spark, source_dir):
    from reviewpulse.plans import loading
    return loading.review_batch_merge(_store(spark), tables.read_reviews(spark, source_dir))


def import_staging(spark, source_dir):
    """Type upload lines, store the quarantine, add the typed rows to the review table once."""
    from reviewpulse.plans import imports
    return imports.take_in_lines(_store(spark), tables.read_import_rows(spark, source_dir))


def upload_to_scores_run(spark, source_dir):
    from reviewpulse.plans import imports
    return imports.upload_to_scores_run(_store(spark), tables.read_reviews(spark, source_dir),
                                        tables.read_import_rows(spark, source_dir))


def app_month_scores_refresh(spark, source_dir):
    from reviewpulse.plans import refresh
    return refresh.app_month_scores_refresh(_store(spark), tables.read_reviews(spark, source_dir))


def app_name_repair_run(spark, source_dir):
    from reviewpulse.plans import names
    return names.app_name_repair_run(_store(spark), tables.read_reviews(spark, source_dir),
                                     tables.read_catalog(spark, source_dir))


def import_file_audit(spark, source_dir):
    from reviewpulse.plans import imports
    return imports.import_file_audit(tables.read_import_rows(spark, source_dir))


# End-to-end runs -----------------------------------------------------------------------

def nps_bucketing_run(spark, source_dir):
    from reviewpulse.plans import runs
    return runs.nps_bucketing_run(_store(spark), _reviews(spark, source_dir))


def monthly_trends_run(spark, source_dir):
    from reviewpulse.plans import runs
    return runs.monthly_trends_run(_store(spark), _reviews(spark, source_dir), _apps(spark, source_dir))


def app_rankings_run(spark, source_dir):
    from reviewpulse.plans import runs
    return runs.app_rankings_run(_store(spark), _reviews(spark, source_dir), _apps(spark, source_dir))


def full_analysis_run(spark, source_dir):
    from reviewpulse.plans import runs
    return runs.full_analysis_run(_store(spark), _reviews(spark, source_dir), _apps(spark, source_dir),
                                  tables.read_catalog(spark, source_dir))


# Streams ---------------------------------------------------------------------------------

def _stream(spark, source_dir, name, table="app_reviews"):
    from reviewpulse.streaming.runner import read_table_stream, stream_root
    return read_table_stream(spark, source_dir, table), stream_root(spark, name, source_dir)


def review_stream_ingest(spark, source_dir):
    from reviewpulse.streaming import ingest
    stream, root = _stream(spark, source_dir, "review_ingest")
    return ingest.review_stream_ingest(spark, stream, root)


def stream_import_staging(spark, source_dir):
    from reviewpulse.streaming import ingest
    stream, root = _stream(spark, source_dir, "import_staging", "review_import_rows")
    return ingest.stream_import_staging(spark, stream, root)


def stream_app_tally(spark, source_dir):
    from reviewpulse.streaming import tallies
    stream, root = _stream(spark, source_dir, "app_tally")
    return tallies.stream_app_tally(spark, stream, root)


def stream_monthly_nps(spark, source_dir):
    from reviewpulse.streaming import tallies
    stream, root = _stream(spark, source_dir, "monthly_nps")
    return tallies.stream_monthly_nps(spark, stream, root)


def stream_detractor_alerts(spark, source_dir):
    from reviewpulse.streaming import tallies
    stream, root = _stream(spark, source_dir, "detractor_alerts")
    return tallies.stream_detractor_alerts(spark, stream, root)


# Estimates and models -----------------------------------------------------------------------

def approx_polarity_quantiles(spark, source_dir):
    from reviewpulse.plans import estimates
    return estimates.approx_polarity_quantiles(_reviews(spark, source_dir), _apps(spark, source_dir))


def heavy_hitter_apps(spark, source_dir):
    from reviewpulse.plans import estimates
    return estimates.heavy_hitter_apps(_reviews(spark, source_dir))


def sampled_nps_estimate(spark, source_dir):
    from reviewpulse.plans import estimates
    return estimates.sampled_nps_estimate(tables.read_reviews(spark, source_dir))


def nps_bootstrap_intervals(spark, source_dir):
    from reviewpulse.plans import estimates
    return estimates.nps_bootstrap_intervals(_reviews(spark, source_dir))


def _model_path(spark, name):
    from reviewpulse.sources.store import ReviewStore, new_version
    return f"{ReviewStore(spark).root}/models/{name}/{new_version()}"


def sentiment_text_classifier(spark, source_dir):
    from reviewpulse.plans import models
    return models.sentiment_text_classifier(_reviews(spark, source_dir), _model_path(spark, "sentiment"))


def polarity_from_text_model(spark, source_dir):
    from reviewpulse.plans import models
    return models.polarity_from_text_model(_reviews(spark, source_dir), _model_path(spark, "polarity"))


# Exploration ---------------------------------------------------------------------------------

def promoter_to_detractor_shift(spark, source_dir):
    """Users who turned from promoters of an app into detractors; their share is stored as ``promoter_shift_share``."""
    from reviewpulse.plans import users
    store = _store(spark)
    promoters = users.promoters_over_time(_reviews(spark, source_dir), tables.read_authors(spark, source_dir))
    promoters = spark.read.parquet(store.write_files(promoters, "promoters_over_time"))
    store.publish("promoter_shift_share", store.write_files(users.shift_share(promoters), "promoter_shift_share"))
    return users.shifted(promoters)


def removal_after_review(spark, source_dir):
    from reviewpulse.plans import users
    return users.removal_after_review(_reviews(spark, source_dir), tables.read_authors(spark, source_dir),
                                      tables.read_installs(spark, source_dir), _apps(spark, source_dir))


def rival_switching(spark, source_dir):
    from reviewpulse.plans import users
    return users.rival_switching(_reviews(spark, source_dir), tables.read_authors(spark, source_dir),
                                 _apps(spark, source_dir))


def complaint_terms(spark, source_dir):
    return keywords.complaint_terms(_reviews(spark, source_dir))


def app_trajectory_clusters(spark, source_dir):
    from reviewpulse.plans import exploration
    return exploration.app_trajectory_clusters(_reviews(spark, source_dir))


def nps_drop_forecast(spark, source_dir):
    from reviewpulse.plans import exploration
    return exploration.nps_drop_forecast(_reviews(spark, source_dir), tables.read_releases(spark, source_dir),
                                         _apps(spark, source_dir))


def near_duplicate_reviews(spark, source_dir):
    from reviewpulse.plans import duplicates
    return duplicates.near_duplicate_reviews(_reviews(spark, source_dir))


def review_csv_round_trip(spark, source_dir):
    """Stored reviews exported to CSV in the store folder and loaded back."""
    from reviewpulse.plans.loading import stored_reviews
    from reviewpulse.sources import csv_io
    from reviewpulse.sources.store import new_version
    folder = f"{_store(spark).root}/exports/reviews_csv/{new_version()}"
    return csv_io.review_csv_round_trip(spark, stored_reviews(tables.read_reviews(spark, source_dir)), folder)


# Added reports ----------------------------------------------------------------------------

def category_share_of_voice(spark, source_dir):
    return segments.category_share_of_voice(_reviews(spark, source_dir), _apps(spark, source_dir))


def app_nps_anomalies(spark, source_dir):
    return trends.app_nps_anomalies(_reviews(spark, source_dir))


def release_note_nps(spark, source_dir):
    return releases.release_note_nps(_reviews(spark, source_dir), tables.read_releases(spark, source_dir))


# Building blocks, each run on its own over whole tables --------------------------------------

def _blocks():
    from reviewpulse.plans import blocks
    return blocks


def load_apps_csv(spark, source_dir):
    """The catalog source exported as CSV into the store folder and loaded back."""
    from reviewpulse.sources import csv_io
    from reviewpulse.sources.store import new_version
    folder = f"{_store(spark).root}/exports/catalog_csv/{new_version()}"
    return csv_io.catalog_csv_round_trip(spark, tables.read_catalog(spark, source_dir), folder)


def load_reviews_csv(spark, source_dir):
    """Every review row as loaded, exported as CSV and loaded back with its stars."""
    from reviewpulse.sources import csv_io
    from reviewpulse.sources.store import new_version
    folder = f"{_store(spark).root}/exports/review_rows_csv/{new_version()}"
    rows = tables.read_reviews(spark, source_dir).select(*csv_io.REVIEW_CSV_COLUMNS)
    return csv_io.review_csv_round_trip(spark, rows, folder)


def stage_raw_reviews(spark, source_dir):
    return _blocks().stage_raw_reviews(tables.read_import_rows(spark, source_dir),
                                       tables.read_reviews(spark, source_dir))


def layout_tables(spark, source_dir):
    """Rebuild the store in its lookup layout; rows per month partition."""
    store = _store(spark)
    review_store_rebuild(spark, source_dir)
    return _blocks().partition_rows(store.table("reviews"))


def scan_table(spark, source_dir):
    """Load the catalog into the store and read it back by name under an alias."""
    store = _store(spark)
    catalog_load(spark, source_dir)
    return _blocks().scan_table(spark, store, "apps", alias="a")


def derive_rating(spark, source_dir):
    return _blocks().derive_rating(_reviews(spark, source_dir))


def sentiment_bucket(spark, source_dir):
    return _blocks().sentiment_bucket(_reviews(spark, source_dir))


def bucket_score(spark, source_dir):
    return _blocks().bucket_score(_reviews(spark, source_dir))


def filter_rated(spark, source_dir):
    return _blocks().filter_rated(_reviews(spark, source_dir))


def filter_dated(spark, source_dir):
    return _blocks().filter_dated(_reviews(spark, source_dir))


def filter_categorized(spark, source_dir):
    return _blocks().filter_categorized(_apps(spark, source_dir))


def filter_app_type(spark, source_dir):
    return _blocks().filter_app_type(_apps(spark, source_dir))


def nps_tier(spark, source_dir):
    return _blocks().nps_tier(_reviews(spark, source_dir))


def trend_label(spark, source_dir):
    return _blocks().trend_label(_reviews(spark, source_dir))


def performance_label(spark, source_dir):
    return _blocks().performance_label(_reviews(spark, source_dir))


def project_columns(spark, source_dir):
    return _blocks().project_columns(_reviews(spark, source_dir))


def chain_steps(spark, source_dir):
    return _blocks().chain_steps(_reviews(spark, source_dir))


def join_apps_inner(spark, source_dir):
    return _blocks().join_apps_inner(_reviews(spark, source_dir), _apps(spark, source_dir))


def join_apps_left(spark, source_dir):
    return _blocks().join_apps_left(_reviews(spark, source_dir), _apps(spark, source_dir))


def scalar_subqueries(spark, source_dir):
    return _blocks().scalar_subqueries(tables.read_reviews(spark, source_dir), tables.read_catalog(spark, source_dir),
                                       tables.read_import_rows(spark, source_dir),
                                       tables.read_releases(spark, source_dir))


def count_reviews(spark, source_dir):
    return _blocks().count_reviews(tables.read_reviews(spark, source_dir))


def bucket_counts(spark, source_dir):
    return _blocks().bucket_counts(_reviews(spark, source_dir))


def bucket_shares(spark, source_dir):
    return _blocks().bucket_shares(_reviews(spark, source_dir))


def nps_by(spark, source_dir):
    return _blocks().nps_by(_reviews(spark, source_dir))


def mean_scores(spark, source_dir):
    return _blocks().mean_scores(_reviews(spark, source_dir))


def count_distinct(spark, source_dir):
    return _blocks().count_distinct(_reviews(spark, source_dir))


def date_bounds(spark, source_dir):
    return _blocks().date_bounds(_reviews(spark, source_dir))


def group_by_keys(spark, source_dir):
    return _blocks().group_by_keys(_reviews(spark, source_dir))


def min_volume(spark, source_dir):
    return _blocks().min_volume(_reviews(spark, source_dir))


def mean_of_group_scores(spark, source_dir):
    return _blocks().mean_of_group_scores(_reviews(spark, source_dir))


def lag_score(spark, source_dir):
    return _blocks().lag_score(_reviews(spark, source_dir))


def score_delta(spark, source_dir):
    return _blocks().score_delta(_reviews(spark, source_dir))


def rank_best(spark, source_dir):
    return _blocks().rank_best(_reviews(spark, source_dir))


def rank_worst(spark, source_dir):
    return _blocks().rank_worst(_reviews(spark, source_dir))


def sort_by_key(spark, source_dir):
    return _blocks().sort_by_key(_reviews(spark, source_dir))


def sort_by_keys(spark, source_dir):
    return _blocks().sort_by_keys(_reviews(spark, source_dir), _apps(spark, source_dir))


def top_k(spark, source_dir):
    return _blocks().top_k(_reviews(spark, source_dir))


def bottom_k(spark, source_dir):
    return _blocks().bottom_k(_reviews(spark, source_dir))


def union_all(spark, source_dir):
    return _blocks().union_all(tables.read_catalog(spark, source_dir), tables.read_reviews(spark, source_dir))


def month_key(spark, source_dir):
    return _blocks().month_key(_reviews(spark, source_dir))


def date_parts(spark, source_dir):
    return _blocks().date_parts(_reviews(spark, source_dir))


def quarter_key(spark, source_dir):
    return _blocks().quarter_key(_reviews(spark, source_dir))


def truncate_date(spark, source_dir):
    return _blocks().truncate_date(_reviews(spark, source_dir))


def round_score(spark, source_dir):
    return _blocks().round_score(_reviews(spark, source_dir))


def format_percent(spark, source_dir):
    return _blocks().format_percent(_reviews(spark, source_dir))


def percent_of(spark, source_dir):
    return _blocks().percent_of(_reviews(spark, source_dir))


def new_vs_longterm_users_nps(spark, source_dir):
    from reviewpulse.plans import users
    return users.new_vs_longterm_users_nps(_reviews(spark, source_dir), tables.read_authors(spark, source_dir),
                                           tables.read_installs(spark, source_dir))


# Installations, breakdowns and shifts ---------------------------------------

def removal_survival(spark, source_dir):
    from reviewpulse.plans import retention
    return retention.removal_survival(_reviews(spark, source_dir), tables.read_authors(spark, source_dir),
                                      tables.read_installs(spark, source_dir))


def apps_installed_together(spark, source_dir):
    from reviewpulse.plans import retention
    return retention.apps_installed_together(tables.read_installs(spark, source_dir))


def segment_cube_nps(spark, source_dir):
    from reviewpulse.plans import breakdowns
    return breakdowns.segment_cube_nps(_reviews(spark, source_dir), tables.read_catalog(spark, source_dir))


def shrunken_app_nps(spark, source_dir):
    from reviewpulse.plans import breakdowns
    return breakdowns.shrunken_app_nps(_reviews(spark, source_dir), _apps(spark, source_dir))


def nps_change_drivers(spark, source_dir):
    from reviewpulse.plans import breakdowns
    return breakdowns.nps_change_drivers(_reviews(spark, source_dir), _apps(spark, source_dir))


def store_rating_agreement(spark, source_dir):
    from reviewpulse.plans import breakdowns
    return breakdowns.store_rating_agreement(_reviews(spark, source_dir), tables.read_catalog(spark, source_dir))


def nps_change_points(spark, source_dir):
    from reviewpulse.plans import shifts
    return shifts.nps_change_points(_reviews(spark, source_dir))


def review_bursts(spark, source_dir):
    from reviewpulse.functions.scoring import derive_rating
    from reviewpulse.plans import shifts
    arrived = shifts.arrivals(tables.read_reviews(spark, source_dir))
    return shifts.review_bursts(arrived.withColumn("derived_rating", derive_rating()))


def release_effect_matched(spark, source_dir):
    from reviewpulse.plans import shifts
    return shifts.release_effect_matched(_reviews(spark, source_dir), tables.read_releases(spark, source_dir),
                                         _apps(spark, source_dir))


def rival_flow_rank(spark, source_dir):
    from reviewpulse.plans import rivals
    return rivals.rival_flow_rank(rival_switching(spark, source_dir))


def distinct_reviewers_any_period(spark, source_dir):
    from reviewpulse.plans import reach
    return reach.distinct_reviewers_any_period(_store(spark), _reviews(spark, source_dir), tables.read_authors(spark, source_dir))


def review_screening_run(spark, source_dir):
    from reviewpulse.plans import cleansing
    return cleansing.review_screening_run(_store(spark), _reviews(spark, source_dir), tables.read_authors(spark, source_dir),
                                          tables.read_installs(spark, source_dir))


def inactive_user_purge_run(spark, source_dir):
    from reviewpulse.plans import cleansing
    return cleansing.inactive_user_purge_run(_store(spark), tables.read_reviews(spark, source_dir),
                                             tables.read_authors(spark, source_dir), tables.read_installs(spark, source_dir))


def complaint_topics(spark, source_dir):
    from reviewpulse.plans import topics
    return topics.complaint_topics(_store(spark), _reviews(spark, source_dir))
