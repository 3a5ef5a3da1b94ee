"""Each building block, run alone over whole tables, must match its SQL.

The blocks run over the odd tables (NULL keys and scores, repeated rows,
re-sent reviews); the rank helper is also checked against a window rank on
rows built here, with ties and NULL scores.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from reviewpulse import jobs
from reviewpulse.plans import blocks, loading
from reviewpulse.sources import csv_io
from tests.oracle import assert_same, duck

BLOCKS = ["load_apps_csv", "load_reviews_csv", "stage_raw_reviews", "layout_tables", "scan_table",
          "derive_rating", "sentiment_bucket", "bucket_score", "filter_rated", "filter_dated",
          "filter_categorized", "filter_app_type", "nps_tier", "trend_label", "performance_label",
          "project_columns", "chain_steps", "join_apps_inner", "join_apps_left", "scalar_subqueries",
          "count_reviews", "bucket_counts", "bucket_shares", "nps_by", "mean_scores", "count_distinct",
          "date_bounds", "group_by_keys", "min_volume", "mean_of_group_scores", "lag_score", "score_delta",
          "rank_best", "rank_worst", "sort_by_key", "sort_by_keys", "top_k", "bottom_k", "union_all",
          "month_key", "date_parts", "quarter_key", "truncate_date", "round_score", "format_percent",
          "percent_of"]


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_matches_sql(spark, odd, odd_con, name):
    sql = getattr(blocks, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, odd), odd_con, sql)


def test_table_reset_counts_match_sql(spark, odd, odd_con):
    assert_same(jobs.review_store_rebuild(spark, odd), odd_con, loading.REVIEW_STORE_REBUILD_SQL)


def test_score_rank_equals_window_rank(spark):
    rows = [("a", 10.0), ("b", 10.0), ("c", -5.5), ("d", None), ("e", 99.9), ("f", -5.5), ("g", 0.0)]
    df = spark.createDataFrame(rows, "app_name string, nps_score double")
    for descending in (True, False):
        order = F.desc_nulls_last("nps_score") if descending else F.asc_nulls_last("nps_score")
        want = {r.app_name: r.rank for r in df.select(
            "app_name", F.rank().over(Window.orderBy(order)).alias("rank")).collect()}
        got = {r.app_name: r.rank for r in blocks.score_rank(df, descending=descending).collect()}
        assert got == want


def test_catalog_csv_keeps_awkward_text(spark, scratch):
    # Made-up listings with commas, quotes, line breaks, empty and NULL fields.
    rows = [("Say \"Hi\", Friends", "SOCIAL", 4.1, 10, "1,000+", "Free", "0", "Teen", "Social;Chat",
             None, "", "4.0 and up"),
            ("Line\nBreak", None, None, None, None, "Paid", "$1.99", None, None, None, None, None)]
    catalog = spark.createDataFrame(rows, "app_name string, category string, rating double, reviews_count long, "
                                          "installs string, type string, price string, content_rating string, "
                                          "genres string, last_updated date, current_version string, "
                                          "android_ver string")
    back = csv_io.catalog_csv_round_trip(spark, catalog, f"{scratch}/catalog_csv")
    assert sorted(back.collect(), key=str) == sorted(catalog.collect(), key=str)


def test_rank_within_equals_partitioned_window_rank(spark):
    from reviewpulse.operators.topk import rank_within

    # Made-up groups with ties, a NULL group and a NULL score.
    rows = [("x", "a", 10.0), ("x", "b", 10.0), ("x", "c", -5.5), ("x", "d", None), ("x", "e", 99.9),
            ("y", "f", -5.5), ("y", "g", 0.0), (None, "h", 3.0), (None, "i", 3.0), (None, "j", 7.0)]
    df = spark.createDataFrame(rows, "grp string, app_name string, nps_score double")
    for descending in (True, False):
        order = F.desc_nulls_last("nps_score") if descending else F.asc_nulls_last("nps_score")
        w = Window.partitionBy("grp")
        want = {r.app_name: (r.rank, r.n) for r in df.select(
            "app_name", F.rank().over(w.orderBy(order)).alias("rank"), F.count(F.lit(1)).over(w).alias("n")).collect()}
        got = {r.app_name: (r.rank, r.n) for r in
               rank_within(df, ["grp"], "nps_score", descending, count_name="n").collect()}
        assert got == want
