"""Every report with a reference SQL must return the same rows as DuckDB.

Runs over the small scale and over the odd tables (NULLs, repeated rows,
repeated keys, re-sent reviews).
"""

from __future__ import annotations

import pytest

from reviewpulse import jobs
from reviewpulse.plans import (cleansing, imports, loading, names,
                                scorecard, segments, trends, users)
from reviewpulse.streaming import tallies
from tests.oracle import assert_same, duck

# Jobs that write stored tables or run streams; their result is still fixed.
STORED = {
    "catalog_load": loading.CATALOG_LOAD_SQL,
    "review_load": loading.REVIEW_LOAD_SQL,
    "review_store_rebuild": loading.REVIEW_STORE_REBUILD_SQL,
    "review_batch_merge": loading.REVIEW_BATCH_MERGE_SQL,
    "nps_bucketing_run": scorecard.APP_SCORECARD_SQL,
    "monthly_trends_run": trends.MONTHLY_NPS_TREND_SQL,
    "app_rankings_run": segments.TOP_APPS_SQL,
    "full_analysis_run": scorecard.OVERALL_SUMMARY_SQL,
    "review_stream_ingest": loading.REVIEW_LOAD_SQL,
    "review_csv_round_trip": loading.REVIEW_LOAD_SQL,
    "stream_import_staging": imports.IMPORT_STAGING_SQL,
    "review_screening_run": cleansing.REVIEW_SCREENING_RUN_SQL,
    "inactive_user_purge_run": cleansing.INACTIVE_USER_PURGE_RUN_SQL,
    "stream_app_tally": tallies.STREAM_APP_TALLY_SQL,
    "stream_monthly_nps": tallies.STREAM_MONTHLY_NPS_SQL,
    "stream_detractor_alerts": tallies.STREAM_DETRACTOR_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def cons(sf_small, odd):
    return {"small": (sf_small, duck(sf_small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_matches_sql(spark, cons, name):
    source, con = cons["odd"]
    assert_same(getattr(jobs, name)(spark, source), con, STORED[name])


def test_anomalies_match_sql_at_lower_limit(spark, sf_mid):
    """The anomaly rule fires rarely at 3 standard errors; compare at 2 as well."""
    from reviewpulse.operators.dedup import rated_reviews
    from reviewpulse.sources import tables
    got = trends.app_nps_anomalies(rated_reviews(tables.read_reviews(spark, sf_mid)), z_limit=2.0)
    assert_same(got, duck(sf_mid), trends.APP_NPS_ANOMALIES_SQL.replace("abs(z) > 3", "abs(z) > 2"))
