"""Exploratory reports on hand-built rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools

from reviewpulse.operators.dedup import current_listings, rated_reviews
from reviewpulse.plans import exploration
from tests.rows import catalog_df, listing, review, reviews_df

# Made-up review texts for the tests.
BASE = "the app keeps crashing after the latest update and support never answers my emails"
TEXTS = [
    ("a", 1, BASE),
    ("a", 2, BASE.upper() + "!!!"),                      # exact copy after normalising
    ("a", 3, BASE + " at all"),                           # near copy
    ("a", 4, "great calendar widget with clean colours and fast sync across my devices"),
    ("b", 5, BASE),                                       # same text, other app
    ("a", 6, None),
]


def _jaccard(x: str, y: str) -> float:
    def sh(t):
        w = duplicates_words(t)
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {" ".join(w)}
    a, b = sh(x), sh(y)
    return len(a & b) / len(a | b)


def duplicates_words(t: str) -> list[str]:
    import re
    return re.sub(r"[^\w]+|_", " ", t.lower()).split()


def test_trajectory_clusters_cover_apps_with_history(spark, sf_small):
    from reviewpulse import jobs
    out = jobs.app_trajectory_clusters(spark, sf_small).collect()
    assert out and all(r.months >= 6 and 0 <= r.cluster < 4 for r in out)
    assert len({r.app_name for r in out}) == len(out)


def test_decline_streaks_skip_thin_months_and_keep_latest_tie(spark):
    from tests.rows import bucket_rows
    from reviewpulse.plans import trends

    # Monthly (promoters, passives, detractors) per app; 20 reviews a month
    # unless thin.  app_a: NPS 50, 40, 30 (run of 2), thin month, 60, 50, 20
    # (run of 2, later, so kept); app_b only ever rises.
    months = {
        "app_a": [(12, 6, 2), (10, 8, 2), (8, 10, 2), (1, 0, 0), (13, 6, 1), (11, 8, 1), (6, 12, 2)],
        "app_b": [(4, 8, 8), (6, 8, 6), (8, 8, 4)],
    }
    rows, next_id = [], 1
    for app, counts in months.items():
        for i, (p, n, d) in enumerate(counts):
            rows += bucket_rows(app, p, n, d, start_id=next_id, date=dt.date(2020, 1 + i, 10))
            next_id += p + n + d
    out = trends.app_decline_streaks(rated_reviews(reviews_df(spark, rows))).collect()
    assert [(r.app_name, r.streak_months, r.first_month, r.last_month, r.nps_before, r.nps_after)
            for r in out] == [("app_a", 2, "2020-06", "2020-07", 60.0, 20.0)]


def test_drop_forecast_scores_latest_quarters_out_of_time(spark, sf_mid):
    from reviewpulse import jobs
    out = jobs.nps_drop_forecast(spark, sf_mid).collect()
    assert out and len({r.app_name for r in out}) == len(out)
    assert all(0.0 <= r.drop_probability <= 1.0 for r in out)
    assert all(r.predicted_drop == (r.drop_probability >= 0.5) for r in out if abs(r.drop_probability - 0.5) > 1e-4)
    # The model, trained on earlier quarters, ranks the later held-out ones
    # better than chance.
    assert {r.holdout_auc for r in out} == {out[0].holdout_auc} and out[0].holdout_auc > 0.6


def test_version_in_effect_is_latest_release_on_or_before_review_day(spark):
    from reviewpulse import schema
    from reviewpulse.plans import releases

    # Made-up release log: a duplicate line, two releases on one day, a NULL version.
    rel = spark.createDataFrame([
        ("app_a", dt.date(2021, 1, 10), "1.0", None), ("app_a", dt.date(2021, 1, 10), "1.0", None),
        ("app_a", dt.date(2021, 2, 1), "1.1", None), ("app_a", dt.date(2021, 2, 1), "1.2", "fixes"),
        ("app_a", dt.date(2021, 3, 1), None, None)], schema.APP_RELEASES)
    rows = [review(1, "app_a", 0.8, dt.date(2021, 1, 5)),     # before the first release
            review(2, "app_a", 0.8, dt.date(2021, 1, 10)),    # release day counts for the new version
            review(3, "app_a", -0.8, dt.date(2021, 1, 31)),
            review(4, "app_a", 0.8, dt.date(2021, 2, 1)),
            review(5, "app_a", -0.8, dt.date(2021, 3, 2)),
            review(6, "app_b", 0.8, dt.date(2021, 3, 2))]     # app without releases
    out = releases.version_nps(rated_reviews(reviews_df(spark, rows)), rel).collect()
    got = {(r.app_name, r.version_name, r.release_date): (r.total_reviews, r.nps_score) for r in out}
    changes = {(r.app_name, r.version_name, r.release_date): (r.prev_version_nps, r.nps_change) for r in out}
    assert changes[("app_a", "1.0", dt.date(2021, 1, 10))] == (100.0, -100.0)
    assert changes[("app_a", None, dt.date(2021, 3, 1))] == (100.0, -200.0)
    assert changes[("app_b", None, None)] == (None, None)
    assert got == {("app_a", None, None): (1, 100.0),
                   ("app_a", "1.0", dt.date(2021, 1, 10)): (2, 0.0),
                   ("app_a", "1.2", dt.date(2021, 2, 1)): (1, 100.0),
                   ("app_a", None, dt.date(2021, 3, 1)): (1, -100.0),
                   ("app_b", None, None): (1, 100.0)}


def test_forecast_reads_reviews_once(spark):
    """Both fits and the holdout work on quarters, however many passes they take."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [review(1000 * q + i, "a", 0.8 if i % (q % 3 + 2) else -0.8, dt.date(2015 + q // 4, 3 * (q % 4) + 1, 5))
            for q in range(12) for i in range(30)]
    reviews = rated_reviews(reviews_df(spark, rows))
    releases = spark.createDataFrame([("a", dt.date(2016, 1, 1), "1")], "app_name string, release_date date, version_name string")
    out = exploration.nps_drop_forecast(reviews.mapInArrow(count, reviews.schema), releases,
                                        current_listings(catalog_df(spark, [listing("a")]))).collect()
    assert len(out) == 1 and out[0].drop_probability is not None
    assert read.value == len(rows)
