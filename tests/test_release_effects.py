"""Correlation of release gaps with NPS on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewpulse.plans import releases


@pytest.mark.parametrize("apps", [7, 10])
def test_equal_gaps_have_no_correlation(spark, apps, monkeypatch):
    scores = spark.createDataFrame([(f"app{k}", 10.1 * k - 33.3) for k in range(apps)], "app_name string, nps_score double")
    monkeypatch.setattr(releases, "app_nps", lambda reviews, least: reviews)
    log = spark.createDataFrame([(f"app{k}", dt.date(2018, 1, 1) + dt.timedelta(days=d), str(d))
                                 for k in range(apps) for d in (0, 10, 17, 31)],
                                "app_name string, release_date date, version_name string")
    assert tuple(releases.update_gap_nps_correlation(scores, log).first()) == (apps, None)
