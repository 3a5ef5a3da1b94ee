"""Builders of small review and catalog tables for edge-case tests.

All names, texts and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from reviewpulse import schema

BASE_LOAD = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def review(review_id, app="app_a", polarity=0.8, date=dt.date(2021, 1, 15), text="fine",
           sentiment="Positive", subjectivity=0.5, loaded=None):
    return (review_id, app, text, sentiment, polarity, subjectivity, date,
            loaded or BASE_LOAD + dt.timedelta(seconds=review_id))


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, schema.APP_REVIEWS)


def listing(app, category="TOOLS", type_="Free", reviews_count=100, installs="1,000+",
            genres="Tools", last_updated=dt.date(2021, 6, 1), rating=4.0, content_rating="Everyone"):
    return (app, category, rating, reviews_count, installs, type_, "0", content_rating, genres,
            last_updated, "1.0", "4.1 and up")


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, schema.APP_CATALOG)


def bucket_rows(app, promoters, passives, detractors, start_id=1, date=dt.date(2021, 1, 15)):
    """(P, N, D) reviews built with polarity 0.8, 0.0 and -0.8."""
    out, i = [], start_id
    for pol, n in ((0.8, promoters), (0.0, passives), (-0.8, detractors)):
        for _ in range(n):
            out.append(review(i, app, pol, date))
            i += 1
    return out
