"""Topics of complaints: shares that add up, a fit that beats plain frequencies, and themes that are told apart."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from reviewpulse import jobs
from reviewpulse.operators.dedup import rated_reviews
from reviewpulse.plans import topics
from reviewpulse.sources.store import ReviewStore
from tests.rows import review, reviews_df

# Made-up words of two kinds of complaints.
THEMES = ["crash freeze restart black screen slow error".split(), "price refund money charge expensive trial cancel".split()]


def test_topics_of_the_whole_table(spark, sf_small):
    rows = jobs.complaint_topics(spark, sf_small).collect()
    per_month = defaultdict(list)
    for r in rows:
        per_month[r["month"]].append(r)
        assert len(set(r["terms"])) == 10 and r["heldout_loss"] < r["baseline_loss"]
    months = sorted(per_month)
    for month, own in per_month.items():
        assert sorted(r["topic"] for r in own) == list(range(10))
        assert sum(r["reviews"] for r in own) == own[0]["month_reviews"] > 0
        assert all((r["change"] is None) == (month == months[0]) for r in own)


def test_themes_are_told_apart(spark):
    rng, rows = random.Random(5), []
    for k in range(600):
        month = 1 + k % 3
        theme = THEMES[(k // 3) % 2 if month < 3 else 1]
        rows.append(review(k, "app_a", -0.9, dt.date(2019, month, 3), " ".join(rng.choices([*theme, "the", "app"], k=12))))
    rows += [review(900, "app_a", -0.9, dt.date(2019, 1, 3), ""), review(901, "app_a", -0.9, None, "slow"),
             review(902, "app_a", 0.9, dt.date(2019, 1, 3), "good"), review(903, "app_a", -0.9, dt.date(2019, 1, 3), None)]
    found = topics.complaint_topics(ReviewStore(spark), rated_reviews(reviews_df(spark, rows)), k=2).collect()
    by_theme = {len(set(THEMES[1]) & set(r["terms"][:7])) > 3: r["topic"] for r in found}
    assert len(by_theme) == 2
    last = {r["topic"]: r["share"] for r in found if r["month"] == "2019-03"}
    assert last[by_theme[True]] > 95


def test_texts_are_split_before_the_iterations(spark, monkeypatch):
    plans, fit = [], topics.LDA.fit

    def watched(self, counts):
        plans.append(counts._jdf.queryExecution().toString())
        return fit(self, counts)

    monkeypatch.setattr(topics.LDA, "fit", watched)
    texts = spark.createDataFrame([(" ".join(theme),) for theme in THEMES * 3], "translated_review string")
    model = topics.fit_topics(texts, 2)
    assert len(plans) == 1 and "UDF" not in plans[0]
    assert all(abs(sum(r["mix"]) - 1) < 1e-6 for r in model.transform(texts).select("mix").collect())
