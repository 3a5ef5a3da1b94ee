"""How the words of complaints are dealt to tasks, on made-up reviews."""

from __future__ import annotations

import re

from reviewpulse.operators.dedup import rated_reviews
from reviewpulse.plans import keywords
from tests.rows import review, reviews_df


def test_more_reviews_are_counted_by_more_tasks(spark, monkeypatch, capsys):
    rows = [review(i, "a", -0.8 if i % 2 else 0.8, text=f"slow w{i}" if i % 2 else f"nice w{i}") for i in range(200)]
    monkeypatch.setattr(keywords, "TASK_REVIEWS", 2)
    found = keywords.complaint_terms(rated_reviews(reviews_df(spark, rows)), k=1)
    assert [tuple(r) for r in found.collect()] == [("a", "slow", 1, 100, 0, 100.0)]
    found.explain()
    assert "100" in re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
