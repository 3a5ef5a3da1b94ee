"""Rankings, sketches, frequent sets and purges against plain versions; all users and installations are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewpulse import jobs
from reviewpulse.plans import cleansing, reach, retention, rivals
from reviewpulse.sources import tables
from reviewpulse.sources.store import ReviewStore
from tests.oracle import duck

INSTALLS = "install_id long, user_id long, app_name string, installed_on date, removed_on date"


def test_flow_ranks_fulfil_their_equation(spark, sf_mid):
    found = rivals.rival_flow_rank(switches := jobs.rival_switching(spark, sf_mid)).toPandas()
    flows = switches.toPandas()
    assert set(found["app_name"]) == set(flows["from_app"]) | set(flows["to_app"])
    assert found["arrivals"].sum() == found["departures"].sum() == flows["users"].sum()
    for category, apps in found.groupby("category"):
        assert apps["score"].sum() == pytest.approx(1)
        ordered = apps.sort_values("rank")
        assert ordered["rank"].tolist() == list(range(1, len(apps) + 1)) and (np.diff(ordered["score"]) <= 1e-12).all()
        score, leaving = dict(zip(apps["app_name"], apps["score"])), dict(zip(apps["app_name"], apps["departures"]))
        stuck = sum(s for a, s in score.items() if not leaving[a])
        arriving = defaultdict(float)
        for f in flows[flows["category"] == category].itertuples():
            arriving[f.to_app] += score[f.from_app] * f.users / leaving[f.from_app]
        for app, s in score.items():
            assert s == pytest.approx(0.15 / len(apps) + 0.85 * (stuck / len(apps) + arriving[app]), abs=1e-9)


def test_reviewers_of_any_period_are_close(spark, sf_mid):
    found = {tuple(r)[:2]: r[2] for r in jobs.distinct_reviewers_any_period(spark, sf_mid).collect()}
    months = defaultdict(set)
    for month, user in duck(sf_mid).sql("""
            SELECT strftime(review_date, '%Y-%m'), user_id FROM (FROM app_reviews QUALIFY row_number() OVER (
                PARTITION BY review_id ORDER BY loaded_at DESC) = 1) JOIN review_authors USING (review_id)
            WHERE user_id IS NOT NULL AND review_date IS NOT NULL""").fetchall():
        months[month].add(user)
    want = {(a, b): len(set().union(*(months[m] for m in months if a <= m <= b)))
            for a, b in itertools.combinations_with_replacement(sorted(months), 2)}
    assert found.keys() == want.keys()
    assert max(abs(found[k] / want[k] - 1) for k in want) < 0.05
    assert ReviewStore(spark).table(reach.TABLE).count() == len(months)


def test_sets_of_apps(spark):
    rng, day = random.Random(4), dt.date(2018, 1, 1)
    held = {u: {a for a in "abcdefg" if rng.random() < 0.5} | ({"x y", "é"} if u % 3 == 0 else set()) for u in range(80)}
    rows = [(0, u, a, day, None) for u, apps in held.items() for a in apps]
    rows += [*rows[:30], (0, 1, "gone", day, day), (0, 500, "gone", None, day), (0, None, "a", day, None), (0, 2, None, day, None)]
    installs = spark.createDataFrame(rows, INSTALLS)
    n = sum(map(bool, held.values()))
    own = Counter(a for apps in held.values() for a in apps)
    for least, share in ((10, 0.0), (1, 0.2)):
        want = {}
        for size in range(2, 10):
            for apps in itertools.combinations(sorted(own), size):
                users = sum(held[u] >= set(apps) for u in held)
                if users >= max(least, share * n, 1):
                    want[apps] = (users, users / n / math.prod(own[a] / n for a in apps))
        found = {tuple(r["apps"]): (r["users"], r["lift"]) for r in retention.apps_installed_together(installs, least, share).collect()}
        assert found == {apps: (users, pytest.approx(lift)) for apps, (users, lift) in want.items()}
    assert retention.apps_installed_together(installs.limit(0)).count() == 0


def test_sets_of_a_user_with_thousands_of_apps(spark):
    """Made-up users: one with 2,500 apps, and one more for each app, of whom one shares two."""
    day = dt.date(2018, 1, 1)
    rows = [(0, user, f"a{app:04}", day, None) for app in range(2500) for user in (0, app + 1)]
    found = retention.apps_installed_together(spark.createDataFrame([*rows, (0, 8, "a0001", day, None)], INSTALLS), 2).collect()
    assert [(r["apps"], r["users"]) for r in found] == [(["a0001", "a0007"], 2)]


def test_second_purge_deletes_nothing(spark, odd):
    read = [t(spark, odd) for t in (tables.read_reviews, tables.read_authors, tables.read_installs)]
    store = ReviewStore(spark)
    assert cleansing.inactive_user_purge_run(store, *read).count() > 0
    left = [store.table(name) for name in cleansing.PURGED.values()]
    assert left[0].count() < read[0].count() and left[2].count() < read[2].count()
    assert cleansing.inactive_users(*left, dt.date(2017, 1, 1)).count() == 0
    kept = left[0].join(left[1], "review_id", "left_anti").join(read[1], "review_id")
    assert kept.where("user_id is not null").count() == 0  # no review stays whose known author is gone
