"""Audits find planted faults; CSV and store round trips keep every value."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reviewpulse.operators.dedup import latest_reviews, rated_reviews
from reviewpulse.plans import imports, loading, quality
from reviewpulse.sources import csv_io
from reviewpulse.sources.store import ReviewStore
from tests.rows import catalog_df, listing, review, reviews_df


def test_broken_constraints_are_listed(spark):
    later = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [review(1, "a"), review(1, "a", -0.5, loaded=later), review(2, None),
            review(3, "a", 1.5), review(4, "missing")]
    cat = catalog_df(spark, [listing("a"), listing("a", reviews_count=5), listing("b", type_="free")])
    raw = reviews_df(spark, rows)
    keys = {(r.tbl, r.key): r.n for r in quality.check_primary_keys(cat, raw).collect()}
    assert keys == {("apps", "a"): 2, ("reviews", "1"): 2}
    assert [r.review_id for r in quality.check_not_null(rated_reviews(raw)).collect()] == [2]
    assert [r.app_name for r in quality.check_foreign_key(rated_reviews(raw), cat).collect()] == ["missing"]
    domains = {r.rule: r.violations for r in quality.check_domains(cat, latest_reviews(raw)).collect()}
    assert domains == {"type": 1, "sentiment": 0, "polarity": 1, "subjectivity": 0}


def test_duplicate_report_counts_copies_and_resends(spark):
    later = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [review(1, "a"), review(1, "a"), review(1, "a"), review(2, "a"), review(2, "a", loaded=later),
            review(3, "b")]
    out = {r.app_name: r for r in quality.duplicate_review_report(reviews_df(spark, rows)).collect()}
    assert set(out) == {"a"}
    assert (out["a"].rows, out["a"].repeated_rows, out["a"].resent_reviews) == (5, 2, 1)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up review texts with a comma, doubled quotes, an emoji, a line break and edge spaces.
    texts = ['Fast, "really" fast 👍', 'line one\nline two', '  padded  ', '', None, 'say ""hi""']
    rows = [review(i + 1, "app, with comma", 0.25, text=t) for i, t in enumerate(texts)]
    stored = loading.stored_reviews(reviews_df(spark, rows))
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = csv_io.review_csv_round_trip(spark, stored, folder)
    assert sorted(back.collect()) == sorted(stored.collect())


def test_import_lines_are_typed_and_quarantined(spark):
    # Made-up upload lines, including deliberately broken fields.
    lines = [
        (1, "f.csv", 2, "App", "Nice", "Positive", " 0.6 ", "0.5", "2019-02-03"),
        (2, "f.csv", 3, " ", "x", "Negative", "-0.2", "0.1", "2019-02-30"),
        (3, "f.csv", 4, "App", "nan", "NaN", "nan", "nan", "2019/02/03"),
        (4, "f.csv", 5, "App", "", "Neutral", "abc", "", ""),
        (5, "f.csv", 6, None, "y", "Positive", "1.7", "0.2", None),
        (6, "g.csv", 2, "App", "ok", "Positive", "1.7", "0.2", None),
    ]
    from reviewpulse import schema
    raw = spark.createDataFrame(lines, schema.REVIEW_IMPORT_ROWS)
    staged = {r.line_number if r.source_file == "f.csv" else 0: r
              for r in imports.stage_import_rows(raw, id_offset=1000).collect()}
    assert set(staged) == {2, 4, 5, 0}
    assert staged[2].sentiment_polarity == 0.6 and staged[2].derived_rating == 5
    assert staged[2].review_date == dt.date(2019, 2, 3) and staged[2].review_id == 1001
    assert staged[4].translated_review is None and staged[4].sentiment is None
    assert staged[4].sentiment_polarity is None and staged[4].derived_rating == 1
    assert staged[4].review_date is None
    assert staged[5].translated_review is None and staged[5].sentiment_polarity is None
    assert staged[0].sentiment_polarity == 1.7 and staged[0].derived_rating == 5
    assert imports.quarantined_lines(raw).count() == 2
    audit = {r.source_file: r for r in imports.import_file_audit(raw).collect()}
    f = audit["f.csv"]
    assert (f.lines, f.missing_app, f.bad_polarity, f.bad_date, f.no_date_column) == (5, 2, 2, 2, False)
    assert audit["g.csv"].no_date_column is True and audit["g.csv"].bad_polarity == 1


def test_store_reload_replaces_and_keeps_layout(spark, odd):
    from reviewpulse.sources import tables
    store = ReviewStore(spark, database="reload_check")
    first = loading.review_load(store, tables.read_reviews(spark, odd))
    n1 = first.count()
    second = loading.review_load(store, tables.read_reviews(spark, odd))
    assert second.count() == n1
    assert "review_month" in store.table("reviews").columns
    counts = {r.tbl: r.rows for r in loading.review_store_rebuild(
        store, tables.read_catalog(spark, odd), tables.read_reviews(spark, odd)).collect()}
    assert counts["reviews"] == n1
    assert counts["apps"] == tables.read_catalog(spark, odd).where(F.col("app_name").isNotNull()) \
        .select("app_name").distinct().count()
