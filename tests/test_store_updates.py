"""Merges, uploads and refreshes must change the store once, and only where they need to."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reviewpulse.plans import imports, loading, refresh
from reviewpulse.sources import tables
from reviewpulse.sources.store import ReviewStore
from tests.oracle import duck, rows_of_spark, rows_of_sql


@pytest.fixture()
def store(spark, request):
    return ReviewStore(spark, tempfile.mkdtemp(prefix="store-"), f"store_{request.node.name[5:30]}")


def files_of(df) -> set[str]:
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_merge_equals_a_fresh_load(store, spark, odd):
    raw = tables.read_reviews(spark, odd)
    counts = loading.review_batch_merge(store, raw).collect()
    assert rows_of_spark(store.reviews_out()) == rows_of_spark(loading.stored_reviews(raw))
    assert [tuple(r) for r in counts] == rows_of_sql(duck(odd), loading.REVIEW_BATCH_MERGE_SQL)[1]


def test_merge_leaves_other_months_alone(store, spark, odd):
    raw = tables.read_reviews(spark, odd)
    store.write_reviews(loading.stored_reviews(raw))
    before = files_of(store.table("reviews"))
    one = raw.where(F.col("review_date").isNotNull()).orderBy("review_id").limit(1)
    month = loading.stored_reviews(one).select(F.date_format("review_date", "yyyy-MM")).first()[0]
    loading.merge_arrivals(store, one).collect()
    other = store.table("reviews").where(~F.col("review_month").eqNullSafe(month))
    assert files_of(other) <= before
    assert store.table("reviews").count() == raw.select("review_id").distinct().count()


def test_uploads_are_taken_in_once(store, spark, odd):
    store.write_reviews(loading.stored_reviews(tables.read_reviews(spark, odd)))
    old = store.table("reviews").count()
    lines = tables.read_import_rows(spark, odd)
    first = rows_of_spark(imports.take_in_lines(store, lines))
    assert rows_of_spark(imports.take_in_lines(store, lines)) == first
    stored = store.table("reviews")
    assert stored.count() == old + len(first) == stored.select("review_id").distinct().count()
    values = sorted(str(r[:2] + r[3:]) for r in first)
    assert values == sorted(str(r[:2] + r[3:]) for r in rows_of_sql(duck(odd), imports.IMPORT_STAGING_SQL)[1])


def test_refresh_writes_nothing_without_arrivals(store, spark, odd):
    raw = tables.read_reviews(spark, odd)
    first = rows_of_spark(refresh.app_month_scores_refresh(store, raw))
    files = files_of(store.table(refresh.TABLE))
    assert rows_of_spark(refresh.app_month_scores_refresh(store, raw)) == first
    assert files_of(store.table(refresh.TABLE)) == files
    total = store.table(refresh.TABLE).agg(F.sum(F.col("promoters") + F.col("passives") + F.col("detractors"))).first()[0]
    assert total == raw.select("review_id").distinct().count()
