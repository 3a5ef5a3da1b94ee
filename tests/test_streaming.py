"""Streams split into many files, stopped and resumed, must end where batch jobs end."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewpulse.plans import loading
from reviewpulse.sources import tables
from reviewpulse.streaming import ingest, tallies
from reviewpulse.streaming.runner import read_table_stream, run_available
from tests.oracle import rows_of_spark
from tests.rows import review, reviews_df


def landing_folder(spark, source, parts=6):
    """Write the review table to a landing folder as several files in arrival order."""
    land = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(tables.table_path(source, "app_reviews"))
    table = table.sort_by([("loaded_at", "ascending")])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{land}/app_reviews_{i:03d}.parquet")
    return land


def test_ingest_resumes_without_loss_or_doubles(spark, odd):
    land = landing_folder(spark, odd)
    root = tempfile.mkdtemp(prefix="stream-")
    first = read_table_stream(spark, land, "app_reviews", max_files_per_trigger=1)
    q = ingest.start_review_ingest(first, f"{root}/log", f"{root}/_cp", available_now=True)
    run_available(q)
    # A second start with the same checkpoint finds nothing new.
    again = read_table_stream(spark, land, "app_reviews", max_files_per_trigger=2)
    run_available(ingest.start_review_ingest(again, f"{root}/log", f"{root}/_cp", available_now=True))
    got = rows_of_spark(ingest.current_reviews(spark, f"{root}/log"))
    want = rows_of_spark(loading.stored_reviews(tables.read_reviews(spark, odd)))
    assert got == want


def test_streams_read_tables_stored_as_folders(spark, odd):
    from reviewpulse import jobs
    land = tempfile.mkdtemp(prefix="folders-")
    for name in ("app_reviews", "review_import_rows"):
        spark.read.parquet(tables.table_path(odd, name)).repartition(3).write.parquet(f"{land}/{name}.parquet")
    for job in (jobs.review_stream_ingest, jobs.stream_import_staging, jobs.stream_app_tally,
                jobs.stream_monthly_nps):
        want = rows_of_spark(job(spark, odd))
        assert want and rows_of_spark(job(spark, land)) == want
        assert rows_of_spark(job(spark, land)) == want  # a restart finds nothing new


def test_running_tally_matches_batch(spark, odd):
    from reviewpulse import jobs
    land = landing_folder(spark, odd, parts=4)
    root = tempfile.mkdtemp(prefix="tally-")
    stream = read_table_stream(spark, land, "app_reviews", max_files_per_trigger=1)
    got = tallies.stream_app_tally(spark, stream, root)
    batch = jobs.app_nps_from_stars(spark, odd)
    want = {r.app_name: r.total_reviews for r in batch.collect()}
    have = {r.app_name: r.reviews for r in got.collect()}
    assert all(have[a] == n for a, n in want.items())
    assert sum(have.values()) == tables.read_reviews(spark, odd).select("review_id").distinct().count()
    assert got.where(F.col("reviews") <= 0).count() == 0


def test_alerts_and_closed_months_are_written_once(spark, odd):
    land = landing_folder(spark, odd, parts=3)
    root = tempfile.mkdtemp(prefix="alerts-")

    def run():
        stream = read_table_stream(spark, land, "app_reviews")
        alerts = tallies.stream_detractor_alerts(spark, stream, f"{root}/a", min_reviews=1)
        tallies.stream_monthly_nps(spark, stream, f"{root}/m")
        return rows_of_spark(alerts), rows_of_spark(spark.read.parquet(f"{root}/m/closed_months"))
    alerts, closed = run()
    assert alerts and len({r[:2] for r in alerts}) == len(alerts)
    assert closed and len({r[0] for r in closed}) == len(closed)
    assert run() == (alerts, closed)


def test_months_keep_the_score_they_closed_with(spark):
    def at(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)
    january = dt.date(2021, 1, 15)  # closes on 2 April 2021
    rows = [review(1, "a", 0.9, january, loaded=at(2021, 1, 16)),
            review(1, "a", -0.9, january, loaded=at(2021, 4, 2)),                # late: the score stays
            review(1, "a", -0.8, january, loaded=at(2021, 5, 2)),                # late again: still one review
            review(2, "a", 0.9, january, loaded=at(2021, 1, 16)),
            review(2, "a", 0.9, dt.date(2021, 2, 1), loaded=at(2021, 2, 2)),     # moved to February in time
            review(3, "a", -0.9, january, loaded=at(2021, 4, 1))]
    out = {r.month_start.isoformat()[:7]: r for r in
           tallies.month_scores(tallies.versions(reviews_df(spark, rows))).collect()}
    jan, feb = out["2021-01"], out["2021-02"]
    assert (jan.reviews, jan.promoters, jan.detractors, jan.late_dropped) == (2, 1, 1, 1)
    assert (feb.reviews, feb.promoters, feb.late_dropped) == (1, 1, 0)
