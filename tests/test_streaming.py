"""Tests that streaming jobs match their reference SQL regardless of batching, arrival order and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift import schemas
from starsift.sources.resources import load_analyser
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table
from starsift.streaming import monitors, reviews
from starsift.streaming.base import collect_day_ranges, overlaps_ranges
from tests.awkward import generate_edge_case_tables, write_rows
from tests.building import BASE_TIMESTAMP, fetch, make_df
from tests.comparing import assert_matches_sql, assert_rows_equal

JOBS = {
    "stream_dump_ingest": (reviews.DumpIngest, "dump_lines"),
    "stream_clean_reviews": (reviews.CleanReviews, "landed_reviews"),
    "stream_score_reviews": (reviews.ScoreReviews, "landed_reviews"),
    "stream_current_ratings": (monitors.CurrentRatings, "landed_reviews"),
    "stream_daily_ratings": (monitors.DailyRatings, "landed_reviews"),
    "stream_monthly_sentiment": (monitors.MonthlySentiment, "labelled_reviews"),
    "stream_complaint_bursts": (monitors.ComplaintBursts, "landed_reviews"),
}


def run_with_simulated_crash(make_job, table: str, input_dir: Path):
    """Stream a table as three files, with a crash and restart between the second's store commit and Spark's commit."""
    rows = generate_edge_case_tables()[table]
    for part in range(2):
        write_rows(input_dir / f"{part}.parquet", table, rows[part::3])
    failing_job = make_job()
    original_apply_once = failing_job.apply_once

    def apply_then_crash(batch_df, batch_id):
        original_apply_once(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    failing_job.apply_once = apply_then_crash
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.catch_up(str(input_dir), files_per_batch=1)

    write_rows(input_dir / "2.parquet", table, rows[2::3])
    restarted_job = make_job()
    restarted_job.catch_up(str(input_dir), files_per_batch=1)
    return restarted_job


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, name, awkward_dir, tmp_path):
    job_class, table = JOBS[name]
    job_args = (
        [read_table(spark, awkward_dir, "apps")]
        if job_class.__module__ == reviews.__name__
        else []
    )
    if job_class is reviews.ScoreReviews:
        job_args.append(load_analyser(spark, awkward_dir))
    job = run_with_simulated_crash(
        lambda: job_class(TableStore(spark, str(tmp_path / "out")), *job_args),
        table,
        tmp_path / "in",
    )
    result_df = (
        job.result().drop("review", "source")
        if job_class is reviews.ScoreReviews
        else job.result()
    )
    assert_matches_sql(result_df, name, awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes fetches to a new input file, runs a job until caught up and returns the job."""

    def write_and_process(job_class, *fetches):
        write_rows(
            tmp_path / "in" / f"{fetches[0][0]}.parquet",
            "landed_reviews",
            list(fetches),
        )
        job = job_class(TableStore(spark, str(tmp_path / "out")))
        job.catch_up(str(tmp_path / "in"))
        return job

    return write_and_process


def test_late_complaint_merges_two_isolated_complaints_into_burst(deliver):
    def make_complaint(hours: int) -> tuple:
        return fetch(hours, score=1, posted_at=BASE_TIMESTAMP + timedelta(hours=hours))

    assert (
        deliver(
            monitors.ComplaintBursts,
            make_complaint(0),
            make_complaint(2),
            make_complaint(4),
        )
        .result()
        .isEmpty()
    )
    bursts_df = deliver(
        monitors.ComplaintBursts, make_complaint(1), make_complaint(2)
    ).result()
    assert_rows_equal(
        bursts_df, [("app", BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(hours=2), 3)]
    )


def test_edit_retracts_previous_rating_and_stale_fetch_is_ignored(deliver):
    def make_version(day: int, score: int | None) -> tuple:
        return fetch(
            day,
            record_id="r",
            score=score,
            fetched_at=BASE_TIMESTAMP + timedelta(days=day),
        )

    deliver(monitors.CurrentRatings, make_version(2, 5))
    assert_rows_equal(
        deliver(monitors.CurrentRatings, make_version(1, 1)).result(),
        [("app", 1, 0, 0, 0, 0, 1, 5.0)],
    )
    assert deliver(monitors.CurrentRatings, make_version(3, None)).result().isEmpty()


def test_row_is_late_only_when_delay_exceeds_one_week(deliver):
    cutoff = BASE_TIMESTAMP + timedelta(hours=168)
    past_cutoff = cutoff + timedelta(microseconds=1)
    job = deliver(
        monitors.DailyRatings,
        fetch(1, fetched_at=cutoff),
        fetch(2, fetched_at=past_cutoff),
    )
    assert_rows_equal(job.result(), [("app", BASE_TIMESTAMP.date(), 1, 0, 5.0)])
    assert_rows_equal(job.late_rows().select("ingest_seq"), [(2,)])


def test_batch_with_very_old_row_touches_only_affected_days(spark, deliver):
    def make_complaint(ingest_seq: int, posted_at: datetime) -> tuple:
        return fetch(ingest_seq, score=1, posted_at=posted_at)

    history = [
        make_complaint(n, BASE_TIMESTAMP - timedelta(days=n // 2, minutes=n % 2 + 1))
        for n in range(200)
    ]
    deliver(monitors.ComplaintBursts, *history)
    batch = [
        make_complaint(500, datetime(1970, 1, 1)),
        make_complaint(501, BASE_TIMESTAMP),
    ]

    job = deliver(monitors.ComplaintBursts, *batch)

    day_ranges = collect_day_ranges(
        make_df(spark, batch, schemas.LANDED_REVIEWS), "posted_at"
    )
    assert day_ranges == [(date(1970, 1, 1),) * 2, (BASE_TIMESTAMP.date(),) * 2]
    assert (
        make_df(spark, history, schemas.LANDED_REVIEWS)
        .filter(overlaps_ranges(day_ranges, "posted_at", "posted_at"))
        .isEmpty()
    )
    rewritten_dfs = (
        spark.read.parquet(job.store.paths(table)[-1])
        for table in ("complaint_runs", "complaint_bursts")
    )
    assert [sorted(row.complaints for row in df.collect()) for df in rewritten_dfs] == [
        [1, 3],
        [3],
    ]
    assert_rows_equal(job.result().groupBy("complaints").count(), [(2, 99), (3, 1)])
