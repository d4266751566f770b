"""Tests for the latest state and edit history of repeatedly fetched reviews."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from starsift import schemas
from starsift.jobs.history import (
    split_into_batches,
    merge_batches,
    upsert_latest_reviews,
)
from starsift.operators.history import edit_history
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table
from tests.awkward import write_rows
from tests.building import BASE_TIMESTAMP, fetch, make_df
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_splitting_skewed_reviews_preserves_edit_history(
    spark, awkward_dir, many_slices
):
    history_df = edit_history(
        read_table(spark, awkward_dir, "landed_reviews"), max_fetches_per_task=4
    )
    assert_matches_sql(history_df, "review_edit_history", awkward_dir)


def test_version_can_span_multiple_partitions(spark, many_slices):
    runs = [(1, 3), (2, 1), (1, 150), (None, 1), (3, 1), (None, 2), (4, 60), (5, 1)]
    scores = [score for score, length in runs for _ in range(length)]
    timestamps = [BASE_TIMESTAMP + timedelta(hours=n // 4) for n in range(len(scores))]
    fetches = [
        fetch(n, record_id="r", content=None, score=scores[n], fetched_at=timestamps[n])
        for n in range(len(scores))
    ]
    random.Random(0).shuffle(fetches)

    history_df = edit_history(
        make_df(spark, fetches, schemas.LANDED_REVIEWS), max_fetches_per_task=10
    )

    start_times = [
        timestamps[n]
        for n in itertools.accumulate([0, *(length for _, length in runs[:-1])])
    ] + [None]
    expected = [
        ("r", n + 1, None, score, start_times[n], start_times[n + 1], length)
        for n, (score, length) in enumerate(runs)
    ]
    assert_rows_equal(history_df, expected)


def test_merge_resumes_after_failure_and_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    landed_df = read_table(spark, awkward_dir, "landed_reviews")
    early_df = landed_df.filter("fetched_at < '2025-07-01'")
    late_df = landed_df.filter("fetched_at >= '2025-07-01'")
    failing_df = early_df.withColumn("score", raise_error(lit("stopped")).cast("int"))
    with pytest.raises(PySparkException):
        merge_batches(
            TableStore(spark, str(tmp_path)), {"late": late_df, "early": failing_df}
        )

    store = TableStore(spark, str(tmp_path))
    assert store.notes["merged_batches"] == ["late"]
    merged_df = merge_batches(
        store, {"late": failing_df, "early": early_df, "late again": late_df}
    )
    assert_matches_sql(merged_df, "upsert_latest_reviews", awkward_dir)


def test_batches_cover_every_fetch_exactly_once(spark):
    landed_df = make_df(
        spark, [fetch(n) for n in (-3, 0, 1, 7)], schemas.LANDED_REVIEWS
    )
    batch_sizes = {
        name: batch_df.count()
        for name, batch_df in split_into_batches(landed_df, 3).items()
    }
    assert batch_sizes == {"-3..0": 2, "1..4": 1, "5..7": 1}


def test_incremental_upsert_merges_only_new_files_regardless_of_ingest_seq(
    spark, tmp_path
):
    landed_dir = tmp_path / "landed"
    output_dir = str(tmp_path / "out")
    write_rows(
        landed_dir / "1.parquet",
        "landed_reviews",
        [fetch(10, record_id="r", score=1), fetch(20)],
    )
    upsert_latest_reviews(spark, str(landed_dir), output_dir)
    write_rows(
        landed_dir / "2.parquet",
        "landed_reviews",
        [fetch(15), fetch(16, record_id="r", score=None)],
    )

    for _ in range(2):
        latest_df = upsert_latest_reviews(spark, str(landed_dir), output_dir).rows

    assert_rows_equal(
        latest_df.select("record_id", "score"), [("r", None), ("r15", 5), ("r20", 5)]
    )
    merged_ranges = [
        name.split()[0]
        for name in TableStore(spark, output_dir).notes["merged_batches"]
    ]
    assert merged_ranges == ["10..13", "14..17", "18..20", "15..15", "16..16"]
