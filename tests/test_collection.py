"""Tests for review collection, cleaning and the ingestion jobs."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from starsift import schemas
from starsift.jobs import ingest
from starsift.operators import cleaning, collection
from starsift.operators.collection import CollectionPolicy
from tests.awkward import write_rows
from tests.building import fetch, make_df
from tests.comparing import assert_rows_equal

SAMPLE_FETCHES = [
    fetch(
        1,
        app_id="a",
        content="good",
        score=5,
        posted_at=datetime(2024, 3, 2, 23, 59, 59),
    ),
    fetch(2, app_id="a", content="good", score=1, posted_at=datetime(2024, 3, 1)),
    fetch(3, app_id="a", content="Good", score=4, posted_at=datetime(2024, 2, 29)),
    fetch(4, app_id="b", content="good", score=3, posted_at=None),
    fetch(5, app_id="b", content="slow", score=None, posted_at=datetime(2024, 2, 2)),
    fetch(6, app_id="b", content="slow", score=2, posted_at=datetime(2024, 2, 1)),
    fetch(7, app_id="b", content=None, score=3, posted_at=datetime(2024, 1, 1)),
]


@pytest.fixture
def apps_path(tmp_path) -> str:
    (tmp_path / "apps.csv").write_text(
        "app_id,bank,app_order\na,A,1\nb,B,2\nidle,C,3\n"
    )
    return str(tmp_path / "apps.csv")


@pytest.fixture
def landed_path(tmp_path) -> str:
    write_rows(tmp_path / "landed.parquet", "landed_reviews", SAMPLE_FETCHES)
    return str(tmp_path / "landed.parquet")


def test_uses_fallback_storefront_below_400_reviews_without_capping_total(spark):
    storefront_sizes = [
        (f"app{n}", country, size)
        for n in (0, 399, 400, 600)
        for country, size in (("et", n), ("us", 600))
    ]
    requests = [
        (app, country) for app, country, size in storefront_sizes for _ in range(size)
    ]
    fetches = [
        fetch(n, app_id=app, country=country)
        for n, (app, country) in enumerate(requests)
    ]
    landed_df = make_df(spark, fetches, schemas.LANDED_REVIEWS)
    apps_df = make_df(
        spark, [(f"app{n}", f"bank{n}", n) for n in (0, 399, 400, 600)], schemas.APPS
    )
    expected = [("bank0", 500), ("bank399", 899), ("bank400", 400), ("bank600", 500)]
    assert_rows_equal(
        collection.collect_reviews(landed_df, apps_df).groupBy("bank").count(), expected
    )
    assert_rows_equal(
        collection.storefront_yield(landed_df, apps_df).select("bank", "collected"),
        expected,
    )


def test_ingest_writes_ordered_clean_csv_and_reports_dropped_rows(
    spark, landed_path, apps_path, tmp_path
):
    result = ingest.ingest_reviews(spark, landed_path, apps_path, str(tmp_path / "out"))

    (output_file,) = (tmp_path / "out" / "reviews").glob("*.csv")
    assert list(csv.reader(output_file.read_text(encoding="utf-8").splitlines())) == [
        ["review", "rating", "date", "bank", "source"],
        ["good", "5", "2024-03-02", "A", "Google Play"],
        ["Good", "4", "2024-02-29", "A", "Google Play"],
        ["good", "3", "", "B", "Google Play"],
    ]
    assert_rows_equal(result.reports["cleaning"], [(7, 2, 1, 1, 3)])
    assert_rows_equal(result.reports["missing_cells"], [(3, 1, 6.67)])
    assert_rows_equal(result.reports["reviews_per_bank"], [("A", 2), ("B", 1)])
    assert result.reports["first_rows"].first()["date"] == date(2024, 3, 2)


def test_ingest_applies_collection_policy_limits(
    spark, landed_path, apps_path, tmp_path
):
    policy = CollectionPolicy(
        primary="us", fallback="et", per_storefront=1, source="Other Store"
    )
    result = ingest.ingest_reviews(
        spark, landed_path, apps_path, str(tmp_path / "out"), policy
    )
    assert_rows_equal(result.rows, [("good", 5, date(2024, 3, 2), "A", "Other Store")])


def test_backfill_accounts_for_every_row_and_overwrites_output_on_rerun(
    spark, landed_path, apps_path, tmp_path
):
    def list_month_partitions() -> list[str]:
        return sorted(
            partition_dir.name
            for partition_dir in (tmp_path / "out" / "reviews").glob("month=*")
        )

    result = ingest.backfill_reviews(
        spark, landed_path, apps_path, str(tmp_path / "out")
    )
    assert list_month_partitions() == [
        "month=2024-02",
        "month=2024-03",
        "month=undated",
    ]
    drop_reasons = [
        (2, "duplicate"),
        (5, "missing_rating"),
        (6, "duplicate"),
        (7, "missing_review"),
    ]
    assert_rows_equal(
        result.reports["dropped"].select("ingest_seq", "reason"), drop_reasons
    )

    write_rows(Path(landed_path), "landed_reviews", SAMPLE_FETCHES[:2])
    rerun = ingest.backfill_reviews(
        spark, landed_path, apps_path, str(tmp_path / "out")
    )
    assert_rows_equal(rerun.rows.select("ingest_seq"), [(1,)])
    assert list_month_partitions() == ["month=2024-03"]


def test_ingest_dumps_reads_files_and_isolates_failed_requests(
    spark, apps_path, tmp_path
):
    # Synthetic dumps, with one deliberately truncated line.
    dumps = {
        "app_id=a/lang=en/country=et/1.jsonl": '{"record_id": "x", "content": " caf\\u00e9 ", "score": 4}\n{"rec\n',
        "app_id=a/lang=am/country=et/2.jsonl": '{"record_id": "y"}\n',
        "app_id=b/lang=en/country=us/3.jsonl": '{"record_id": "z"}\n{"error": "timeout"}\n',
    }
    for name, lines in dumps.items():
        (tmp_path / "dumps" / name).parent.mkdir(parents=True)
        (tmp_path / "dumps" / name).write_text(lines)

    result = ingest.ingest_dumps(
        spark, str(tmp_path / "dumps"), apps_path, str(tmp_path / "out")
    )

    assert_rows_equal(
        result.rows.drop("line_id"),
        [("x", "a", "et", " café ", 4, None, "A", "Google Play")],
    )
    assert_rows_equal(
        result.reports["quarantine"].select("payload"),
        [('{"rec',), ('{"error": "timeout"}',)],
    )
    (failed_dump,) = result.reports["failed_dumps"].collect()
    assert failed_dump["dump_name"].endswith("3.jsonl")


def test_union_batches_matches_columns_by_name(spark):
    union_df = cleaning.union_batches(
        make_df(spark, [(1, "x")], "a INT, b STRING"),
        make_df(spark, [("y",)], "b STRING"),
    )
    assert_rows_equal(union_df, [(1, "x"), (None, "y")])
