"""Tests for the outputs and resume behaviour of the analysis, insights and end-to-end jobs."""

import codecs

import pytest

from starsift.jobs import analyse, insights
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.operators.collection import CollectionPolicy
from starsift.sources.csv_files import read_analysed
from starsift.sources.tables import table_path
from tests.awkward import generate_edge_case_tables, write_data_folder, write_rows
from tests.building import fetch
from tests.comparing import assert_matches_sql, assert_rows_equal

CLEAN_CSV = """review,rating,date,bank,source
good app,5,2025-01-01,A,S
N/A,3,2025-01-02,A,S
bad transfer,1,,A,S
too,few
fees,,2025-01-03,B,S
"""


@pytest.fixture
def clean_path(tmp_path) -> str:
    (tmp_path / "clean.csv").write_text(CLEAN_CSV)
    return str(tmp_path / "clean.csv")


def test_analysis_writes_dataset_and_reports(spark, clean_path, awkward_dir, tmp_path):
    result = analyse.analyse_reviews(
        spark, clean_path, awkward_dir, str(tmp_path / "out")
    )

    (output_file,) = (tmp_path / "out" / "reviews").glob("*.csv")
    assert output_file.read_bytes().startswith(
        codecs.BOM_UTF8 + b"review_id,review,rating,date,bank,source,"
    )
    assert_rows_equal(
        read_analysed(spark, str(output_file)),
        [
            (
                1,
                "good app",
                5,
                "2025-01-01",
                "A",
                "S",
                "positive",
                0.4404,
                "UI and Design",
            ),
            (
                2,
                "bad transfer",
                1,
                None,
                "A",
                "S",
                "negative",
                -0.5423,
                "Transaction Performance",
            ),
        ],
    )
    assert_rows_equal(
        result.reports["sentiment_by_rating"], [(5, 1, 1, 0.4404), (1, 1, 1, -0.5423)]
    )
    assert_rows_equal(result.reports["theme_crosstab"], [("A", 0, 1, 1, 0, 0, 0, 0)])
    assert_rows_equal(result.reports["sentiment_coverage"], [(2, 100.0)])
    assert_rows_equal(
        result.reports["rejected_records"].select("record_text"), [("too,few",)]
    )
    assert result.reports["keywords"].isEmpty()
    assert {
        report_dir.name for report_dir in (tmp_path / "out" / "reports").iterdir()
    } == set(result.reports)


def test_analysis_accepts_custom_themes_and_insights_filter_by_bank(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "themes.csv").write_text("priority,theme,keyword\n1,Prices,fee\n")
    (tmp_path / "clean.csv").write_text(
        "review,rating,date,bank,source\nlogin,5,,A,S\nfees,1,,B,S\n"
    )
    input_path, themes_path, output_dir = (
        str(tmp_path / name) for name in ("clean.csv", "themes.csv", "out")
    )

    crosstab_df = analyse.analyse_reviews(
        spark, input_path, awkward_dir, output_dir, themes_path
    ).reports["theme_crosstab"]
    summary_df = insights.build_insights(
        spark, f"{output_dir}/reviews", awkward_dir, output_dir, bank="B"
    ).rows

    assert_rows_equal(summary_df, [("B", 1, 1.0, 0.0, 0.0, 0.0, "Prices")])
    assert crosstab_df.columns == ["bank", "prices", "general", "other"]
    assert_rows_equal(crosstab_df, [("A", 0, 1, 0), ("B", 1, 0, 0)])


def test_exploration_keeps_incomplete_reviews_and_low_volume_banks(
    spark, clean_path, awkward_dir, tmp_path
):
    result = analyse.explore_reviews(
        spark,
        [str(tmp_path / "absent"), clean_path],
        awkward_dir,
        str(tmp_path / "out"),
    )

    rows = result.rows.orderBy("review_id").collect()
    assert [row["cleaned_review"] for row in rows] == [
        "good app",
        "",
        "bad transfer",
        "fee",
    ]
    assert [row["identified_theme"] for row in rows] == [
        "General",
        "General",
        "Transaction Performance",
        "General",
    ]
    assert_rows_equal(result.reports["shape"], [(4, 9)])
    assert_rows_equal(
        result.reports["keywords"].filter("bank = 'B'"), [("B", 1, "fee", 1.0)]
    )


def test_single_pass_insights_match_reference_sql(spark, awkward_dir, tmp_path):
    candidate_paths = [
        str(tmp_path / "absent"),
        table_path(awkward_dir, "labelled_reviews"),
    ]
    reports = insights.build_insights(
        spark, candidate_paths, awkward_dir, str(tmp_path)
    ).reports
    for name in (
        "monthly_sentiment",
        "sentiment_share",
        "rating_box_stats",
        "theme_frequency",
        "bank_insights",
    ):
        assert_matches_sql(reports[name], name, awkward_dir)
    assert_matches_sql(reports["keywords"], "tfidf_keywords_raw", awkward_dir)


def test_end_to_end_resumes_from_failed_stage(spark, awkward_dir, tmp_path):
    def make_pipeline(**options) -> EndToEndPipeline:
        input_paths = table_path(awkward_dir, "landed_reviews"), table_path(
            awkward_dir, "apps"
        )
        return EndToEndPipeline(
            spark,
            *input_paths,
            str(tmp_path / "resources"),
            str(tmp_path / "out"),
            **options,
        )

    with pytest.raises(ValueError, match="collect"):
        make_pipeline().run("analyse")
    with pytest.raises(FileNotFoundError):
        make_pipeline().run()
    assert make_pipeline().finished == ["collect"]
    clean_table_paths = make_pipeline().warehouse.paths("clean")

    write_data_folder(tmp_path / "resources", generate_edge_case_tables())
    result = make_pipeline().run()

    assert_matches_sql(result.rows, "end_to_end_job", awkward_dir)
    assert make_pipeline().warehouse.paths("clean") == clean_table_paths
    assert make_pipeline().warehouse.reviews.count() == sum(
        row["total_reviews"] for row in result.rows.collect()
    )
    assert make_pipeline(policy=CollectionPolicy(per_storefront=5)).finished == []

    make_pipeline().run("collect")
    assert make_pipeline().finished == ["collect"]


def test_end_to_end_restarts_when_new_reviews_land(spark, awkward_dir, tmp_path):
    write_rows(tmp_path / "apps.parquet", "apps", [("app", "A", 1)])
    pipeline = EndToEndPipeline(
        spark,
        str(tmp_path / "landed"),
        str(tmp_path / "apps.parquet"),
        awkward_dir,
        str(tmp_path / "out"),
    )
    for review_count in (1, 2):
        write_rows(
            tmp_path / "landed" / f"{review_count}.parquet",
            "landed_reviews",
            [fetch(review_count)],
        )
        assert_rows_equal(
            pipeline.run().rows.select("bank", "total_reviews"), [("A", review_count)]
        )
