"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrame

from starsift.jobs.analyse import build_analysed_records
from starsift.operators import bias, cleaning, collection, keywords, reports
from starsift.operators.ordering import KeyRanges
from starsift.operators.themes import built_in_themes
from starsift.sources.csv_files import analysed_reviews, read_analysed_records
from starsift.sources.csv_syntax import read_records
from starsift.sources.resources import load_analyser, load_cleaner
from starsift.sources.tables import read_table, ensure_parallelism, table_path
from starsift.streaming.base import filter_by_batch_keys
from tests.building import make_df, labelled
from tests.comparing import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's formatted physical plan."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_analysis_has_no_shuffles_or_python_udfs(spark, awkward_dir, plan_of):
    reviews_df = read_table(spark, awkward_dir, "labelled_reviews")
    plan = plan_of(
        load_cleaner(spark, awkward_dir).clean(
            load_analyser(spark, awkward_dir).analyse(reviews_df)
        )
    )
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_label_filter_does_not_recompute_scores(spark, awkward_dir, plan_of):
    scored_df = load_analyser(spark, awkward_dir).analyse(
        read_table(spark, awkward_dir, "labelled_reviews")
    )
    plan = plan_of(scored_df.filter("sentiment_label = 'negative' AND rating = 1"))
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(rating,1)" in plan


def test_term_weighting_does_not_shuffle_documents(spark, awkward_dir, plan_of):
    reviews_df, stopwords_df = (
        read_table(spark, awkward_dir, name)
        for name in ("labelled_reviews", "stopwords")
    )
    documents_df = keywords.tokenize_documents(reviews_df, stopwords_df)
    assert count_shuffles(plan_of(keywords.count_ngrams(documents_df))) == 0
    assert (
        count_shuffles(
            plan_of(
                keywords.build_tfidf_matrix(
                    documents_df, keywords.build_bank_vocabulary(documents_df)
                )
            )
        )
        == 0
    )


def test_cleaning_pushes_down_filter_and_partially_deduplicates_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    landed_df, apps_df = (
        read_table(spark, awkward_dir, name) for name in ("landed_reviews", "apps")
    )
    plan = plan_of(
        cleaning.clean_reviews(collection.tag_provenance(landed_df, apps_df))
    )
    assert "EqualTo(lang,en)" in plan
    assert "partial_min_by" in plan
    assert count_shuffles(plan) == 1


def test_per_app_review_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        collection.newest_fetches(read_table(spark, awkward_dir, "landed_reviews"))
    )
    assert "row_number(), 500, Partial" in plan
    assert "content" not in plan


def test_fetches_are_deduplicated_map_side_and_shuffled_as_flat_columns(
    spark, awkward_dir, plan_of
):
    landed_df, apps_df = (
        read_table(spark, awkward_dir, name) for name in ("landed_reviews", "apps")
    )
    plan = plan_of(bias.dedup_rating_bias(landed_df, apps_df))
    (shuffle_input,) = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(record_id", plan
    )
    expected_columns = {
        "record_id",
        "fetched_at",
        "ingest_seq",
        "app_id",
        "score",
        "content",
    }
    assert set(re.findall(r"(\w+)#", shuffle_input)) == expected_columns
    assert "row_number(), 1, Partial" in plan


def test_report_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(
        reports.theme_crosstab(read_table(spark, awkward_dir, "labelled_reviews"))
    )
    assert "ReadSchema: struct<bank:string,identified_theme:string>" in plan


def test_ensure_parallelism_skips_shuffle_when_input_has_enough_partitions(
    spark, plan_of
):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        count_shuffles(
            plan_of(ensure_parallelism(spark.range(1_000, numPartitions=parallelism)))
        )
        == 0
    )


def count_parquet_scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def test_analysis_job_scans_and_shuffles_texts_once(spark, awkward_dir, plan_of):
    records_path = table_path(awkward_dir, "csv_records")
    plan = plan_of(
        build_analysed_records(
            spark, records_path, awkward_dir, built_in_themes(), cleaning.is_complete()
        )
    )
    assert (count_parquet_scans(plan), count_shuffles(plan)) == (1, 1)
    assert "rangepartitioning" not in plan


def test_fact_row_numbering_scans_source_directly_with_one_shuffle(
    spark, awkward_dir, plan_of
):
    reviews_df = read_table(spark, awkward_dir, "labelled_reviews")
    plan = plan_of(
        KeyRanges(reviews_df, "review_id").number(reviews_df, into="review_id")
    )
    assert (count_parquet_scans(plan), count_shuffles(plan)) == (1, 1)
    assert "labelled_reviews.parquet" in plan


def test_small_batch_keys_are_pushed_down_to_history_scan(spark, awkward_dir, plan_of):
    batch_df = make_df(spark, [("r1",), ("r2",)], "record_id STRING")
    plan = plan_of(
        filter_by_batch_keys(
            read_table(spark, awkward_dir, "landed_reviews"), batch_df, "record_id"
        )
    )
    assert "Or(EqualTo(record_id,r1),EqualTo(record_id,r2))" in plan


def test_csv_header_lookup_does_not_rescan_other_records(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text('review,rating\n"two\nlines",5\none line,4\n')
    plan = plan_of(read_records(spark, str(tmp_path)).filter("opens_file"))
    assert (count_parquet_scans(plan), count_shuffles(plan)) == (1, 0)


def test_short_and_long_csv_records_reuse_one_scan_and_shuffle(
    spark, tmp_path, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic file with blank lines within and between records, a duplicate record and an empty record.
    (tmp_path / "a.csv").write_text(
        'review,rating,date,bank,source\n"a\n\nb",5,,A,\n\nc,5,,A,\nc,5,,A,\n,,,,\n'
    )
    reviews_df = analysed_reviews(
        read_analysed_records(spark, str(tmp_path), need_header=True)
    )

    non_empty_rows = [
        labelled(2, review="a\n\nb"),
        labelled(6, review="c"),
        labelled(7, review="c"),
    ]
    assert_rows_equal(
        reviews_df, [*non_empty_rows, labelled(8, review=None, rating=None, bank=None)]
    )
    assert re.search(
        r"ReusedExchange .*\nOutput .* value#.* line#", plan_of(reviews_df)
    )
