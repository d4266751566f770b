"""Jobs that enrich clean reviews with an id, a sentiment and a theme."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift import schemas
from starsift.concurrency import run_concurrently
from starsift.jobs.results import JobResult, frees_scratch, Report, publish_reports
from starsift.operators import keywords, quality, reports
from starsift.operators.analysis import Analyser
from starsift.operators.cleaning import is_complete
from starsift.operators.ordering import KeyRanges, number_sliced_rows
from starsift.operators.themes import ThemeDictionary, built_in_themes
from starsift.operators.totals import totals
from starsift.sources import csv_files, scratch
from starsift.sources.files import find_first_existing
from starsift.sources.resources import load_cleaner, load_scorer, load_themes
from starsift.sources.tables import read_table, write_table


def scan_clean_reviews(spark: SparkSession, clean_path: str, output: str) -> JobResult:
    """Parse the clean dataset into typed reviews and write the rejected records to a report."""
    records_df = scratch.stage(
        csv_files.read_clean_records(spark, clean_path).transform(
            csv_files.shed_raw_text
        )
    )
    published_reports = publish_reports(
        spark, output, rejected_records=csv_files.rejected_records(records_df)
    )
    return JobResult(csv_files.select_parsed_reviews(records_df), published_reports)


def export_analysed(analysed_df: DataFrame, path: str) -> DataFrame:
    """Write the nine-column analysed reviews in id order as CSV with a BOM for spreadsheets, and read them back."""
    csv_files.write_csv(analysed_df.orderBy("review_id"), path, bom=True)
    return csv_files.read_analysed(analysed_df.sparkSession, path)


@frees_scratch
def import_csv_files(spark: SparkSession, csv_path: str, output: str) -> JobResult:
    """Merge CSV files with different column orders and counts into one analysed dataset at ``output/reviews``.

    Nothing is written if a file's header is missing review, rating, date, bank or source. Records whose field
    count does not match their header are written to the rejected records report.
    """
    raw_df = csv_files.read_analysed_records(
        spark, find_first_existing(spark, csv_path), need_header=True
    )
    records_df = scratch.stage(csv_files.shed_raw_text(raw_df))
    reviews_df = write_table(
        csv_files.analysed_reviews(records_df), f"{output}/reviews"
    )
    return JobResult(
        reviews_df,
        publish_reports(
            spark, output, rejected_records=csv_files.rejected_records(records_df)
        ),
    )


def analyse_reviews(
    spark: SparkSession,
    clean_path: str,
    resources_dir: str,
    output: str,
    themes_path: str | None = None,
) -> JobResult:
    """Assign ids to complete reviews, analyse them, write them as CSV to ``output/reviews`` and publish reports.

    Uses the built-in theme dictionary unless a custom one with priority, theme and keyword columns is given.
    """
    themes = load_themes(spark, themes_path)
    analysed_df, rejected_df = _analyse_and_split(
        spark, clean_path, resources_dir, themes, wanted=is_complete()
    )
    published_reports = _publish_outputs(
        analysed_df,
        output,
        themes,
        digits=4,
        rejected_records=rejected_df,
        keywords=lambda: _extract_keywords(
            analysed_df, resources_dir, keywords.MIN_DOCUMENTS
        ),
    )
    return JobResult(analysed_df.drop("cleaned_review"), published_reports)


def explore_reviews(
    spark: SparkSession,
    clean_paths: str | Sequence[str],
    resources_dir: str,
    output: str,
) -> JobResult:
    """Run an exploratory variant of ``analyse_reviews`` on the first existing path in ``clean_paths``.

    This variant keeps incomplete reviews, includes the cleaned text, uses only the core theme keywords, leaves
    means unrounded and extracts keywords even for banks with very few reviews.
    """
    themes = built_in_themes(core_only=True)
    analysed_df, rejected_df = _analyse_and_split(
        spark,
        find_first_existing(spark, clean_paths),
        resources_dir,
        themes,
        wanted=lit(True),
    )
    published_reports = _publish_outputs(
        analysed_df,
        output,
        themes,
        digits=None,
        rejected_records=rejected_df,
        keywords=lambda: _extract_keywords(analysed_df, resources_dir, min_documents=1),
        first_rows=quality.preview(analysed_df, "review_id"),
        shape=quality.get_table_shape(analysed_df.select(*schemas.ANALYSED_COLUMNS)),
    )
    return JobResult(analysed_df, published_reports)


def build_analysed_records(
    spark: SparkSession,
    clean_path: str,
    resources_dir: str,
    themes: ThemeDictionary,
    wanted: Column,
) -> DataFrame:
    """Analyse the reviews matching ``wanted`` in sorted range partitions, with rejected records last in each.

    This plan is the only place where the jobs parse or shuffle the review text.
    """
    records_df, order = csv_files.read_clean_with_order(spark, clean_path)
    key_ranges, scorer, cleaner = run_concurrently(
        spark,
        [
            lambda: KeyRanges(order, "record_seq"),
            lambda: load_scorer(spark, resources_dir),
            lambda: load_cleaner(spark, resources_dir),
        ],
    )
    is_rejected = col("kind") == csv_files.REJECTED
    filtered_df = csv_files.shed_raw_text(
        records_df.filter(is_rejected | ((col("kind") == csv_files.PARSED) & wanted))
    )
    return cleaner.clean(
        Analyser(scorer, themes).analyse(key_ranges.place(filtered_df, is_rejected))
    )


def _analyse_and_split(
    spark: SparkSession,
    clean_path: str,
    resources_dir: str,
    themes: ThemeDictionary,
    wanted: Column,
) -> tuple[DataFrame, DataFrame]:
    """Stage the records once, then split into analysed reviews (nine columns plus cleaned text) and rejects."""
    staged_df = scratch.stage(
        build_analysed_records(spark, clean_path, resources_dir, themes, wanted)
    )
    numbered_df = number_sliced_rows(staged_df.filter(col("kind") == csv_files.PARSED))
    provenance_columns = ("record_seq", "file_name", "record_text")
    rejected_df = csv_files.rejected_records(staged_df).select(
        *provenance_columns, *schemas.CLEAN_COLUMNS
    )
    return numbered_df.select(*schemas.ANALYSED_COLUMNS, "cleaned_review"), rejected_df


def _extract_keywords(
    analysed_df: DataFrame, resources_dir: str, min_documents: int
) -> DataFrame:
    stopwords_df = read_table(analysed_df.sparkSession, resources_dir, "stopwords")
    return keywords.extract_tfidf_keywords(
        keywords.build_cleaned_documents(analysed_df, stopwords_df),
        min_documents=min_documents,
    )


def _publish_outputs(
    analysed_df: DataFrame,
    output: str,
    themes: ThemeDictionary,
    digits: int | None,
    **extra_reports: Report,
) -> dict[str, DataFrame]:
    """Write the CSV dataset along with the common and job-specific reports, and return the reports."""
    spark = analysed_df.sparkSession

    def publish_common_reports() -> dict[str, DataFrame]:
        totals_df = scratch.checkpoint(
            totals(analysed_df, "bank", "rating", "sentiment_label", "identified_theme")
        )
        return publish_reports(
            spark,
            output,
            reviews_per_bank=reports.count_reviews_by(totals_df, "bank"),
            label_distributions=reports.compute_label_distributions(totals_df),
            theme_crosstab=reports.theme_crosstab(totals_df, themes.names()),
            theme_frequency=reports.theme_frequency(totals_df),
            sentiment_by_bank=reports.mean_sentiment(totals_df, "bank", digits),
            sentiment_by_rating=reports.mean_sentiment(totals_df, "rating", digits),
            sentiment_coverage=quality.sentiment_coverage(analysed_df),
        )

    job_reports, common_reports, _ = run_concurrently(
        spark,
        [
            lambda: publish_reports(spark, output, **extra_reports),
            publish_common_reports,
            lambda: csv_files.write_csv(
                analysed_df.select(*schemas.ANALYSED_COLUMNS),
                f"{output}/reviews",
                bom=True,
            ),
        ],
    )
    return common_reports | job_reports
