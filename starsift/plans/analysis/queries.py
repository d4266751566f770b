"""Queries on the CSV input and the results of the analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import analyse
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.sources.csv_files import audit_files, parse_records
from starsift.sources.scratch import new_temp_folder
from starsift.sources.tables import read_table, table_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the clean CSV records into typed reviews, handling quotes, BOMs and missing-value markers."""
    return analyse.scan_clean_reviews(
        spark, table_path(data_dir, "csv_records"), new_temp_folder(spark, "scan")
    ).rows


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's headers, rejected records and the reviews that analysis would drop."""
    return audit_files(parse_records(read_table(spark, data_dir, "csv_records")))


def analysis_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysed reviews as spreadsheet-ready CSV and read them back."""
    return analyse.export_analysed(
        read_table(spark, data_dir, "labelled_reviews"),
        new_temp_folder(spark, "export"),
    )


def analyse_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ID, sentiment and theme to each complete CSV review."""
    csv_path = table_path(data_dir, "csv_records")
    return analyse.analyse_reviews(
        spark, csv_path, data_dir, new_temp_folder(spark, "analyse")
    ).rows


def explore_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV review with an ID, cleaned text, sentiment and core-dictionary theme."""
    csv_path = table_path(data_dir, "csv_records")
    reviews = analyse.explore_reviews(
        spark, [csv_path], data_dir, new_temp_folder(spark, "explore")
    ).rows
    return reviews.select(
        "review_id",
        "rating",
        "bank",
        "cleaned_review",
        "sentiment_score",
        "sentiment_label",
        "identified_theme",
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection, analysis and the warehouse load on the landed reviews and return the bank summary."""
    landed_path = table_path(data_dir, "landed_reviews")
    apps_path = table_path(data_dir, "apps")
    return (
        EndToEndPipeline(
            spark,
            landed_path,
            apps_path,
            data_dir,
            new_temp_folder(spark, "end-to-end"),
        )
        .run()
        .rows
    )
