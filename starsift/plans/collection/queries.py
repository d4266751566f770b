"""Queries on raw app store data: dumps, selection, cleaning and review history."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import history, ingest
from starsift.operators import cleaning, collection, dumps
from starsift.operators.ordering import number_rows
from starsift.sources.dumps import parse_lines
from starsift.sources.scratch import new_temp_folder
from starsift.sources.tables import read_table, table_path


def _read_landed_and_apps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landed_reviews"), read_table(
        spark, data_dir, "apps"
    )


def ingest_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean, deduplicated dataset of each app's newest English reviews, with storefront fallback."""
    landed_path = table_path(data_dir, "landed_reviews")
    apps_path = table_path(data_dir, "apps")
    return ingest.ingest_reviews(
        spark, landed_path, apps_path, new_temp_folder(spark, "ingest")
    ).rows


def backfill_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and backfill the full landed history, then read it back from its monthly partitions."""
    landed_path = table_path(data_dir, "landed_reviews")
    apps_path = table_path(data_dir, "apps")
    return ingest.backfill_reviews(
        spark, landed_path, apps_path, new_temp_folder(spark, "backfill")
    ).rows


def dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON dumps into typed reviews, skipping failed requests and corrupt lines."""
    lines_path = table_path(data_dir, "dump_lines")
    apps_path = table_path(data_dir, "apps")
    return ingest.ingest_dumps(
        spark, lines_path, apps_path, new_temp_folder(spark, "dumps")
    ).rows


def dump_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and lost, corrupt and usable lines per app."""
    lines = parse_lines(read_table(spark, data_dir, "dump_lines"))
    return dumps.fetch_report(lines, read_table(spark, data_dir, "apps"))


def newest_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 newest reviews per app, language and storefront."""
    return collection.newest_per_app(read_table(spark, data_dir, "landed_reviews"))


def storefront_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reviews contributed by the primary and fallback storefronts for each registered app."""
    return collection.storefront_yield(*_read_landed_and_apps(spark, data_dir))


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, in ingestion order, to landed records with non-null text and score."""
    complete = read_table(spark, data_dir, "landed_reviews").filter(
        "content IS NOT NULL AND score IS NOT NULL"
    )
    return number_rows(complete.select("ingest_seq", "record_id"), ["ingest_seq"])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per bank that cleaning drops as duplicates or for a missing text or rating."""
    reviews = cleaning.select_canonical_columns(
        collection.tag_provenance(*_read_landed_and_apps(spark, data_dir))
    )
    return cleaning.cleaning_audit(
        cleaning.first_copies(reviews.drop("date", "source")), "bank"
    )


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into a table batch by batch and return the current state of every review."""
    landed_path = table_path(data_dir, "landed_reviews")
    return history.upsert_latest_reviews(
        spark, landed_path, new_temp_folder(spark, "latest")
    ).rows


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review's text and score with its validity period (SCD Type 2)."""
    landed_path = table_path(data_dir, "landed_reviews")
    return history.write_edit_history(
        spark, landed_path, new_temp_folder(spark, "history")
    ).rows
