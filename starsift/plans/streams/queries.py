"""Queries that read a table's files as a stream and return the streaming job's output."""

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.resources import load_analyser
from starsift.sources.scratch import new_temp_folder
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table, table_path
from starsift.streaming import monitors, reviews


def _create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_temp_folder(spark, "stream"))


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump line with its destination: the review table, or quarantine with a reason."""
    job = reviews.DumpIngest(
        _create_temp_store(spark), read_table(spark, data_dir, "apps")
    )
    return job.catch_up(table_path(data_dir, "dump_lines"))


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated clean reviews, each with its occurrence count."""
    job = reviews.CleanReviews(
        _create_temp_store(spark), read_table(spark, data_dir, "apps")
    )
    return job.catch_up(table_path(data_dir, "landed_reviews"))


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment and theme assigned to each review at ingestion."""
    job = reviews.ScoreReviews(
        _create_temp_store(spark),
        read_table(spark, data_dir, "apps"),
        load_analyser(spark, data_dir),
    )
    return job.catch_up(table_path(data_dir, "landed_reviews")).drop("review", "source")


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's current rating distribution, using the latest version of each review."""
    return monitors.CurrentRatings(_create_temp_store(spark)).catch_up(
        table_path(data_dir, "landed_reviews")
    )


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews and ratings per app and posting date, excluding rows fetched over a week late."""
    return monitors.DailyRatings(_create_temp_store(spark)).catch_up(
        table_path(data_dir, "landed_reviews")
    )


def stream_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sentiment trend per bank, updated as analysed reviews arrive."""
    return monitors.MonthlySentiment(_create_temp_store(spark)).catch_up(
        table_path(data_dir, "labelled_reviews")
    )


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of low-rated reviews per app with gaps of at most one hour, e.g. during an outage."""
    return monitors.ComplaintBursts(_create_temp_store(spark)).catch_up(
        table_path(data_dir, "landed_reviews")
    )
