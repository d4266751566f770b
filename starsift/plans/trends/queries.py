"""Queries on rating trends and collection bias in the landed reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import bias, sketches, trends
from starsift.sources.tables import read_table


def _read_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_reviews")


def rolling_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling and cumulative mean ratings per app and day."""
    return trends.compute_rolling_rating_trend(_read_landed_reviews(spark, data_dir))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's days with complaints, flagging spikes relative to the previous four weeks."""
    return trends.detect_complaint_spikes(_read_landed_reviews(spark, data_dir))


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version's ratings with those of the previous version."""
    return trends.compute_release_impact(_read_landed_reviews(spark, data_dir))


def language_filter_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how collecting only English reviews biases each bank's mean rating."""
    return bias.language_filter_bias(
        _read_landed_reviews(spark, data_dir), read_table(spark, data_dir, "apps")
    )


def negativity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how higher review volume on low-rated days lowers each bank's mean rating."""
    return bias.negativity_bias(
        _read_landed_reviews(spark, data_dir), read_table(spark, data_dir, "apps")
    )


def dedup_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplicating by text (e.g. many users writing "good") biases each bank's mean rating."""
    return bias.dedup_rating_bias(
        _read_landed_reviews(spark, data_dir), read_table(spark, data_dir, "apps")
    )


def recency_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how collecting only the latest 500 reviews per app biases each bank's mean rating."""
    return bias.recency_bias(
        _read_landed_reviews(spark, data_dir), read_table(spark, data_dir, "apps")
    )


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's rating, adjusted for consistently harsh or lenient reviewers."""
    return bias.reviewer_adjusted_ratings(_read_landed_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's distinct reviewer count, per month and overall."""
    return sketches.estimate_distinct_reviewers(_read_landed_reviews(spark, data_dir))
