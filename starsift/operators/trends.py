"""Rating trends per app, by day and by release. Reviews are deduplicated to their latest fetch.

Reviews are aggregated first, so each window partition has only one row per day or version of an app.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    split,
    sqrt,
    unix_date,
)

from starsift.functions.dates import timestamp_to_date
from starsift.functions.numbers import is_low_rating, is_star_rating, to_decimal
from starsift.operators.collection import current_reviews


def _dated_ratings(landed_reviews: DataFrame) -> DataFrame:
    reviews = current_reviews(landed_reviews, "app_id", "score", "posted_at")
    valid = reviews.filter(is_star_rating(col("score")) & col("posted_at").isNotNull())
    return valid.select(
        "app_id", timestamp_to_date(col("posted_at")).alias("day"), "score"
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("app_id").orderBy("day_number").rangeBetween(start, end)


def compute_rolling_rating_trend(landed_reviews: DataFrame) -> DataFrame:
    """Compute the rolling 30-calendar-day and cumulative mean ratings for each app and day with reviews."""
    daily = (
        _dated_ratings(landed_reviews)
        .groupBy("app_id", "day")
        .agg(
            count("*").alias("reviews"),
            F.sum("score").alias("stars"),
            unix_date("day").alias("day_number"),
        )
    )
    rolling_window = _day_range_window(-29, 0)
    cumulative_window = _day_range_window(Window.unboundedPreceding, 0)
    return daily.select(
        "app_id",
        "day",
        "reviews",
        F.sum("reviews").over(rolling_window).alias("reviews_30d"),
        (
            F.sum("stars").over(rolling_window) / F.sum("reviews").over(rolling_window)
        ).alias("avg_rating_30d"),
        (
            F.sum("stars").over(cumulative_window)
            / F.sum("reviews").over(cumulative_window)
        ).alias("avg_rating_to_date"),
    )


def detect_complaint_spikes(
    df: DataFrame, days: int = 28, z_threshold: int = 3, min_count: int = 5
) -> DataFrame:
    """Flag complaint spikes in the landed reviews, for each app and day with complaints.

    A spike has at least ``min_count`` complaints and exceeds the mean of the preceding ``days`` by more than
    ``z_threshold`` standard deviations. Days without complaints count as 0. The comparison uses exact
    integer arithmetic, so a z-score equal to the threshold is never a spike.
    """
    complaints = col("complaints")
    low_ratings = _dated_ratings(df).filter(is_low_rating(col("score")))
    daily = low_ratings.groupBy("app_id", "day").agg(
        count("*").alias("complaints"), unix_date("day").alias("day_number")
    )
    baseline_window = _day_range_window(-days, -1)
    total = to_decimal(coalesce(F.sum(complaints).over(baseline_window), lit(0)))
    sum_squares = coalesce(
        F.sum(to_decimal(complaints) * to_decimal(complaints)).over(baseline_window),
        lit(0),
    )
    # To avoid division, scale the excess over the mean by days and the variance by days squared.
    excess = to_decimal(complaints * days - total)
    variance = sum_squares * days - total * total
    is_spike = (
        (complaints >= min_count)
        & (excess > 0)
        & (excess * excess > variance * z_threshold**2)
    )
    return daily.select(
        "app_id",
        "day",
        complaints,
        (total.cast("double") / days).alias("baseline_mean"),
        (sqrt(variance) / days).alias("baseline_sd"),
        is_spike.alias("is_spike"),
    )


def compute_release_impact(landed_reviews: DataFrame) -> DataFrame:
    """Compare each app version's ratings with the previous version's, in numeric order (3.9.0 before 3.10.0)."""
    score = col("score")
    version = col("app_version")
    reviews = current_reviews(landed_reviews, "app_id", "app_version", "score")
    valid = reviews.filter(
        is_star_rating(score) & version.rlike(r"\A\d{1,9}\.\d{1,9}\.\d{1,9}\z")
    )
    releases = valid.groupBy("app_id", version).agg(
        count("*").alias("reviews"),
        avg(score).alias("avg_rating"),
        (count_if(is_low_rating(score)) / count("*")).alias("low_star_share"),
        split(version, r"\.").cast("array<int>").alias("numbers"),
    )
    version_window = Window.partitionBy("app_id").orderBy("numbers", version)
    comparison_cols = {
        "previous_version": lag(version).over(version_window),
        "rating_change": col("avg_rating") - lag("avg_rating").over(version_window),
    }
    return releases.withColumns(comparison_cols).drop("numbers")
