"""Agreement metrics between the sentiment scores and star ratings of reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    least,
    lit,
    rint,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from starsift.functions.numbers import STAR_RATINGS, is_finite, is_star_rating
from starsift.functions.sentiment import LABEL_THRESHOLD
from starsift.operators.ordering import with_preceding_sum
from starsift.sources import scratch

MAX_THRESHOLD_HUNDREDTHS = 50
_CORRELATION_EPSILON = 1e-12


def _filter_rated_and_scored(reviews: DataFrame) -> DataFrame:
    return reviews.filter(
        is_star_rating(col("rating")) & is_finite(col("sentiment_score"))
    )


def _counts_per_score(reviews: DataFrame) -> DataFrame:
    """Count reviews per bank and distinct score: in total, by star rating, and cumulatively over lower scores."""
    star_counts = (
        count_if(col("rating") == stars).alias(f"stars_{stars}")
        for stars in STAR_RATINGS
    )
    valid_reviews = _filter_rated_and_scored(reviews).filter(col("bank").isNotNull())
    counts = valid_reviews.groupBy("bank", "sentiment_score").agg(
        count("*").alias("reviews"), *star_counts
    )
    return with_preceding_sum(
        counts, "bank", "sentiment_score", "reviews", into="lower_scores"
    )


def _bank_marginals(score_counts: DataFrame) -> DataFrame:
    return score_counts.groupBy("bank").agg(
        F.sum("reviews").alias("bank_reviews"),
        (F.sum(col("sentiment_score") * col("reviews")) / F.sum("reviews")).alias(
            "mean_score"
        ),
        (
            sum(stars * F.sum(f"stars_{stars}") for stars in STAR_RATINGS)
            / F.sum("reviews")
        ).alias("mean_stars"),
        *(F.sum(f"stars_{stars}").alias(f"all_{stars}") for stars in STAR_RATINGS),
    )


def _correlation(centred_stars: dict[int, Column], centred_score: Column) -> Column:
    """Correlate two centred variables from a frequency table with a row per score and a column per star rating."""
    cross_product_sum = F.sum(
        centred_score
        * sum(col(f"stars_{stars}") * x for stars, x in centred_stars.items())
    )
    star_sum_squares = F.sum(
        sum(col(f"stars_{stars}") * x * x for stars, x in centred_stars.items())
    )
    score_sum_squares = F.sum(col("reviews") * centred_score * centred_score)
    corr = when(
        count("*") > 1,
        try_divide(cross_product_sum, sqrt(star_sum_squares * score_sum_squares)),
    )
    return when(F.abs(corr) <= _CORRELATION_EPSILON, 0.0).otherwise(corr)


def rating_sentiment_agreement(reviews: DataFrame) -> DataFrame:
    """Compute each bank's Pearson and Spearman correlations of rating and score, and count polarity mismatches.

    Ranks are derived from counts per distinct score, which avoids sorting the reviews themselves.
    """
    score = col("sentiment_score")
    n = col("bank_reviews")
    score_counts = _counts_per_score(reviews)

    def centred_rank(lower_count: Column | int, tie_count: Column) -> Column:
        return lower_count + (tie_count - n) / 2

    centred_stars = {stars: stars - col("mean_stars") for stars in STAR_RATINGS}
    star_ranks = {
        stars: centred_rank(
            sum(col(f"all_{lower_stars}") for lower_stars in range(1, stars)),
            col(f"all_{stars}"),
        )
        for stars in STAR_RATINGS
    }
    score_rank = centred_rank(col("lower_scores"), col("reviews"))
    high_stars_negative = when(
        score <= -LABEL_THRESHOLD, col("stars_4") + col("stars_5")
    ).otherwise(0)
    low_stars_positive = when(
        score >= LABEL_THRESHOLD, col("stars_1") + col("stars_2")
    ).otherwise(0)
    return (
        score_counts.join(scratch.stage(_bank_marginals(score_counts)), "bank")
        .groupBy("bank")
        .agg(
            F.sum("reviews").alias("reviews"),
            _correlation(centred_stars, score - col("mean_score")).alias("pearson"),
            _correlation(star_ranks, score_rank).alias("spearman"),
            F.sum(high_stars_negative).alias("high_stars_negative"),
            F.sum(low_stars_positive).alias("low_stars_positive"),
        )
    )


def threshold_sweep(reviews: DataFrame) -> DataFrame:
    """Compute the label distribution and its agreement with star ratings at each threshold from 0.01 to 0.50.

    Each review is counted once, in the bucket of the highest threshold that its absolute score meets.
    """
    magnitude = least(F.abs("sentiment_score"), lit(1.0))
    nearest_bucket = rint(magnitude * 100)
    buckets = _filter_rated_and_scored(reviews).groupBy(
        when(magnitude >= nearest_bucket / 100, nearest_bucket)
        .otherwise(nearest_bucket - 1)
        .alias("reach"),
        signum("sentiment_score").alias("direction"),
        signum(col("rating") - 3).alias("star_class"),
    )
    # Collect the buckets (at most 1,000) into a single row, which exists even when the input is empty.
    histogram = buckets.count().agg(collect_list(struct("*")).alias("cells"))
    thresholds = explode(sequence(lit(1), lit(MAX_THRESHOLD_HUNDREDTHS)))
    exploded = histogram.withColumn("hundredths", thresholds).select(
        "hundredths", inline_outer("cells")
    )
    score_class = when(col("reach") >= col("hundredths"), col("direction")).otherwise(
        0.0
    )

    def count_reviews_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return exploded.groupBy("hundredths").agg(
        count_reviews_if(score_class > 0).alias("positive"),
        count_reviews_if(score_class == 0).alias("neutral"),
        count_reviews_if(score_class < 0).alias("negative"),
        (count_reviews_if(score_class == col("star_class")) / F.sum("count")).alias(
            "agreement"
        ),
    )
