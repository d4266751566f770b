"""Measurement and correction of sampling and reviewer bias in collected reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.dates import timestamp_to_date
from starsift.functions.numbers import is_star_rating, snap_to_zero
from starsift.operators.collection import DEFAULT_POLICY, current_reviews, with_bank
from starsift.operators.groups import top_per_group
from starsift.operators.lookup import get_max_inline_entries
from starsift.operators.totals import non_null_totals
from starsift.sources import scratch


def _rated_reviews(landed: DataFrame, *columns: str) -> DataFrame:
    return current_reviews(landed, "app_id", "score", *columns).filter(
        is_star_rating(col("score"))
    )


def language_filter_bias(landed: DataFrame, apps: DataFrame) -> DataFrame:
    """Compare each bank's mean rating for English reviews with its overall mean rating."""
    is_english = col("lang") == DEFAULT_POLICY.language
    score = col("score")
    english_rating = avg(when(is_english, score))
    reviews = with_bank(_rated_reviews(landed, "lang"), apps)
    return reviews.groupBy("bank").agg(
        count_if(is_english).alias("english_reviews"),
        count_if(~is_english).alias("other_reviews"),
        english_rating.alias("english_rating"),
        avg(when(~is_english, score)).alias("other_rating"),
        (english_rating - avg(score)).alias("bias"),
    )


def negativity_bias(landed: DataFrame, apps: DataFrame) -> DataFrame:
    """Compare each bank's mean rating with its mean of daily means. Bias is negative if high-volume days rate lower."""
    reviews = with_bank(
        _rated_reviews(landed, "posted_at").dropna(subset="posted_at"), apps
    )
    per_day = reviews.groupBy("bank", timestamp_to_date(col("posted_at")))
    daily_totals = per_day.agg(count("*").alias("n"), F.sum("score").alias("stars"))
    rating_by_review = F.sum("stars") / F.sum("n")
    rating_by_day = avg(col("stars") / col("n"))
    return daily_totals.groupBy("bank").agg(
        F.sum("n").alias("reviews"),
        count("*").alias("days"),
        rating_by_review.alias("rating_by_review"),
        rating_by_day.alias("rating_by_day"),
        snap_to_zero(rating_by_review - rating_by_day).alias("bias"),
    )


def dedup_rating_bias(landed: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute each bank's mean rating before and after deduplicating identical texts across reviewers."""
    reviews = with_bank(
        _rated_reviews(landed, "content", "ingest_seq").dropna(subset="content"), apps
    )
    per_text = reviews.groupBy("bank", "content").agg(
        count("*").alias("copies"),
        F.sum("score").alias("stars"),
        F.min("ingest_seq").alias("first_seq"),
        min_by("score", "ingest_seq").alias("first_score"),
    )
    return per_text.groupBy("bank").agg(
        F.sum("copies").alias("reviews"),
        count("*").alias("distinct_texts"),
        (F.sum("stars") / F.sum("copies")).alias("rating_before"),
        avg("first_score").alias("rating_after"),
        min_by("content", struct(-col("copies"), "first_seq")).alias("top_text"),
        F.max("copies").alias("top_text_reviews"),
    )


def recency_bias(
    landed: DataFrame, apps: DataFrame, limit: int = DEFAULT_POLICY.per_storefront
) -> DataFrame:
    """Compare each bank's mean rating over the newest ``limit`` reviews per app with its overall mean rating."""
    reviews = scratch.checkpoint(
        with_bank(_rated_reviews(landed, "record_id", "posted_at"), apps)
    )
    recent_reviews = top_per_group(
        reviews, ["app_id"], [desc_nulls_last("posted_at"), "record_id"], limit
    )
    overall_stats = reviews.groupBy("bank").agg(
        count("*").alias("reviews"), avg("score").alias("avg_rating")
    )
    recent_stats = recent_reviews.groupBy("bank").agg(
        count("*").alias("newest_reviews"),
        timestamp_to_date(F.min("posted_at")).alias("newest_since"),
        avg("score").alias("newest_rating"),
    )
    return overall_stats.join(recent_stats, "bank").withColumn(
        "bias", col("newest_rating") - col("avg_rating")
    )


def channel_bias(reviews: DataFrame) -> DataFrame:
    """Compare each bank's mean rating and sentiment per ``source`` with its means across all sources."""

    def bank_mean(sum_col: str, count_col: str) -> Column:
        return try_divide(
            *(
                F.sum(measure).over(Window.partitionBy("bank"))
                for measure in (sum_col, count_col)
            )
        )

    return non_null_totals(reviews, "bank", "source").select(
        "bank",
        "source",
        "reviews",
        "avg_rating",
        (col("avg_rating") - bank_mean("rating_sum", "rated")).alias("rating_bias"),
        "avg_sentiment",
        (col("avg_sentiment") - bank_mean("score_sum", "scored")).alias(
            "sentiment_bias"
        ),
    )


def balanced_bank_sample(
    reviews: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` complete reviews per bank, with an inverse-probability ``weight``.

    Rows are sampled by a hash of their ID, so the result is deterministic for a given input and seed.
    """
    eligible = reviews.select("review_id", "bank", "review", "rating").dropna()
    sampled = top_per_group(
        eligible, ["bank"], [xxhash64(lit(seed), "review_id"), "review_id"], size
    )
    weight = col("count") / least("count", lit(size))
    return sampled.join(eligible.groupBy("bank").count(), "bank").select(
        *eligible.columns, weight.alias("weight")
    )


def reviewer_adjusted_ratings(
    landed: DataFrame, iterations: int = 10, shrinkage: float = 2.0
) -> DataFrame:
    """Compute each app's mean rating, both raw and adjusted for reviewers who consistently rate high or low.

    Reviewer bias and app quality are estimated alternately. ``shrinkage`` is a pseudo-count of unbiased
    reviews per reviewer, and anonymous reviews have zero bias. Ratings are repartitioned by reviewer once,
    with one row per reviewer and app; each iteration then shuffles only partial sums per app.
    """
    grouped = _rated_reviews(landed, "reviewer_id").groupBy("reviewer_id", "app_id")
    pair_totals = grouped.agg(
        count("*").alias("reviews"), F.sum("score").alias("stars")
    )
    pair_totals = (
        pair_totals.repartition("reviewer_id")
        .sortWithinPartitions("reviewer_id")
        .persist()
    )
    try:
        raw_rating = (F.sum("stars") / F.sum("reviews")).alias("raw_rating")
        app_stats = scratch.checkpoint(
            pair_totals.groupBy("app_id").agg(
                F.sum("reviews").alias("reviews"), raw_rating
            )
        )
        should_broadcast = app_stats.count() <= get_max_inline_entries(
            landed.sparkSession
        )
        app_stats = app_stats.withColumn("adjusted_rating", col("raw_rating"))
        for _ in range(iterations):
            app_ratings = app_stats.select("app_id", "adjusted_rating")
            joined = pair_totals.join(
                broadcast(app_ratings) if should_broadcast else app_ratings, "app_id"
            )
            app_stats = scratch.checkpoint(_apply_bias_adjustment(joined, shrinkage))
        return app_stats
    finally:
        pair_totals.unpersist()


def _apply_bias_adjustment(pair_totals: DataFrame, shrinkage: float) -> DataFrame:
    window = Window.partitionBy("reviewer_id")
    reviews, stars = col("reviews"), col("stars")
    residual = F.sum(stars - reviews * col("adjusted_rating")).over(window)
    bias = when(col("reviewer_id").isNull(), 0.0).otherwise(
        residual / (F.sum(reviews).over(window) + shrinkage)
    )
    return (
        pair_totals.withColumn("fair_stars", stars - reviews * bias)
        .groupBy("app_id")
        .agg(
            F.sum(reviews).alias("reviews"),
            (F.sum(stars) / F.sum(reviews)).alias("raw_rating"),
            (F.sum("fair_stars") / F.sum(reviews)).alias("adjusted_rating"),
        )
    )
