"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from starsift.functions.arrays import ngrams
from starsift.functions.dates import timestamp_to_date, format_year_month
from starsift.functions.numbers import is_finite
from starsift.functions.text import extract_words

PERCENTILES = (10, 25, 50, 75, 90)


def estimate_distinct_reviewers(
    landed_reviews: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct reviewers per app and month, per app (month ``all``) and overall (null app).

    Uses HyperLogLog, with a standard error of about 0.8% at the default precision. Totals are computed by
    merging the monthly sketches.
    """
    valid = landed_reviews.dropna(subset=["reviewer_id", "posted_at"])
    monthly = valid.groupBy(
        "app_id", format_year_month(timestamp_to_date(col("posted_at"))).alias("month")
    ).agg(hll_sketch_agg("reviewer_id", precision_bits).alias("sketch"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewers")
    per_app = monthly.groupingSets(
        [["app_id", "month"], ["app_id"]], "app_id", "month"
    ).agg(estimate)
    return per_app.unionByName(monthly.agg(estimate), allowMissingColumns=True).fillna(
        {"month": "all"}
    )


def estimate_sentiment_quantiles(
    reviews: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate sentiment percentiles per bank and theme, with a relative rank error of at most ``1 / accuracy``."""
    keys = ["bank", "identified_theme"]
    scored = reviews.dropna(subset=keys).filter(is_finite(col("sentiment_score")))
    estimates = percentile_approx(
        "sentiment_score", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    group_stats = scored.groupBy(*keys).agg(
        count("*").alias("n"), estimates.alias("estimates")
    )
    percentile_cols = (
        col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    return group_stats.select(*keys, "n", *percentile_cols)


def find_frequent_phrases(
    df: DataFrame, text_col: str = "review", n: int = 3, inv_support: int = 1_000
) -> DataFrame:
    """Return the n-grams that account for at least ``1 / inv_support`` of all n-gram occurrences.

    The first pass finds candidates using ``2 * inv_support`` counters per task, which guarantees no false
    negatives. The second counts only those candidates, so the long tail of rare phrases is never shuffled.
    ``inv_support`` must not exceed 5,000.
    """
    phrases = df.select(
        explode(ngrams(extract_words(col(text_col)), n)).alias("phrase")
    )
    freq_items = phrases.freqItems(["phrase"], support=1 / (2 * inv_support))
    candidates = broadcast(
        freq_items.select(explode("phrase_freqItems").alias("candidate"))
    )
    joined = phrases.join(candidates, col("phrase") == col("candidate"), "left")
    counts = joined.groupBy(col("candidate").alias("phrase")).agg(
        count("*").alias("occurrences")
    )
    # The unpartitioned window is small: one row per candidate, plus a null row for all other phrases.
    with_total = counts.withColumn(
        "total", F.sum("occurrences").over(Window.partitionBy())
    )
    is_frequent = col("phrase").isNotNull() & (
        col("occurrences") * inv_support >= col("total")
    )
    return with_total.filter(is_frequent).drop("total")
