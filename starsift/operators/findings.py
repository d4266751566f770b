"""Analyses that explain a bank's scores: satisfaction drivers, pain points, supporting quotes and peer comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

from starsift.functions.dates import month_number
from starsift.functions.numbers import is_star_rating
from starsift.functions.sentiment import LABEL_THRESHOLD
from starsift.functions.text import has_text
from starsift.operators.groups import first_per_key, top_per_group
from starsift.operators.reports import bank_rank_by, order_by_count_desc
from starsift.operators.themes import GENERAL
from starsift.operators.totals import non_null_totals, totals


def _sum_over(measure: str, *keys: str) -> Column:
    return F.sum(measure).over(Window.partitionBy(*keys))


def _filter_labelled(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("sentiment_label").isNotNull())


def drivers_and_pain_points(reviews: DataFrame, top_n: int = 2) -> DataFrame:
    """Return each bank's most frequent themes in positive and in negative reviews, excluding the general theme."""
    label = col("sentiment_label")
    non_neutral = reviews.filter(
        col("bank").isNotNull() & label.isin("positive", "negative")
    )
    with_kind = non_neutral.withColumn(
        "kind", when(label == "positive", "driver").otherwise("pain_point")
    )
    theme_totals = totals(with_kind, "bank", "kind", "identified_theme")
    shares = theme_totals.withColumn(
        "share", col("reviews") / _sum_over("reviews", "bank", "kind")
    )
    specific_themes = shares.filter(col("identified_theme") != GENERAL)
    top_themes = top_per_group(
        specific_themes, ["bank", "kind"], order_by_count_desc(), top_n
    )
    return top_themes.select(
        "bank", "kind", "position", "identified_theme", "reviews", "share", "avg_rating"
    )


def evidence_reviews(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most negative distinct texts per bank and theme, untruncated, for quoting in reports."""
    keys = ["bank", "identified_theme"]
    order = ["sentiment_score", "review_id"]
    negative_reviews = reviews.filter(
        (col("sentiment_score") <= -LABEL_THRESHOLD) & has_text(col("review"))
    )
    deduped = first_per_key(
        negative_reviews.select(*keys, "review", *order).dropna(),
        [*keys, "review"],
        order,
    )
    top_reviews = top_per_group(deduped, keys, order, top_n)
    return top_reviews.select(
        *keys, "position", "review_id", "review", "sentiment_score"
    )


def theme_rating_lift(reviews: DataFrame) -> DataFrame:
    """Compute each theme's share per bank and star rating, and the ``lift`` over its bank-wide share."""
    keys = ("bank", "identified_theme", "rating")
    theme_totals = non_null_totals(reviews.filter(is_star_rating(col("rating"))), *keys)
    share = col("reviews") / _sum_over("reviews", "bank", "rating")
    overall_share = _sum_over("reviews", "bank", "identified_theme") / col(
        "bank_reviews"
    )
    with_bank_totals = theme_totals.withColumn(
        "bank_reviews", _sum_over("reviews", "bank")
    )
    return with_bank_totals.select(
        *keys, "reviews", share.alias("share"), (share / overall_share).alias("lift")
    )


def peer_theme_gap(reviews: DataFrame) -> DataFrame:
    """Compare each bank's negative share per theme with that of all other banks, using a two-proportion z-score."""
    theme_totals = non_null_totals(
        _filter_labelled(reviews), "bank", "identified_theme"
    ).withColumns(
        {
            f"all_{measure}": _sum_over(measure, "identified_theme")
            for measure in ("reviews", "negative")
        }
    )
    n_bank = col("reviews")
    n_peers = col("all_reviews") - col("reviews")
    bank_share = col("negative") / n_bank
    peer_share = try_divide(col("all_negative") - col("negative"), n_peers)
    pooled_share = col("all_negative") / col("all_reviews")
    standard_error = sqrt(
        pooled_share * (1 - pooled_share) * (1 / n_bank + try_divide(lit(1), n_peers))
    )
    return theme_totals.select(
        "bank",
        "identified_theme",
        "reviews",
        bank_share.alias("negative_share"),
        n_peers.alias("peer_reviews"),
        peer_share.alias("peer_negative_share"),
        try_divide(bank_share - peer_share, standard_error).alias("z"),
    )


def volume_adjusted_ranking(reviews: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank banks by the lower bound of the Wilson score interval for their positive share.

    A bank with few reviews has a wide interval, which keeps sampling noise from inflating its rank.
    """
    n, positive = col("reviews"), col("positive")
    share = positive / n
    centre = (positive + z * z / 2) / (n + z * z)
    margin = z * sqrt(share * (n - positive) + z * z / 4) / (n + z * z)
    intervals = non_null_totals(_filter_labelled(reviews), "bank").select(
        "bank",
        "reviews",
        share.alias("positive_share"),
        when(positive == 0, 0.0).otherwise(centre - margin).alias("share_low"),
        when(positive == n, 1.0).otherwise(centre + margin).alias("share_high"),
    )
    return intervals.withColumn("position", bank_rank_by("share_low"))


def theme_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute each theme's share and sentiment per bank and month, with the month-over-month change in share.

    The change is null if the bank had no reviews in the previous month.
    """

    def prev_month_count(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(month_number(col("month")))
        return F.sum("reviews").over(window.rangeBetween(-1, -1))

    keys = ("bank", "month", "identified_theme")
    monthly_totals = non_null_totals(reviews, *keys).withColumn(
        "bank_before", prev_month_count("bank")
    )
    share = col("reviews") / _sum_over("reviews", "bank", "month")
    prev_share = coalesce(prev_month_count("bank", "identified_theme"), lit(0)) / col(
        "bank_before"
    )
    share_change = (share - prev_share).alias("share_change")
    return monthly_totals.select(
        *keys, "reviews", share.alias("share"), "avg_sentiment", share_change
    )
