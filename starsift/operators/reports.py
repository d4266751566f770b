"""Standard reports on analysed reviews: scorecards, distributions and chart data.

Each report accepts either reviews or the output of ``totals.pre_aggregate``. Reviews are aggregated before
ranking, so window functions process only a few rows per bank regardless of review volume.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    first,
    greatest,
    initcap,
    inline,
    least,
    lit,
    min_by,
    percentile,
    row_number,
    sort_array,
    struct,
    when,
)

from starsift.functions.numbers import percentage, round_half_even
from starsift.functions.sentiment import LABELS
from starsift.functions.text import last_word
from starsift.operators.themes import BUILT_IN_THEMES
from starsift.operators.totals import cube_totals, non_null_totals, totals
from starsift.sources import scratch


def order_by_count_desc() -> list[Column]:
    """Return sort expressions for descending review count, breaking ties by first appearance."""
    return [desc("reviews"), asc("first_review_id")]


def _percent_of_reviews(measure: str, digits: int) -> Column:
    return round_half_even(percentage(col(measure), col("reviews")), digits).alias(
        f"pct_{measure}"
    )


def bank_summary(reviews: DataFrame) -> DataFrame:
    """Return each bank's text count, mean rating and sentiment, positive and negative shares, and top theme."""
    sort_key = when(
        col("identified_theme").isNotNull(), struct(-col("reviews"), "first_review_id")
    )
    theme_totals = totals(reviews, "bank", "identified_theme")
    return non_null_totals(
        theme_totals, "bank", top_theme=min_by("identified_theme", sort_key)
    ).select(
        "bank",
        col("texts").alias("total_reviews"),
        round_half_even(col("avg_rating"), 2).alias("avg_rating"),
        round_half_even(col("avg_sentiment"), 2).alias("avg_sentiment"),
        _percent_of_reviews("positive", 2),
        _percent_of_reviews("negative", 2),
        "top_theme",
    )


def bank_insights(reviews: DataFrame, top_themes: int = 3) -> DataFrame:
    """Build each bank's insight card: volume, mean rating, positive and negative reviews, and top themes."""
    theme = col("identified_theme")
    window = Window.partitionBy("bank").orderBy(theme.isNull(), *order_by_count_desc())
    ranked = totals(reviews, "bank", "identified_theme").withColumn(
        "position", row_number().over(window)
    )
    top_entry = when(
        theme.isNotNull() & (col("position") <= top_themes),
        struct("position", theme, "reviews"),
    )
    return non_null_totals(
        ranked, "bank", leaders=sort_array(collect_list(top_entry))
    ).select(
        "bank",
        col("reviews").alias("total_reviews"),
        round_half_even(col("avg_rating"), 2).alias("avg_rating"),
        "positive",
        "negative",
        _percent_of_reviews("positive", 1),
        _percent_of_reviews("negative", 1),
        col("leaders.identified_theme").alias("top_themes"),
        col("leaders.reviews").alias("top_theme_counts"),
    )


def bank_rank_by(measure: str) -> Column:
    """Rank banks from 1 by ``measure`` descending, nulls last, then by name. Expects one row per bank."""
    return row_number().over(Window.orderBy(desc_nulls_last(measure), "bank"))


def rank_banks(reviews: DataFrame) -> DataFrame:
    """Rank banks by volume and by mean rating, including their first review ID and a short name for charts."""
    return non_null_totals(reviews, "bank").select(
        "bank",
        last_word(col("bank")).alias("short_name"),
        "first_review_id",
        "reviews",
        "avg_rating",
        "avg_sentiment",
        bank_rank_by("reviews").alias("volume_rank"),
        bank_rank_by("avg_rating").alias("rating_rank"),
    )


def count_reviews_by(reviews: DataFrame, key: str) -> DataFrame:
    """Count reviews per value of ``key``, sorted by count descending."""
    return (
        non_null_totals(reviews, key)
        .orderBy(*order_by_count_desc())
        .select(key, "reviews")
    )


def mean_rating_by_bank(reviews: DataFrame) -> DataFrame:
    """Return each bank's mean rating, highest first."""
    avg_ratings = non_null_totals(reviews, "bank").select("bank", "avg_rating")
    return avg_ratings.orderBy(desc_nulls_last("avg_rating"), "bank")


def mean_sentiment(
    reviews: DataFrame, key: str, digits: int | None = None
) -> DataFrame:
    """Return the mean sentiment score per value of ``key``, rounded if ``digits`` is given."""
    mean = (
        col("avg_sentiment")
        if digits is None
        else round_half_even(col("avg_sentiment"), digits)
    )
    return non_null_totals(reviews, key).select(
        key, "reviews", "scored", mean.alias("avg_sentiment")
    )


def compute_label_distributions(reviews: DataFrame) -> DataFrame:
    """Count reviews per sentiment label and per theme, ranked within each dimension."""
    dimensions = ["sentiment_label", "identified_theme"]
    unpivoted = totals(reviews, *dimensions).unpivot(
        ["reviews", "first_review_id"], dimensions, "dimension", "category"
    )
    counts = (
        unpivoted.filter(col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.min("first_review_id").alias("first_review_id"),
        )
    )
    position = row_number().over(
        Window.partitionBy("dimension").orderBy(*order_by_count_desc())
    )
    return counts.select("dimension", "category", "reviews", position.alias("position"))


def theme_frequency(reviews: DataFrame) -> DataFrame:
    """Rank each bank's themes by review count."""
    position = row_number().over(
        Window.partitionBy("bank").orderBy(*order_by_count_desc())
    )
    theme_totals = non_null_totals(reviews, "bank", "identified_theme")
    return theme_totals.select(
        "bank", "identified_theme", "reviews", position.alias("position")
    )


def _crosstab(reviews: DataFrame, pivot_col: str, values: Sequence[str]) -> DataFrame:
    conditions: dict[str, Column] = {}
    for value in values:
        name = re.sub(r"\W+", "_", value.lower())
        while name in conditions or name in ("bank", "other"):
            name += "_"
        conditions[name] = col(pivot_col) == value
    conditions["other"] = ~col(pivot_col).isin(*values)
    aggs = (
        F.sum(when(cond, col("reviews")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return non_null_totals(reviews, "bank", pivot_col).groupBy("bank").agg(*aggs)


def theme_crosstab(
    reviews: DataFrame, themes: Sequence[str] = BUILT_IN_THEMES
) -> DataFrame:
    """Cross-tabulate banks by theme, with a count column for each of ``themes`` and ``other`` for the rest."""
    return _crosstab(reviews, "identified_theme", themes)


def build_sentiment_crosstab(reviews: DataFrame) -> DataFrame:
    """Cross-tabulate banks by sentiment, with a count column per label and ``other`` for unrecognised labels."""
    return _crosstab(reviews, "sentiment_label", LABELS)


def sentiment_share(reviews: DataFrame) -> DataFrame:
    """Return each bank's count and percentage for the three labels, with baselines for a stacked bar chart."""
    labelled_count = sum(col(name) for name in (*LABELS, "other")).alias("labelled")
    segments = [
        struct(
            lit(label).alias("sentiment_label"),
            col(label).alias("reviews"),
            sum(
                (col(prev_label) for prev_label in LABELS[:i]), lit(0).cast("bigint")
            ).alias("reviews_base"),
        )
        for i, label in enumerate(LABELS)
    ]
    stacked = build_sentiment_crosstab(reviews).select(
        "bank", labelled_count, inline(array(*segments))
    )
    return stacked.select(
        "bank",
        "sentiment_label",
        initcap("sentiment_label").alias("display_label"),
        "reviews",
        percentage(col("reviews"), col("labelled")).alias("pct"),
        "reviews_base",
        percentage(col("reviews_base"), col("labelled")).alias("pct_base"),
    )


def rating_box_stats(reviews: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute box plot statistics for each bank's ratings: exact quartiles, Tukey whiskers and outlier count."""
    rating, count = col("rating"), col("reviews")
    quartiles = percentile(rating, [0.25, 0.5, 0.75], count).over(
        Window.partitionBy("bank")
    )
    histogram = non_null_totals(reviews, "bank", "rating").withColumn(
        "quartiles", quartiles
    )
    histogram = histogram.withColumns(
        {name: col("quartiles")[i] for i, name in enumerate(["q1", "median", "q3"])}
    )
    q1, q3 = col("q1"), col("q3")
    is_inlier = rating.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    box_stats = histogram.groupBy("bank", q1, "median", q3).agg(
        F.sum(count).alias("n"),
        least(F.min(when(is_inlier, rating)), q1).alias("whisker_low"),
        greatest(F.max(when(is_inlier, rating)), q3).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(count)).alias("n_outliers"),
    )
    return box_stats.select(
        "bank", "n", q1, "median", q3, "whisker_low", "whisker_high", "n_outliers"
    )


def monthly_sentiment(reviews: DataFrame) -> DataFrame:
    """Return mean sentiment for every pair of observed month and bank. Pairs without scores get null, not 0."""
    monthly_totals = non_null_totals(reviews, "month", "bank").select(
        "month", "bank", "reviews", "avg_sentiment"
    )
    monthly_totals = scratch.checkpoint(monthly_totals)
    # The set of distinct months stays small regardless of review volume.
    months = monthly_totals.agg(collect_set("month")).scalar()
    banks = monthly_totals.select("bank").distinct().withColumn("months", months)
    grid = banks.select(explode("months").alias("month"), "bank")
    return grid.join(monthly_totals, ["month", "bank"], "left").fillna({"reviews": 0})


def pivot_monthly_sentiment(reviews: DataFrame, banks: Sequence[str]) -> DataFrame:
    """Pivot monthly mean sentiment to wide format for charting, with one column for each of ``banks``."""
    monthly_totals = non_null_totals(reviews, "month", "bank")
    return (
        monthly_totals.groupBy("month")
        .pivot("bank", list(banks))
        .agg(first("avg_sentiment"))
    )


def dashboard_cube(reviews: DataFrame) -> DataFrame:
    """Aggregate volume, rating and sentiment for every combination and subtotal of bank, month and theme.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for bank, 2 for month and 1 for theme.
    """
    keys = ("bank", "month", "identified_theme")
    return cube_totals(reviews, *keys).select(
        "level", *keys, "reviews", "negative", "avg_rating", "avg_sentiment"
    )
