"""Additive measures used to build the reports on analysed reviews.

Every measure can be re-aggregated, so a job that publishes many reports calls ``pre_aggregate`` once and
passes the small result to each report instead of the reviews.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, grouping_id

from starsift.functions.dates import format_year_month, parse_date

DIMENSIONS = ("bank", "month", "rating", "sentiment_label", "identified_theme")

_MEASURES = {
    "reviews": "count(*)",
    "texts": "count(review)",
    "positive": "count_if(sentiment_label = 'positive')",
    "negative": "count_if(sentiment_label = 'negative')",
    "rated": "count(rating)",
    "rating_sum": "sum(rating)",
    "scored": "count(nanvl(sentiment_score, NULL))",
    "score_sum": "sum(nanvl(sentiment_score, NULL))",
    "first_review_id": "min(review_id)",
}
_ROLLUP_MEASURES = {name: f"sum({name})" for name in _MEASURES} | {
    "first_review_id": "min(first_review_id)"
}


def review_day(reviews: DataFrame) -> Column:
    """Return the ``date`` column if present, otherwise parse ``review_date``. Unparseable dates become null."""
    return col("date") if "date" in reviews.columns else parse_date(col("review_date"))


def with_month(reviews: DataFrame) -> DataFrame:
    """Add ``month`` as ``yyyy-MM`` unless the column already exists."""
    return (
        reviews
        if "month" in reviews.columns
        else reviews.withColumn("month", format_year_month(review_day(reviews)))
    )


def _aggregate(
    grouped: GroupedData, measures: dict[str, str], extra_aggs: dict[str, Column]
) -> DataFrame:
    aggregated = grouped.agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items()),
        *(measure.alias(name) for name, measure in extra_aggs.items()),
    )
    return aggregated.selectExpr(
        "*",
        "try_divide(rating_sum, rated) AS avg_rating",
        "try_divide(score_sum, scored) AS avg_sentiment",
    )


def totals(reviews: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Aggregate the measures by ``keys``, adding ``avg_rating``, ``avg_sentiment`` and any ``extra_aggs``.

    Accepts analysed reviews or totals at a finer grain. Null keys form their own group, and NaN scores are
    treated as missing. Spark prunes unused measures and the columns they would read.
    """
    measures = _ROLLUP_MEASURES if "score_sum" in reviews.columns else _MEASURES
    df = with_month(reviews) if "month" in keys else reviews
    return _aggregate(df.groupBy(*keys), measures, extra_aggs)


def non_null_totals(reviews: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Compute ``totals``, excluding groups with a null key."""
    df = with_month(reviews) if "month" in keys else reviews
    return totals(
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)),
        *keys,
        **extra_aggs,
    )


def cube_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute ``totals`` for every subset of the keys. ``level`` is the grouping ID, a bitmask of rolled-up keys."""
    level = {"level": grouping_id().cast("int")}
    return _aggregate(totals(reviews, *keys).cube(*keys), _ROLLUP_MEASURES, level)


def pre_aggregate(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by all the dimensions that reports group by."""
    return totals(reviews, *DIMENSIONS)
