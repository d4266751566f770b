"""Data quality metrics for dataset size and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from starsift.functions.numbers import percentage, round_half_even


def _missing_value_metrics(columns: Sequence[str]) -> list[Column]:
    cell_count = count("*") * len(columns)
    null_count = cell_count - sum(count(name) for name in columns)
    return [
        null_count.alias("missing_cells"),
        round_half_even(percentage(null_count, cell_count), 2).alias("missing_pct"),
    ]


def _sentiment_coverage_pct() -> Column:
    return round_half_even(percentage(count("sentiment_label"), count("*")), 1).alias(
        "coverage_pct"
    )


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of null values across ``columns``."""
    return df.agg(count("*").alias("row_count"), *_missing_value_metrics(columns))


def sentiment_coverage(reviews: DataFrame) -> DataFrame:
    """Return the percentage of reviews that have a sentiment label."""
    return reviews.agg(count("*").alias("row_count"), _sentiment_coverage_pct())


def measure_completeness(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``missing_cells`` and ``sentiment_coverage`` metrics in a single pass."""
    return reviews.agg(
        count("*").alias("row_count"),
        *_missing_value_metrics(columns),
        _sentiment_coverage_pct()
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, for manual inspection."""
    return df.orderBy(order_by).limit(num_rows)
