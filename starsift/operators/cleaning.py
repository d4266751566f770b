"""Review cleaning: deduplicate by bank and text, and drop rows with a null text or rating.

Deduplication runs before null filtering, so a text whose first occurrence has no rating is dropped entirely.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starsift.functions.dates import timestamp_to_date
from starsift.operators.groups import first_per_key


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def select_canonical_columns(
    raw_reviews: DataFrame, order: str = "ingest_seq"
) -> DataFrame:
    """Select the ``order`` column, followed by the five columns of the published clean schema."""
    return raw_reviews.select(
        order,
        col("content").alias("review"),
        col("score").alias("rating"),
        timestamp_to_date(col("posted_at")).alias("date"),
        "bank",
        "source",
    )


def first_copies(reviews: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Deduplicate by bank and exact text, keeping the first row and counting occurrences in ``copies``.

    Existing ``copies`` counts are summed, so earlier output can be deduplicated again together with new rows.
    """
    copies = F.sum("copies") if "copies" in reviews.columns else count("*")
    return first_per_key(reviews, ["bank", "review"], [order], copies=copies)


def is_complete() -> Column:
    """Return whether both the text and the rating are non-null."""
    return col("review").isNotNull() & col("rating").isNotNull()


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null text or rating. Rows with empty texts or null dates are kept."""
    return reviews.filter(is_complete())


def clean_reviews(raw_reviews: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Map raw reviews to the clean schema, deduplicate them and drop incomplete rows."""
    return drop_incomplete(
        first_copies(select_canonical_columns(raw_reviews, order), order)
    ).drop("copies")


def cleaning_audit(deduped: DataFrame, *keys: str) -> DataFrame:
    """Count the rows cleaning removes, given ``first_copies`` output. Missing text and rating counts may overlap."""
    rows_before = coalesce(F.sum("copies"), lit(0))
    return deduped.groupBy(*keys).agg(
        rows_before.alias("rows_before"),
        (rows_before - count("*")).alias("duplicates"),
        count_if(col("review").isNull()).alias("missing_reviews"),
        count_if(col("rating").isNull()).alias("missing_ratings"),
        count_if(is_complete()).alias("rows_after"),
    )


def dropped_rows(
    reviews: DataFrame, deduped: DataFrame, order: str = "ingest_seq"
) -> DataFrame:
    """Return the rows that cleaning removes, each with its ``reason``.

    Duplicates are found by an anti join on the unique ``order`` column, so frequent texts do not skew the join.
    """
    duplicates = reviews.join(deduped.select(order), order, "left_anti").withColumn(
        "reason", lit("duplicate")
    )
    reason = when(col("review").isNull(), "missing_review").otherwise("missing_rating")
    incomplete = (
        deduped.filter(~is_complete()).drop("copies").withColumn("reason", reason)
    )
    return union_batches(duplicates, incomplete)
