"""Validation and filtering of parsed dump lines. All lines from a failed request are discarded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starsift.operators.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    tag_provenance,
)

ACCEPTED = "accepted"


def failed_dumps(lines: DataFrame) -> DataFrame:
    """Return the dumps that report an error, with their error line counts."""
    return (
        lines.filter("is_error")
        .groupBy("dump_name")
        .agg(count("*").alias("error_lines"))
    )


def dump_reviews(
    lines: DataFrame,
    failures: DataFrame,
    apps: DataFrame,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return valid lines for registered apps in the policy's language, excluding the dumps in ``failures``."""
    valid_lines = tag_provenance(lines.filter("is_good"), apps, policy).join(
        failures, "dump_name", "left_anti"
    )
    return valid_lines.select(
        "line_id",
        "record_id",
        "app_id",
        "country",
        "content",
        "score",
        "posted_at",
        "bank",
        "source",
    )


def with_status(
    lines: DataFrame, apps: DataFrame, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``bank`` and a row-level ``status``: corrupt, unregistered, other_language or accepted."""
    status = (
        when(~col("is_good"), "corrupt")
        .when(col("bank").isNull(), "unregistered")
        .when(col("lang") != policy.language, "other_language")
        .otherwise(ACCEPTED)
    )
    return lines.join(apps.select("app_id", "bank"), "app_id", "left").withColumn(
        "status", status
    )


def fetch_report(lines: DataFrame, apps: DataFrame) -> DataFrame:
    """Count total and failed dumps, and lost, valid and corrupt lines per app, including unregistered apps."""
    per_dump = lines.groupBy("dump_name", "app_id").agg(
        count("*").alias("lines"),
        count_if("is_good").alias("good"),
        F.max("is_error").alias("has_error"),
    )
    flagged = per_dump.withColumn(
        "failed", F.max("has_error").over(Window.partitionBy("dump_name"))
    )
    is_failed = col("failed")
    measures = {
        "dumps": count("*"),
        "failed_dumps": count_if(is_failed),
        "lost_lines": F.sum(when(is_failed, col("lines"))),
        "good_lines": F.sum(when(~is_failed, col("good"))),
        "corrupt_lines": F.sum(when(~is_failed, col("lines") - col("good"))),
    }
    per_app = flagged.groupBy("app_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return per_app.join(apps, "app_id", "full").select(
        "app_id",
        col("bank").isNotNull().alias("registered"),
        *(coalesce(name, lit(0)).alias(name) for name in measures),
    )
