"""Current state and version history (SCD Type 2) of reviews, derived from repeated fetches."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from starsift.operators.collection import FETCH_ORDER
from starsift.operators.groups import last_per_key
from starsift.operators.ordering import SLICE, range_partition
from starsift.sources import scratch

MAX_FETCHES_PER_TASK = 100_000

STATE_SCHEMA = (
    "record_id STRING, ingest_seq BIGINT, app_id STRING, content STRING, score INT, "
    "posted_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, first_fetched_at TIMESTAMP_NTZ"
)
_VERSION_COLUMNS = ("version", "content", "score", "valid_from", "valid_to", "fetches")


def to_review_states(landed: DataFrame) -> DataFrame:
    """Convert each fetch to a state row, treating it as the review's only fetch."""
    state_cols = (
        "record_id",
        "ingest_seq",
        "app_id",
        "content",
        "score",
        "posted_at",
        "fetched_at",
    )
    return landed.select(*state_cols, col("fetched_at").alias("first_fetched_at"))


def merge_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each review. The merge is idempotent and independent of input order and batching."""
    return last_per_key(
        states, ["record_id"], FETCH_ORDER, first_fetched_at=F.min("first_fetched_at")
    )


def edit_history(
    landed: DataFrame, max_fetches_per_task: int = MAX_FETCHES_PER_TASK
) -> DataFrame:
    """Return one row per version of each review's text and score, with its validity interval.

    To avoid a large single-task sort, reviews with more than ``max_fetches_per_task`` fetches are
    range-partitioned into slices, whose versions are computed in parallel and then merged.
    """
    fetches = landed.select("record_id", *FETCH_ORDER, "content", "score")
    counts = fetches.groupBy("record_id").count()
    hot_keys = scratch.stage(
        counts.filter(col("count") > max_fetches_per_task).select("record_id")
    )
    if hot_keys.isEmpty():
        return _build_versions(fetches, "record_id")
    sliced = range_partition(
        fetches.join(hot_keys, "record_id", "left_semi"), ["record_id", *FETCH_ORDER]
    )
    unskewed = _build_versions(
        fetches.join(hot_keys, "record_id", "left_anti"), "record_id"
    )
    return unskewed.unionByName(
        _merge_slice_versions(
            scratch.stage(_build_versions(sliced, "record_id", SLICE))
        )
    )


def _has_changed(window: WindowSpec) -> Column:
    values = struct("content", "score")
    return ~values.eqNullSafe(lag(values).over(window))


def _build_versions(fetches: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*FETCH_ORDER)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = fetches.withColumns(
        {
            "starts": _has_changed(window),
            "nth": row_number().over(window),
            "total": count("*").over(full_window),
        }
    )
    next_start = coalesce(lead("nth").over(window), col("total") + 1)
    return flagged.filter("starts").select(
        *keys,
        row_number().over(window).alias("version"),
        "content",
        "score",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        (next_start - col("nth")).alias("fetches"),
    )


def _merge_slice_versions(slice_versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into a single version history per review.

    Only the first and last version of a slice can span a slice boundary, so only those few rows are
    compared across slices. Interior versions are simply renumbered by an offset.
    """
    is_slice_start = col("version") == 1
    is_boundary = is_slice_start | col("valid_to").isNull()
    window = Window.partitionBy("record_id").orderBy(SLICE, "version")
    increment = when(is_slice_start, _has_changed(window).cast("int")).otherwise(
        col("version") - 1
    )
    ends_at = coalesce("valid_to", lead("valid_from").over(window))
    boundaries = (
        slice_versions.filter(is_boundary)
        .withColumns({"advance": increment, "ends_at": ends_at})
        .withColumn("number", F.sum("advance").over(window).cast("int"))
    )
    merged = boundaries.groupBy(
        "record_id", col("number").alias("version"), "content", "score"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("ends_at", SLICE).alias("valid_to"),
        F.sum("fetches").alias("fetches"),
    )
    offsets = boundaries.filter(is_slice_start).select(
        "record_id", SLICE, (col("number") - 1).alias("shift")
    )
    interior = slice_versions.filter(~is_boundary).join(offsets, ["record_id", SLICE])
    renumbered = interior.withColumn("version", col("version") + col("shift"))
    return renumbered.select("record_id", *_VERSION_COLUMNS).unionByName(merged)
