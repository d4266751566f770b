"""Selection of landed reviews: deduplication to the latest fetch, per-app limits and storefront fallback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    least,
    lit,
    struct,
    when,
)

from starsift.operators.groups import last_per_key, top_per_group
from starsift.sources import scratch

FETCH_ORDER = ("fetched_at", "ingest_seq")
_REQUEST_KEYS = ("app_id", "lang", "country")


@dataclass(frozen=True)
class CollectionPolicy:
    """Settings that control which reviews are collected for each app.

    The newest ``per_storefront`` reviews in ``language`` come from the ``primary`` storefront. If there are fewer
    than ``enough``, up to ``per_storefront`` more come from ``fallback``. The combined total has no separate limit.
    """

    language: str = "en"
    primary: str = "et"
    fallback: str = "us"
    per_storefront: int = 500
    enough: int = 400
    source: str = "Google Play"


DEFAULT_POLICY = CollectionPolicy()


def current_reviews(landed: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest fetch of each ``record_id``."""
    projected = landed.select(*dict.fromkeys(["record_id", *FETCH_ORDER, *columns]))
    return last_per_key(projected, ["record_id"], FETCH_ORDER).select(*columns)


def with_bank(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Filter to registered apps and add their ``bank``."""
    return df.join(apps.select("app_id", "bank"), "app_id")


def tag_provenance(
    df: DataFrame, apps: DataFrame, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to registered apps and the policy's language, and add ``bank`` and ``source``."""
    filtered = df.filter(col("lang") == policy.language)
    return with_bank(filtered, apps).withColumn("source", lit(policy.source))


def newest_fetches(
    landed: DataFrame, limit: int = DEFAULT_POLICY.per_storefront
) -> DataFrame:
    """Return the latest fetch of the newest reviews per app, language and storefront, without reading review text."""
    fetches = landed.select(*_REQUEST_KEYS, "record_id", "posted_at", *FETCH_ORDER)
    latest = last_per_key(fetches, [*_REQUEST_KEYS, "record_id"], FETCH_ORDER)
    return top_per_group(
        latest, _REQUEST_KEYS, [desc_nulls_last("posted_at"), "record_id"], limit
    )


def newest_per_app(
    landed: DataFrame, limit: int = DEFAULT_POLICY.per_storefront
) -> DataFrame:
    """Return the reviews selected by ``newest_fetches`` with their position, text and star rating."""
    newest = scratch.stage(newest_fetches(landed, limit))
    with_content = landed.select("ingest_seq", "content", "score").join(
        newest, "ingest_seq"
    )
    return with_content.select(
        *_REQUEST_KEYS, "position", "record_id", "content", "score", "posted_at"
    )


def _filter_requested(
    landed: DataFrame, apps: DataFrame, policy: CollectionPolicy
) -> DataFrame:
    matches_policy = (col("lang") == policy.language) & col("country").isin(
        policy.primary, policy.fallback
    )
    return landed.filter(matches_policy).join(apps, "app_id", "left_semi")


def collect_reviews(
    landed: DataFrame, apps: DataFrame, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the raw reviews selected by the policy, tagged with bank and source.

    ``collection_order`` sorts them by app, then primary before fallback storefront, then newest first.
    """
    is_fallback = col("country") != policy.primary
    newest = newest_per_app(
        _filter_requested(landed, apps, policy), policy.per_storefront
    )
    with_counts = newest.withColumn(
        "from_primary", count_if(~is_fallback).over(Window.partitionBy("app_id"))
    )
    selected = with_counts.filter(~is_fallback | (col("from_primary") < policy.enough))
    sort_key = struct(
        "app_order", "app_id", is_fallback.alias("is_fallback"), "position"
    )
    return selected.join(apps, "app_id").select(
        sort_key.alias("collection_order"),
        "content",
        "score",
        "posted_at",
        "bank",
        lit(policy.source).alias("source"),
    )


def storefront_yield(
    landed: DataFrame, apps: DataFrame, policy: CollectionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the reviews collected from the primary and fallback storefronts for every registered app."""
    deduped = (
        _filter_requested(landed, apps, policy)
        .select("app_id", "country", "record_id")
        .distinct()
    )
    available_counts = deduped.groupBy("app_id").agg(
        count_if(col("country") == policy.primary).alias("in_primary"),
        count_if(col("country") != policy.primary).alias("in_fallback"),
    )
    primary_count, fallback_available = (
        least(coalesce(name, lit(0)), lit(policy.per_storefront))
        for name in ("in_primary", "in_fallback")
    )
    needs_fallback = primary_count < policy.enough
    fallback_count = when(needs_fallback, fallback_available).otherwise(0)
    return apps.join(available_counts, "app_id", "left").select(
        "app_id",
        "bank",
        primary_count.alias("primary_reviews"),
        needs_fallback.alias("fallback_used"),
        fallback_count.alias("fallback_reviews"),
        (primary_count + fallback_count).alias("collected"),
    )
