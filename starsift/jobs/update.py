"""Incremental warehouse updates from newly landed reviews."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starsift.jobs.load import seed_banks
from starsift.jobs.results import JobResult, frees_scratch, publish_reports
from starsift.operators import star_schema
from starsift.operators.cleaning import clean_reviews
from starsift.operators.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    tag_provenance,
)
from starsift.operators.verification import verification_reports
from starsift.sources import scratch
from starsift.sources.resources import load_analyser
from starsift.sources.tables import read_apps, read_landed, ensure_parallelism
from starsift.sources.warehouse import Warehouse


@frees_scratch
def update_warehouse(
    warehouse: Warehouse,
    landed_path: str,
    apps_path: str,
    resources_dir: str,
    fetched_from: date | None = None,
    fetched_before: date | None = None,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Seed new banks, then clean, score and append the fetch period's reviews that are not yet in the fact table.

    Returns the appended rows. Only new reviews are scored, and they are committed atomically, so reruns are idempotent.
    The ``update`` report reconciles the input row count against dropped, existing and appended rows.
    """
    spark = warehouse.spark
    landed = _filter_to_period(
        read_landed(spark, landed_path), fetched_from, fetched_before
    )
    analyser = load_analyser(spark, resources_dir)
    clean = clean_reviews(tag_provenance(landed, read_apps(spark, apps_path), policy))
    seed_banks(warehouse, apps_path)
    with warehouse.transaction():
        resolved = star_schema.with_bank_id(
            star_schema.to_staging_rows(clean, order="ingest_seq"), warehouse.banks
        )
        deduped = scratch.stage(
            star_schema.deduplicate_facts(star_schema.to_fact_rows(resolved, "review"))
        )
        analysed = analyser.analyse(
            ensure_parallelism(
                star_schema.exclude_stored_facts(deduped, warehouse.reviews)
            )
        )
        appended = warehouse.append_reviews(analysed)
    warehouse.publish()
    reports = publish_reports(
        spark,
        f"{warehouse.root}/updates/{fetched_from or 'start'}_{fetched_before or 'end'}",
        update=_count_update_outcomes(landed, deduped, appended),
        verification=lambda: verification_reports(warehouse.banks, warehouse.reviews),
    )
    return JobResult(appended, reports)


def _filter_to_period(
    landed: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    if start:
        landed = landed.filter(col("fetched_at") >= lit(start).cast("timestamp_ntz"))
    if end:
        landed = landed.filter(col("fetched_at") < lit(end).cast("timestamp_ntz"))
    return landed


def _count_update_outcomes(
    landed: DataFrame, deduped: DataFrame, appended: DataFrame
) -> DataFrame:
    num_read, num_deduped = (df.agg(count("*")).scalar() for df in (landed, deduped))
    return appended.agg(count("*").alias("appended")).select(
        num_read.alias("read"),
        (num_read - num_deduped).alias("dropped"),
        (num_deduped - col("appended")).alias("already_held"),
        "appended",
    )
