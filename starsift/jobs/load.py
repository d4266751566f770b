"""Jobs that load the warehouse. Each commits its changes atomically and keeps the catalog tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from starsift import schemas
from starsift.concurrency import run_concurrently
from starsift.functions.numbers import is_star_rating
from starsift.jobs.results import JobResult, frees_scratch, publish_reports
from starsift.operators import constraints, quality, star_schema
from starsift.operators.ordering import KeyRanges
from starsift.operators.verification import verification_reports
from starsift.sources import csv_files, scratch
from starsift.sources.files import find_first_existing
from starsift.sources.resources import load_analyser
from starsift.sources.tables import empty_table, read_apps, ensure_parallelism
from starsift.sources.warehouse import BANKS, SET_ASIDE, Warehouse


def replace_tables(
    warehouse: Warehouse,
    incoming: DataFrame,
    apps: DataFrame,
    block_on_rating: bool = False,
) -> None:
    """Rebuild and validate the bank dimension and review fact table. Must be called within a transaction."""
    spark = warehouse.spark
    banks, key_ranges = run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                BANKS,
                star_schema.build_new_bank_rows(
                    apps, empty_table(spark, schemas.BANKS)
                ),
            ),
            lambda: KeyRanges(incoming.select("review_id"), "review_id"),
        ],
    )
    checked = star_schema.with_bank_id(incoming, banks).withColumn(
        "reason", star_schema.load_rejection_reason()
    )
    facts = star_schema.to_fact_rows(checked.filter(col("reason").isNull()))
    reviews, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace_reviews(
                key_ranges.number(facts, into="review_id")
            ),
            lambda: warehouse.replace(
                SET_ASIDE, checked.filter(col("reason").isNotNull()).drop("bank_id")
            ),
        ],
    )
    constraints.require_valid_rebuild(banks, reviews, block_on_rating)


@frees_scratch
def refresh_warehouse(
    warehouse: Warehouse,
    apps_path: str,
    analysed_path: str,
    clean_path: str | None = None,
    block_on_rating: bool = False,
    database: str | None = None,
) -> JobResult:
    """Fully refresh the warehouse from the analysed dataset, falling back to the clean dataset if it is missing.

    Reviews with an unknown bank or that violate fact table constraints are quarantined in ``set_aside`` with a reason.
    Ratings outside 1 to 5 are loaded and reported, or fail the load if ``block_on_rating`` is set.
    The new tables are published to the catalog ``database``, which defaults to the one previously published to.
    """
    spark = warehouse.spark
    source_path = find_first_existing(
        spark, [path for path in (analysed_path, clean_path) if path]
    )
    if source_path == analysed_path:
        incoming = csv_files.read_analysed(spark, source_path)
    else:
        clean = csv_files.select_parsed_reviews(
            csv_files.read_clean_records(spark, source_path)
        )
        incoming = star_schema.to_staging_rows(clean, order="record_seq")
    with warehouse.transaction():
        replace_tables(
            warehouse, incoming, read_apps(spark, apps_path), block_on_rating
        )
    warehouse.publish(database)
    reports = publish_reports(
        spark,
        warehouse.root,
        load=_count_load_outcomes(warehouse.reviews, warehouse.set_aside).withColumn(
            "input", lit(source_path)
        ),
        verification=lambda: verification_reports(warehouse.banks, warehouse.reviews),
    )
    return JobResult(warehouse.reviews, reports)


def _count_load_outcomes(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    outcomes = loaded.select("rating").unionByName(
        rejected.select("reason"), allowMissingColumns=True
    )
    reason = col("reason")
    return outcomes.agg(
        count_if(reason.isNull()).alias("loaded"),
        count_if(reason == star_schema.UNKNOWN_BANK).alias("skipped_unknown_bank"),
        count_if(reason != star_schema.UNKNOWN_BANK).alias("set_aside"),
        count_if(~is_star_rating(col("rating"))).alias("ratings_out_of_range"),
    )


def seed_banks(warehouse: Warehouse, apps_path: str) -> JobResult:
    """Insert new banks from the app registry into the dimension. Returns all banks with an ``is_new`` flag."""
    apps = read_apps(warehouse.spark, apps_path)
    warehouse.create_tables()
    with warehouse.transaction():
        existing = warehouse.banks
        added = warehouse.append(BANKS, star_schema.build_new_bank_rows(apps, existing))
    warehouse.publish()
    return JobResult(
        existing.withColumn("is_new", lit(False)).union(
            added.withColumn("is_new", lit(True))
        )
    )


@frees_scratch
def append_new_reviews(warehouse: Warehouse, analysed_path: str) -> JobResult:
    """Append the analysed reviews that are not yet in the fact table and return them."""
    incoming = csv_files.read_analysed(warehouse.spark, analysed_path)
    with warehouse.transaction():
        resolved = star_schema.with_bank_id(incoming, warehouse.banks)
        added = warehouse.append_reviews(
            star_schema.get_new_reviews(
                star_schema.to_fact_rows(resolved), warehouse.reviews
            )
        )
    warehouse.publish()
    skipped_counts = (
        star_schema.get_unknown_bank_rows(resolved)
        .groupBy("bank")
        .agg(count("*").alias("reviews"))
    )
    return JobResult(
        added,
        publish_reports(warehouse.spark, warehouse.root, unknown_banks=skipped_counts),
    )


def merge_review_labels(warehouse: Warehouse, analysed_path: str) -> JobResult:
    """Upsert analysed reviews: update labels on matched rows and insert the rest. Returns each row's ``action``."""
    incoming = csv_files.read_analysed(warehouse.spark, analysed_path)
    with warehouse.transaction():
        facts = star_schema.to_fact_rows(
            star_schema.with_bank_id(incoming, warehouse.banks)
        )
        merged = scratch.stage(star_schema.merge_labels(facts, warehouse.reviews))
        warehouse.replace_reviews(merged)
    warehouse.publish()
    return JobResult(merged)


def complete_analysis(warehouse: Warehouse, resources_dir: str) -> JobResult:
    """Backfill sentiment and themes for unlabelled reviews in the fact table and return the updated rows."""
    spark = warehouse.spark
    is_unlabelled = col("sentiment_label").isNull()
    analyser = load_analyser(spark, resources_dir)
    with warehouse.transaction():
        existing = warehouse.reviews
        warehouse.replace_reviews(existing.filter(~is_unlabelled))
        updated = warehouse.append_reviews(
            analyser.analyse(
                ensure_parallelism(existing.filter(is_unlabelled)), "review_text"
            )
        )
    warehouse.publish()
    old_coverage, new_coverage = (
        quality.sentiment_coverage(facts).withColumn("when", lit(phase))
        for phase, facts in (("before", existing), ("after", warehouse.reviews))
    )
    return JobResult(
        updated,
        publish_reports(
            spark, warehouse.root, sentiment_coverage=old_coverage.union(new_coverage)
        ),
    )
