"""Jobs that ingest raw app store data into clean review datasets."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, when

from starsift import schemas
from starsift.concurrency import run_concurrently
from starsift.jobs.results import JobResult, frees_scratch, publish_reports
from starsift.operators import cleaning, dumps, quality
from starsift.operators.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    collect_reviews,
    tag_provenance,
)
from starsift.sources import scratch
from starsift.sources.csv_files import write_csv
from starsift.sources.dumps import parse_lines, read_dump_lines
from starsift.sources.tables import read_apps, read_landed, write_by_month, write_table


def ingest_reviews(
    spark: SparkSession,
    landed_path: str,
    apps_path: str,
    output: str,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Select each registered app's latest reviews, clean them and write them as CSV to ``output/reviews``."""
    landed = read_landed(spark, landed_path)
    raw = collect_reviews(landed, read_apps(spark, apps_path), policy)
    order_col = "collection_order"
    deduped = scratch.checkpoint(
        cleaning.first_copies(
            cleaning.select_canonical_columns(raw, order_col), order_col
        )
    )
    clean = cleaning.drop_incomplete(deduped)
    write_csv(
        clean.orderBy(order_col).select(*schemas.CLEAN_COLUMNS), f"{output}/reviews"
    )
    reports = publish_reports(
        spark,
        output,
        cleaning=cleaning.cleaning_audit(deduped),
        reviews_per_bank=clean.groupBy("bank").agg(count("*").alias("reviews")),
        missing_cells=quality.missing_cells(clean, schemas.CLEAN_COLUMNS),
        first_rows=quality.preview(clean, order_col).select(*schemas.CLEAN_COLUMNS),
    )
    return JobResult(clean.select(*schemas.CLEAN_COLUMNS), reports)


@frees_scratch
def backfill_reviews(
    spark: SparkSession,
    landed_path: str,
    apps_path: str,
    output: str,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Clean the full landed history of all storefronts and write it to ``output/reviews``, partitioned by month.

    The ``dropped`` report lists every removed row with its reason.
    """
    landed = read_landed(spark, landed_path)
    reviews = cleaning.select_canonical_columns(
        tag_provenance(landed, read_apps(spark, apps_path), policy)
    )
    deduped = scratch.stage(cleaning.first_copies(reviews))
    clean = cleaning.drop_incomplete(deduped).drop("copies")
    written, reports = run_concurrently(
        spark,
        [
            lambda: write_by_month(
                clean, f"{output}/reviews", "date", sort_by=["bank"]
            ),
            lambda: publish_reports(
                spark, output, dropped=cleaning.dropped_rows(reviews, deduped)
            ),
        ],
    )
    return JobResult(written.drop("month"), reports)


@frees_scratch
def ingest_dumps(
    spark: SparkSession,
    dumps_path: str,
    apps_path: str,
    output: str,
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Parse JSON dumps into typed reviews in ``output/reviews``. A failed request does not block the others.

    The reports list the failed dumps and quarantine every invalid line with its raw text.
    """
    raw = read_dump_lines(spark, dumps_path)
    lines = scratch.stage(
        parse_lines(raw).withColumn("payload", when(~col("is_good"), col("payload")))
    )
    quarantine = lines.filter(~col("is_good")).select(*raw.columns)
    reports = publish_reports(
        spark, output, failed_dumps=dumps.failed_dumps(lines), quarantine=quarantine
    )
    apps = read_apps(spark, apps_path)
    reviews = dumps.dump_reviews(lines, reports["failed_dumps"], apps, policy)
    return JobResult(write_table(reviews, f"{output}/reviews"), reports)
