"""Jobs that aggregate the analysed dataset into tables for reports and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.concurrency import run_concurrently
from starsift.functions.numbers import snap_to_zero
from starsift.jobs.results import JobResult, frees_scratch, publish_reports
from starsift.operators import reports
from starsift.operators.keywords import extract_raw_text_keywords
from starsift.operators.totals import pre_aggregate
from starsift.sources import scratch, wide_csv
from starsift.sources.csv_files import read_analysed
from starsift.sources.files import find_first_existing
from starsift.sources.tables import read_table, ensure_parallelism, write_table


@frees_scratch
def build_insights(
    spark: SparkSession,
    analysed_paths: str | Sequence[str],
    resources_dir: str,
    output: str,
    bank: str | None = None,
) -> JobResult:
    """Publish the bank summary and chart data from the first existing path in ``analysed_paths``.

    Covers all banks unless ``bank`` is given. All reports except keywords share a single scan of the reviews.
    """
    analysed = read_analysed(spark, find_first_existing(spark, analysed_paths))
    if bank is not None:
        analysed = analysed.filter(col("bank") == bank)

    def extract_keywords() -> DataFrame:
        return extract_raw_text_keywords(
            ensure_parallelism(analysed), read_table(spark, resources_dir, "stopwords")
        )

    def publish_metrics() -> dict[str, DataFrame]:
        aggregates = scratch.checkpoint(pre_aggregate(analysed))
        return publish_reports(
            spark,
            output,
            monthly_sentiment=lambda: reports.monthly_sentiment(aggregates),
            sentiment_share=reports.sentiment_share(aggregates),
            rating_box_stats=reports.rating_box_stats(aggregates),
            rating_by_bank=reports.mean_rating_by_bank(aggregates),
            theme_frequency=reports.theme_frequency(aggregates),
            bank_insights=reports.bank_insights(aggregates),
            bank_summary=reports.bank_summary(aggregates),
        )

    metrics, keywords = run_concurrently(
        spark,
        [
            publish_metrics,
            lambda: publish_reports(spark, output, keywords=extract_keywords),
        ],
    )
    return JobResult(metrics["bank_summary"], keywords | metrics)


def export_sentiment_trend(
    spark: SparkSession, analysed_path: str, output: str
) -> JobResult:
    """Write mean sentiment to ``output/trend`` as a pivoted CSV with one row per month and one column per bank.

    Returns the values read back from the CSV.
    """
    trend = reports.monthly_sentiment(read_analysed(spark, analysed_path))
    wide_csv.write_trend(
        trend.withColumn("avg_sentiment", snap_to_zero(col("avg_sentiment"))),
        f"{output}/trend",
    )
    return JobResult(wide_csv.read_trend(spark, f"{output}/trend"))


@frees_scratch
def build_dashboard_cube(
    spark: SparkSession, analysed_path: str, output: str
) -> JobResult:
    """Write a cube over bank, month and theme, including all subtotals, to ``output/cube``."""
    return JobResult(
        write_table(
            reports.dashboard_cube(read_analysed(spark, analysed_path)),
            f"{output}/cube",
        )
    )
