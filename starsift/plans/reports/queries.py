"""Reporting queries on the analysed reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import insights
from starsift.operators import agreement, bias, findings, quality, reports, sketches
from starsift.operators.analysis import compare_with_raters
from starsift.sources.resources import load_analyser
from starsift.sources.scratch import new_temp_folder
from starsift.sources.tables import read_table, ensure_parallelism, table_path


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_reviews")


def insights_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bank summary and all chart data, and return the summary."""
    analysed_path = table_path(data_dir, "labelled_reviews")
    return insights.build_insights(
        spark, [analysed_path], data_dir, new_temp_folder(spark, "insights")
    ).rows


def bank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each bank's scores and most discussed themes without publishing any output."""
    return reports.bank_summary(_reviews(spark, data_dir))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dataset's size, missing values and sentiment coverage."""
    return quality.measure_completeness(
        _reviews(spark, data_dir), ["review", "rating", "review_date", "bank", "source"]
    )


def bank_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by review volume and by mean rating."""
    return reports.rank_banks(_reviews(spark, data_dir))


def label_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall distributions of sentiment labels and themes."""
    return reports.compute_label_distributions(_reviews(spark, data_dir))


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per star rating, to check that scores increase with ratings."""
    return reports.mean_sentiment(_reviews(spark, data_dir), "rating")


def sentiment_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment and scored review count per bank."""
    return reports.mean_sentiment(_reviews(spark, data_dir), "bank")


def theme_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosstab with one row per bank and one column per theme."""
    return reports.theme_crosstab(_reviews(spark, data_dir))


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosstab with one row per bank and one column per sentiment label."""
    return reports.build_sentiment_crosstab(_reviews(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment counts and percentages per bank, with offsets for a stacked bar chart."""
    return reports.sentiment_share(_reviews(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each bank's ratings: exact quartiles, whiskers and outliers."""
    return reports.rating_box_stats(_reviews(spark, data_dir))


def theme_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each bank's themes by review count."""
    return reports.theme_frequency(_reviews(spark, data_dir))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-by-bank grid of mean sentiment for the trend chart."""
    return reports.monthly_sentiment(_reviews(spark, data_dir))


def sentiment_trend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentiment trend to CSV with one column per bank, and return the values read back."""
    analysed_path = table_path(data_dir, "labelled_reviews")
    return insights.export_sentiment_trend(
        spark, analysed_path, new_temp_folder(spark, "trend")
    ).rows


def bank_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bank's insight card, including its three most frequent themes."""
    return reports.bank_insights(_reviews(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume, rating and sentiment by bank, month and theme, including all subtotals."""
    analysed_path = table_path(data_dir, "labelled_reviews")
    return insights.build_dashboard_cube(
        spark, analysed_path, new_temp_folder(spark, "dashboard")
    ).rows


def drivers_and_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top two satisfaction drivers and top two pain points by theme frequency."""
    return findings.drivers_and_pain_points(_reviews(spark, data_dir))


def evidence_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most negative distinct reviews per bank and theme."""
    return findings.evidence_reviews(_reviews(spark, data_dir))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement and contradictions between sentiment scores and star ratings per bank."""
    return agreement.rating_sentiment_agreement(_reviews(spark, data_dir))


def sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the label threshold affects the sentiment distribution and its agreement with ratings."""
    return agreement.threshold_sweep(_reviews(spark, data_dir))


def theme_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to show which themes are over-represented at each star rating."""
    return findings.theme_rating_lift(_reviews(spark, data_dir))


def peer_theme_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's share of negative reviews per theme with that of all other banks."""
    return findings.peer_theme_gap(_reviews(spark, data_dir))


def volume_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by share of positive reviews, adjusted for differences in review volume."""
    return findings.volume_adjusted_ranking(_reviews(spark, data_dir))


def theme_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month trends in each theme's share and sentiment per bank."""
    return findings.theme_monthly_trend(_reviews(spark, data_dir))


def channel_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how using a single channel, such as one app store, biases each bank's rating and sentiment."""
    return bias.channel_bias(_reviews(spark, data_dir))


def analysis_against_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based sentiment labels and dictionary themes with those assigned by raters."""
    return compare_with_raters(
        ensure_parallelism(_reviews(spark, data_dir)), load_analyser(spark, data_dir)
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment score percentiles per bank and theme."""
    return sketches.estimate_sentiment_quantiles(_reviews(spark, data_dir))


def balanced_bank_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 500 reviews per bank for cross-bank comparison."""
    return bias.balanced_bank_sample(_reviews(spark, data_dir))
