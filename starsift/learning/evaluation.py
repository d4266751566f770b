"""Model evaluation on held-out reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from starsift.operators.totals import review_day


def split_by_date(
    reviews: DataFrame, label_col: str, classes: Sequence[str], held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training and holdout sets, keeping only those with a date, text and a label in ``classes``."""
    eligible = reviews.filter(col("review").isNotNull() & col(label_col).isin(*classes))
    is_train = review_day(reviews) < lit(held_out_from)
    return eligible.filter(is_train), eligible.filter(~is_train)


def confusion_counts(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the confusion matrix as review counts per ``actual`` and ``predicted`` class."""
    grouped = predictions.groupBy(
        col(label_col).alias("actual"), col(prediction_col).alias("predicted")
    )
    return grouped.agg(count("*").alias("reviews"))


def _with_correct_count(confusion: DataFrame) -> DataFrame:
    return confusion.withColumn(
        "right", when(col("actual") == col("predicted"), col("reviews")).otherwise(0)
    )


def accuracy(confusion: DataFrame) -> DataFrame:
    """Compute overall accuracy from confusion matrix counts."""
    correct_ratio = F.sum("right") / F.sum("reviews")
    return _with_correct_count(confusion).agg(
        F.sum("reviews").alias("reviews"), correct_ratio.alias("accuracy")
    )


def precision_and_recall(confusion: DataFrame) -> DataFrame:
    """Compute per-class precision (null if the class is never predicted) and recall (null if it never occurs)."""

    def correct_ratio(side: str) -> Column:
        correct, total = (
            F.sum(when(col("side") == side, col(name))) for name in ("right", "reviews")
        )
        return correct / total

    unpivoted = _with_correct_count(confusion).unpivot(
        ["reviews", "right"], ["actual", "predicted"], "side", "category"
    )
    return unpivoted.groupBy("category").agg(
        correct_ratio("predicted").alias("precision"),
        correct_ratio("actual").alias("recall"),
    )


def rating_rmse(predictions: DataFrame, baseline: float | None) -> DataFrame:
    """Compute the RMSE of ``predicted_rating`` and of a constant ``baseline`` prediction."""
    estimates = {"model_rmse": col("predicted_rating"), "baseline_rmse": lit(baseline)}
    rmse_cols = (
        sqrt(avg((col("rating") - estimate) ** 2)).alias(name)
        for name, estimate in estimates.items()
    )
    return predictions.agg(count("rating").alias("rated_reviews"), *rmse_cols)
