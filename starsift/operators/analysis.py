"""Review analysis shared by the batch, streaming and warehouse jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from starsift.operators.sentiment import SentimentScorer
from starsift.operators.themes import ThemeDictionary


@dataclass(frozen=True)
class Analyser:
    """Scores sentiment and assigns a theme, both from the raw text."""

    scorer: SentimentScorer
    themes: ThemeDictionary

    def analyse(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add or replace ``sentiment_score``, ``sentiment_label`` and ``identified_theme``."""
        return self.themes.assign(self.scorer.score(df, text_col), text_col)


def compare_with_raters(reviews: DataFrame, analyser: Analyser) -> DataFrame:
    """Build a confusion matrix of the raters' sentiment labels and themes against the analyser's predictions.

    ``share`` is each pair's fraction of the reviews with that ``rated`` value. Where ``computed`` matches, this
    is the analyser's recall; the other rows show misclassifications to fix in the lexicon or theme dictionary.
    """
    dimensions = ("sentiment_label", "identified_theme")
    labelled = reviews.dropna(subset="review").select(
        "review", struct(*dimensions).alias("given")
    )
    label_pairs = (
        struct(
            lit(name).alias("dimension"),
            col("given")[name].alias("rated"),
            col(name).alias("computed"),
        )
        for name in dimensions
    )
    compared = (
        analyser.analyse(labelled)
        .select(inline(array(*label_pairs)))
        .dropna(subset="rated")
    )
    counts = compared.groupBy("dimension", "rated", "computed").agg(
        count("*").alias("reviews")
    )
    class_total = F.sum("reviews").over(Window.partitionBy("dimension", "rated"))
    return counts.withColumn("share", col("reviews") / class_total)
