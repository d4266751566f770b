"""Jobs that train models, run inference and evaluate on held-out reviews."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from starsift.concurrency import run_concurrently
from starsift.functions.dates import timestamp_to_date
from starsift.functions.numbers import STAR_RATINGS, is_star_rating
from starsift.functions.sentiment import LABELS
from starsift.jobs.results import JobResult, frees_scratch, publish_reports
from starsift.learning import clusters, evaluation
from starsift.learning.classifier import TextClassifier
from starsift.learning.lexicon import learn_lexicon
from starsift.learning.pretrained import PretrainedModel
from starsift.operators.collection import current_reviews
from starsift.operators.keywords import tokenize_documents
from starsift.operators.themes import BUILT_IN_THEMES, GENERAL
from starsift.sources import scratch
from starsift.sources.csv_files import read_analysed
from starsift.sources.resources import load_scorer
from starsift.sources.tables import (
    read_landed,
    read_table,
    ensure_parallelism,
    write_table,
)

# Reviews on or after this date are held out, so models are evaluated on data newer than their training set.
HOLDOUT_START_DATE = date(2025, 7, 1)


@dataclass(frozen=True)
class ClassificationTarget:
    """The label column, valid classes and prediction column for a classifier."""

    label: str
    classes: Sequence[str]
    prediction: str


SENTIMENT = ClassificationTarget("sentiment_label", LABELS, "predicted_label")
THEME = ClassificationTarget("identified_theme", BUILT_IN_THEMES, "predicted_theme")


def train_classifier(
    spark: SparkSession,
    analysed_path: str,
    output: str,
    target: ClassificationTarget,
    held_out_from: date = HOLDOUT_START_DATE,
) -> JobResult:
    """Train on reviews before ``held_out_from``, save the model to ``output/model`` and evaluate on the holdout set."""
    reviews = ensure_parallelism(read_analysed(spark, analysed_path))
    training, holdout = evaluation.split_by_date(
        reviews, target.label, target.classes, held_out_from
    )
    model = TextClassifier.fit(training, target.label, target.classes)

    def evaluate() -> JobResult:
        predicted = model.predict(holdout, target.prediction).select(
            "review_id", target.label, target.prediction
        )
        predictions = write_table(predicted, f"{output}/predictions")
        confusion = scratch.checkpoint(
            evaluation.confusion_counts(predictions, target.label, target.prediction)
        )
        reports = publish_reports(
            spark,
            output,
            accuracy=evaluation.accuracy(confusion),
            confusion=confusion,
            precision_and_recall=evaluation.precision_and_recall(confusion),
        )
        return JobResult(predictions, reports)

    result, _ = run_concurrently(
        spark, [evaluate, lambda: model.save(f"{output}/model")]
    )
    return result


def apply_classifier(
    spark: SparkSession, analysed_path: str, model_path: str, output: str
) -> JobResult:
    """Classify every review with a saved model and write the results to ``output/predictions``."""
    predicted = TextClassifier.load(model_path).predict(
        ensure_parallelism(read_analysed(spark, analysed_path)), "predicted"
    )
    return JobResult(
        write_table(predicted.select("review_id", "predicted"), f"{output}/predictions")
    )


def impute_ratings(
    spark: SparkSession,
    landed_path: str,
    output: str,
    held_out_from: date = HOLDOUT_START_DATE,
) -> JobResult:
    """Train on rated reviews before ``held_out_from`` and predict ratings for all other reviews with text."""
    latest = current_reviews(
        read_landed(spark, landed_path), "record_id", "content", "score", "posted_at"
    )
    rating = when(is_star_rating(col("score")), col("score"))
    is_train = coalesce(
        rating.isNotNull() & (timestamp_to_date(col("posted_at")) < lit(held_out_from)),
        lit(False),
    )
    reviews = scratch.checkpoint(
        latest.dropna(subset="content").select(
            "record_id", "content", rating.alias("rating"), is_train.alias("trains")
        )
    )
    training = reviews.filter("trains")
    to_predict = reviews.filter(~col("trains"))
    model = TextClassifier.fit(
        training, "rating", [str(stars) for stars in STAR_RATINGS], "content"
    )
    predicted = model.predict_mean(to_predict, "predicted_rating", "content")
    predictions = write_table(
        predicted.select("record_id", "rating", "predicted_rating"),
        f"{output}/predictions",
    )
    rmse = evaluation.rating_rmse(
        predictions, baseline=training.agg(avg("rating")).first()[0]
    )
    return JobResult(predictions, publish_reports(spark, output, errors=rmse))


@frees_scratch
def write_learned_lexicon(
    spark: SparkSession, analysed_path: str, output: str
) -> JobResult:
    """Fit per-word sentiment weights on the scored reviews and write them to ``output/lexicon``."""
    return JobResult(
        write_table(
            learn_lexicon(ensure_parallelism(read_analysed(spark, analysed_path))),
            f"{output}/lexicon",
        )
    )


def cluster_general_reviews(
    spark: SparkSession, analysed_path: str, resources_dir: str, output: str
) -> JobResult:
    """Cluster the reviews that matched no theme and report each cluster's size and top words."""
    general = read_analysed(spark, analysed_path).filter(
        col("identified_theme") == GENERAL
    )
    documents = tokenize_documents(
        general.select("review_id", "review"),
        read_table(spark, resources_dir, "stopwords"),
    )
    clustered = write_table(
        clusters.cluster_documents(documents), f"{output}/assignments"
    )
    reports = publish_reports(
        spark, output, clusters=clusters.describe_clusters(clustered)
    )
    return JobResult(clustered.select("review_id", "cluster"), reports)


def score_with_pretrained(
    spark: SparkSession,
    landed_path: str,
    model_dir: str,
    resources_dir: str,
    output: str,
) -> JobResult:
    """Score every landed review with both a pretrained ONNX model and the lexicon, writing to ``output/scores``.

    The reports measure agreement between the two, to help decide whether the model is worth its cost.
    """
    texts = read_landed(spark, landed_path).select("ingest_seq", "content")
    scored = load_scorer(spark, resources_dir).score(
        PretrainedModel(model_dir).score(texts, "content"), "content"
    )
    compared = scored.drop("content").withColumn(
        "labels_agree", col("model_label") == col("sentiment_label")
    )
    scores = write_table(compared, f"{output}/scores")
    agreement = scores.agg(
        avg(col("labels_agree").cast("int")).alias("share_of_equal_labels"),
        avg(F.abs(col("model_score") - col("sentiment_score"))).alias("mean_score_gap"),
    )
    label_pairs = scores.groupBy("sentiment_label", "model_label").agg(
        count("*").alias("reviews")
    )
    return JobResult(
        scores,
        publish_reports(spark, output, agreement=agreement, label_pairs=label_pairs),
    )
