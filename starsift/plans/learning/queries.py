"""Queries whose results come from a model fitted to the reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import learn
from starsift.learning import neighbours
from starsift.learning.topics import topic_shares
from starsift.operators.keywords import build_cleaned_documents
from starsift.sources.resources import load_cleaner
from starsift.sources.scratch import new_temp_folder
from starsift.sources.tables import read_table, ensure_parallelism, table_path


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reviews and return the actual and predicted sentiment labels of later ones."""
    reviews_path = table_path(data_dir, "labelled_reviews")
    return learn.train_classifier(
        spark, reviews_path, new_temp_folder(spark, "classifier"), learn.SENTIMENT
    ).rows


def theme_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier reviews and return the actual and predicted themes of later ones."""
    reviews_path = table_path(data_dir, "labelled_reviews")
    return learn.train_classifier(
        spark, reviews_path, new_temp_folder(spark, "classifier"), learn.THEME
    ).rows


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from text for reviews that are unrated or fall after the training period."""
    return learn.impute_ratings(
        spark, table_path(data_dir, "landed_reviews"), new_temp_folder(spark, "ratings")
    ).rows


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one sentiment weight per word to the raters' scores."""
    reviews_path = table_path(data_dir, "labelled_reviews")
    return learn.write_learned_lexicon(
        spark, reviews_path, new_temp_folder(spark, "lexicon")
    ).rows


def general_review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviews with the General theme into eight clusters based on their text."""
    reviews_path = table_path(data_dir, "labelled_reviews")
    return learn.cluster_general_reviews(
        spark, reviews_path, data_dir, new_temp_folder(spark, "clusters")
    ).rows


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the cleaned reviews and return each topic's top words and share per bank."""
    cleaned = load_cleaner(spark, data_dir).clean(
        ensure_parallelism(read_table(spark, data_dir, "labelled_reviews"))
    )
    return topic_shares(
        build_cleaned_documents(cleaned, read_table(spark, data_dir, "stopwords"))
    )


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms, variants and misspellings for each keyword in the custom theme dictionary."""
    texts = ensure_parallelism(
        read_table(spark, data_dir, "landed_reviews").select("content")
    )
    return neighbours.keyword_neighbours(
        texts, read_table(spark, data_dir, "themes"), "content"
    )
