"""Text analysis queries on the landed reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from starsift.functions.numbers import is_low_rating
from starsift.operators import sentiment, sketches, themes
from starsift.operators.collection import current_reviews, with_bank
from starsift.operators.theme_growth import expand_dictionary
from starsift.sources.resources import load_cleaner, load_scorer
from starsift.sources.tables import read_table, ensure_parallelism


def _read_texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "landed_reviews").select(*columns, "content")
    )


def _read_bank_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = current_reviews(
        read_table(spark, data_dir, "landed_reviews"), "app_id", "content"
    )
    return with_bank(
        reviews.dropna(subset="content"), read_table(spark, data_dir, "apps")
    )


def _load_custom_themes(spark: SparkSession, data_dir: str) -> themes.ThemeDictionary:
    return themes.themes_from_table(read_table(spark, data_dir, "themes"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and tokenise each review, remove stop words and lemmatise the remaining tokens."""
    return (
        load_cleaner(spark, data_dir)
        .clean(_read_texts(spark, data_dir, "ingest_seq"), "content")
        .drop("content")
    )


def sentiment_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's sentiment features: tokens, all-caps token count and punctuation emphasis."""
    features = sentiment.with_sentiment_features(
        _read_texts(spark, data_dir, "ingest_seq"), "content"
    )
    return features.select(
        "ingest_seq", concat_ws(" ", "tokens").alias("tokens"), "shouted", "emphasis"
    )


def sentiment_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's opinion words with valences adjusted for capitals, boosters, negation and idioms."""
    return (
        load_scorer(spark, data_dir)
        .explain(_read_texts(spark, data_dir, "ingest_seq"), "content")
        .drop("token")
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's rule-based sentiment score (-1 to 1) and label."""
    return (
        load_scorer(spark, data_dir)
        .score(_read_texts(spark, data_dir, "ingest_seq"), "content")
        .drop("content")
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sentiment lexicon's coverage of reviews and words per app and language."""
    texts = _read_texts(spark, data_dir, "app_id", "lang")
    lexicon = read_table(spark, data_dir, "lexicon")
    return sentiment.compute_lexicon_coverage(
        texts, lexicon, "app_id", "lang", text="content"
    )


def assign_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review a theme using both the full and core versions of the built-in dictionary."""
    return themes.assign_built_in_themes(
        _read_texts(spark, data_dir, "ingest_seq"), "content"
    ).drop("content")


def theme_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all custom themes matching each review, with match counts and the top-ranked theme."""
    return themes.compute_theme_scores(
        _read_texts(spark, data_dir, "ingest_seq"),
        _load_custom_themes(spark, data_dir),
        "content",
    )


def theme_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and whole-word matches for each keyword in the custom dictionary."""
    return themes.audit_keywords(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "themes"), "content"
    )


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes that co-occur in the same review, per bank."""
    return themes.theme_cooccurrence(
        _read_bank_texts(spark, data_dir),
        _load_custom_themes(spark, data_dir),
        "content",
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clause-level sentiment per bank and theme."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return sentiment.aspect_sentiment(
        _read_bank_texts(spark, data_dir),
        _load_custom_themes(spark, data_dir),
        lexicon,
        "content",
    )


def theme_keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords for the custom dictionary from reviews that match its existing keywords."""
    return expand_dictionary(
        _read_texts(spark, data_dir), _load_custom_themes(spark, data_dir), "content"
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams that account for at least 0.1% of all trigrams in low-rated reviews."""
    return sketches.find_frequent_phrases(
        _read_texts(spark, data_dir, "score").filter(is_low_rating(col("score"))),
        "content",
    )
