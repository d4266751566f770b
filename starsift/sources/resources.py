"""Loaders for the ``lexicon``, ``modifiers``, ``stopwords`` and ``nouns`` tables in a resources directory."""

from pyspark.sql import SparkSession

from starsift import schemas
from starsift.operators.analysis import Analyser
from starsift.operators.lemmas import TextCleaner
from starsift.operators.sentiment import SentimentScorer
from starsift.operators.themes import (
    ThemeDictionary,
    built_in_themes,
    themes_from_table,
)
from starsift.sources.tables import read_reference_table, read_table


def load_scorer(spark: SparkSession, resources_dir: str) -> SentimentScorer:
    """Build a sentiment scorer from the ``lexicon`` and ``modifiers`` tables."""
    return SentimentScorer(
        *(read_table(spark, resources_dir, name) for name in ("lexicon", "modifiers"))
    )


def load_themes(spark: SparkSession, path: str | None = None) -> ThemeDictionary:
    """Load a theme dictionary from CSV or Parquet, or return the built-in one if no path is given."""
    return (
        themes_from_table(read_reference_table(spark, path, schemas.THEMES))
        if path
        else built_in_themes()
    )


def load_analyser(
    spark: SparkSession, resources_dir: str, themes_path: str | None = None
) -> Analyser:
    """Build an analyser from the sentiment resources and a theme dictionary."""
    return Analyser(load_scorer(spark, resources_dir), load_themes(spark, themes_path))


def load_cleaner(spark: SparkSession, resources_dir: str) -> TextCleaner:
    """Build a text cleaner from the ``stopwords`` and ``nouns`` tables."""
    return TextCleaner(
        *(read_table(spark, resources_dir, name) for name in ("stopwords", "nouns"))
    )
