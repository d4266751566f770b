"""Expand a theme dictionary with words that co-occur with its keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    max_by,
    struct,
)

from starsift.functions.text import extract_words
from starsift.operators.lookup import WordLookup
from starsift.operators.themes import ThemeDictionary, top_theme
from starsift.sources import scratch
from starsift.sources.tables import empty_table

_LEARNED_SCHEMA = "word STRING, theme STRING, learned_round INT, support BIGINT"
_EVIDENCE_SCHEMA = "word STRING, priority INT, theme STRING, reviews BIGINT"


def expand_dictionary(
    df: DataFrame,
    dictionary: ThemeDictionary,
    text_col: str = "review",
    max_iterations: int = 5,
    min_reviews: int = 5,
) -> DataFrame:
    """Iteratively learn keywords from reviews that have a theme and use them to assign themes to more reviews.

    A word is learned once it appears in at least ``min_reviews`` assigned reviews and a majority of them
    share a theme. Assignments are final, so each iteration counts only newly assigned reviews and scans
    only unassigned ones. Returns each learned word with its theme, the iteration that learned it, and its
    ``support`` at that point.
    """
    matched = dictionary.with_hits(df.select(text_col).dropna(), text_col)
    words = array_distinct(extract_words(col(text_col), min_length=3)).alias("words")
    reviews = matched.select(words, top_theme(col("hits")).alias("winner"))
    learned = empty_table(df.sparkSession, _LEARNED_SCHEMA)
    evidence = empty_table(df.sparkSession, _EVIDENCE_SCHEMA)

    for iteration in range(1, max_iterations + 1):
        reviews = scratch.checkpoint(reviews)
        evidence = scratch.checkpoint(
            _add_evidence(evidence, reviews).join(learned, "word", "left_anti")
        )
        new_words = scratch.checkpoint(_select_supported_words(evidence, min_reviews))
        if new_words.isEmpty():
            break
        learned = learned.union(
            new_words.select("word", "vote.theme", lit(iteration), "support")
        )
        if iteration < max_iterations:
            unassigned = reviews.filter(col("winner").isNull()).select("words")
            vote_lookup = WordLookup(new_words.select("word", "vote"))
            reviews = vote_lookup.apply(
                unassigned, col("words"), "winner", _select_theme_by_votes
            )
    return learned


def _add_evidence(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    assigned = reviews.filter(col("winner").isNotNull())
    new_evidence = assigned.select(
        explode("words"), "winner.priority", "winner.theme", lit(1)
    )
    return (
        evidence.union(new_evidence)
        .groupBy("word", "priority", "theme")
        .agg(F.sum("reviews").alias("reviews"))
    )


def _select_supported_words(evidence: DataFrame, min_reviews: int) -> DataFrame:
    per_word = evidence.groupBy("word").agg(
        max_by(struct("priority", "theme"), "reviews").alias("vote"),
        F.max("reviews").alias("support"),
        F.sum("reviews").alias("holders"),
    )
    return per_word.filter(
        (col("holders") >= min_reviews) & (col("support") * 2 > col("holders"))
    )


def _select_theme_by_votes(_: Column, votes: Column) -> Column:
    return top_theme(array_compact(votes))
