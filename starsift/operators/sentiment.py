"""Lexicon-based sentiment scoring of reviews, using opinion words and their modifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    substring_index,
    when,
)

from starsift.functions import sentiment as rules
from starsift.functions.text import clauses, extract_words
from starsift.operators.lookup import WordLookup
from starsift.operators.themes import ThemeDictionary


def _build_dictionary_entries(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Build one entry per word in the schema the scoring rules expect. Phrases are keyed by their first word."""
    phrase, weight = col("phrase"), col("weight")
    opinions = lexicon.select("token", lit("opinion"), "valence")
    all_terms = modifiers.select(phrase, "kind", weight).union(opinions)

    def is_word(kind: str) -> Column:
        return (col("kind") == kind) & ~phrase.contains(" ")

    def is_phrase(kind: str) -> Column:
        return (col("kind") == kind) & phrase.contains(" ")

    def null_if_empty(items: Column) -> Column:
        return when(size(items) > 0, items)

    idioms = collect_set(when(is_phrase("idiom"), struct(phrase, weight)))
    entry = struct(
        F.max(when(is_word("opinion"), weight)).alias("valence"),
        F.max(when(is_word("booster"), weight)).alias("boost"),
        F.max(when(is_word("negator"), True)).alias("negates"),
        map_from_entries(null_if_empty(idioms)).alias("idioms"),
        null_if_empty(collect_set(when(is_phrase("booster"), phrase))).alias("hedges"),
    )
    return all_terms.groupBy(substring_index(phrase, " ", 1)).agg(entry)


class SentimentScorer:
    """Scores raw text from -1 to 1. An instance can be reused across DataFrames and micro-batches."""

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame,
        threshold: float = rules.LABEL_THRESHOLD,
    ):
        self._entries = WordLookup(_build_dictionary_entries(lexicon, modifiers))
        self._threshold = threshold

    def score(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Add or replace ``sentiment_score`` and ``sentiment_label``. Null text scores 0 and is labelled neutral."""
        tokens = rules.sentiment_tokens(col(text))

        def compute_score(bound_tokens: Column, entries: Column) -> Column:
            return rules.compound_score(
                rules.total_valence(bound_tokens, entries), col(text)
            )

        scored = self._entries.apply(
            df, tokens, "sentiment_score", compute_score, ignore_case=True
        )
        label = rules.sentiment_label(col("sentiment_score"), self._threshold)
        return scored.withColumn("sentiment_label", label)

    def explain(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Return one row per opinion word, replacing the text column with ``token``, ``position`` and ``valence``."""
        tokens = rules.sentiment_tokens(col(text))
        with_opinions = self._entries.apply(
            df, tokens, "opinions", rules.opinion_words, ignore_case=True
        )
        return with_opinions.select(
            *(name for name in df.columns if name != text), inline("opinions")
        )


def with_sentiment_features(df: DataFrame, text: str = "review") -> DataFrame:
    """Add the scoring features: ``tokens``, ``shouted`` (the all-caps token count) and ``emphasis``."""
    tokenized = df.withColumn("tokens", rules.sentiment_tokens(col(text)))
    return tokenized.withColumns(
        {
            "shouted": rules.count_all_caps_tokens(col("tokens")),
            "emphasis": rules.emphasis(col(text)),
        }
    )


def compute_lexicon_coverage(
    df: DataFrame, lexicon: DataFrame, *keys: str, text: str = "review"
) -> DataFrame:
    """Count the reviews and words covered by the lexicon per group. Uncovered reviews always score as neutral."""

    def count_matches(words: Column, valences: Column) -> Column:
        unknown_words = F.filter(words, lambda _, i: valences[i].isNull())
        known_count = size(F.filter(valences, lambda valence: valence.isNotNull()))
        return struct(
            size(words).alias("words"),
            known_count.alias("known"),
            unknown_words.alias("unknown"),
        )

    lookup = WordLookup(lexicon.select("token", "valence"))
    per_review = lookup.apply(
        df.select(*keys, text), extract_words(col(text)), "tally", count_matches
    )
    # Emit an extra null-word row per review for the review-level counts, so the text is scanned only once.
    word = explode(array_append("tally.unknown", lit(None).cast("string"))).alias(
        "word"
    )
    is_review_row = col("word").isNull()
    per_word = (
        per_review.select(*keys, "tally.words", "tally.known", word)
        .groupBy(*keys, "word")
        .agg(
            count_if(is_review_row).alias("reviews"),
            count_if(is_review_row & (col("known") > 0)).alias("covered_reviews"),
            F.sum(when(is_review_row, col("words"))).alias("words"),
            F.sum(when(is_review_row, col("known"))).alias("known_words"),
        )
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("reviews", "covered_reviews", "words", "known_words")
    )
    per_group = per_word.groupBy(*keys).agg(*sums, count("word").alias("unknown_types"))
    return per_group.withColumn(
        "covered_share", col("covered_reviews") / col("reviews")
    )


def aspect_sentiment(
    reviews: DataFrame,
    themes: ThemeDictionary,
    lexicon: DataFrame,
    text: str = "review",
) -> DataFrame:
    """Aggregate clause-level sentiment by bank and theme, so a review can have both positive and negative mentions."""

    def sum_valences(_: Column, valences: Column) -> Column:
        return aggregate(
            valences, lit(0.0), lambda acc, valence: acc + coalesce(valence, lit(0.0))
        )

    review_clauses = reviews.select(
        "bank", explode(clauses(col(text))).alias("clause")
    ).filter(col("clause") != "")
    matched_clauses = themes.with_hits(review_clauses, "clause").filter(
        size("hits") > 0
    )
    lookup = WordLookup(lexicon.select("token", "valence"))
    scored_clauses = lookup.apply(
        matched_clauses, extract_words(col("clause")), "valence", sum_valences
    )
    mentions = scored_clauses.select(
        "bank", "valence", explode(array_distinct("hits.theme")).alias("theme")
    )
    return mentions.groupBy("bank", "theme").agg(
        count("*").alias("mentions"),
        count_if(col("valence") > rules.EPSILON).alias("positive"),
        count_if(col("valence") < -rules.EPSILON).alias("negative"),
        avg("valence").alias("mean_valence"),
    )
