"""Text preprocessing for keyword extraction: normalise, tokenise, remove stop words and lemmatise nouns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    left,
    length,
    lit,
    struct,
    when,
    zip_with,
)

from starsift.functions.arrays import nested_literal
from starsift.functions.text import normalize_text, tokenize
from starsift.operators.lookup import WordLookup

MIN_WORD_LENGTH = 3
CLEANING_STOP_LIST = "cleaning"

# Maps English plural suffixes to their singular replacements.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

_STOPWORD_SENTINEL = ""


def get_stop_list(stopwords: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct words in the named stop list."""
    return stopwords.filter(col("list_name") == list_name).select("word").distinct()


def build_lemma_table(nouns: DataFrame) -> DataFrame:
    """Build a lookup table from ``word`` to noun ``lemma``, omitting words that are their own lemma.

    Plural forms are generated once from the noun index, which avoids applying the suffix rules to every token
    of every review. Irregular forms override the rules. The shortest candidate lemma is chosen, including the
    word itself if it is a noun. Ties prefer the word itself, then alphabetical order.
    """
    lemma, word = col("lemma"), col("word")
    suffixes = explode(nested_literal(PLURAL_ENDINGS, "MAP<STRING, STRING>")).alias(
        "plural", "singular"
    )
    stem = left(lemma, length(lemma) - length("singular"))
    rule_matches = nouns.select(lemma, suffixes).filter(lemma.endswith(col("singular")))
    candidates = (
        rule_matches.select(
            concat(stem, "plural").alias("word"), lemma, lit("rule").alias("origin")
        )
        .union(nouns.select(explode("irregular_forms"), lemma, lit("irregular")))
        .union(nouns.select(lemma, lemma, lit("itself")))
    )

    def select_best(origin: str) -> Column:
        sort_key = struct(
            length(lemma).alias("length"), (lemma != word).alias("differs"), lemma
        )
        return F.min(when(col("origin") == origin, sort_key))

    best_candidate = least(
        select_best("itself"), coalesce(select_best("irregular"), select_best("rule"))
    )
    return (
        candidates.groupBy(word)
        .agg(best_candidate["lemma"].alias("lemma"))
        .filter(lemma != word)
    )


class TextCleaner:
    """Normalises, removes stop words and lemmatises: ``The transfers are SLOW!!`` becomes ``transfer slow``."""

    def __init__(self, stopwords: DataFrame, nouns: DataFrame):
        stop_entries = get_stop_list(stopwords, CLEANING_STOP_LIST).withColumn(
            "lemma", lit(_STOPWORD_SENTINEL)
        )
        # The empty-string sentinel sorts first, so a stop word is removed even if it also has a lemma.
        self._rewrites = WordLookup(
            build_lemma_table(nouns)
            .union(stop_entries)
            .groupBy("word")
            .agg(F.min("lemma"))
        )

    def clean(
        self, df: DataFrame, text: str = "review", into: str = "cleaned_review"
    ) -> DataFrame:
        """Add a column with the space-separated lemmas of ``text``, in order. Null text yields an empty string."""

        def build_cleaned_text(words: Column, lemmas: Column) -> Column:
            lemmatized = zip_with(
                lemmas, words, lambda lemma, word: coalesce(lemma, word)
            )
            return concat_ws(" ", array_remove(lemmatized, _STOPWORD_SENTINEL))

        words = tokenize(normalize_text(col(text)), MIN_WORD_LENGTH)
        return self._rewrites.apply(df, words, into, build_cleaned_text)
