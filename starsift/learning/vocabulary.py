"""Size-limited vocabularies for models that store a parameter per word."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    desc,
    explode,
    size,
)

from starsift.operators.lookup import WordLookup
from starsift.sources import scratch

_MAX_VOCABULARY_SIZE = 2**31 - 1


def common_words(
    documents: DataFrame, vocab_size: int, min_doc_freq: int = 1
) -> DataFrame:
    """Return the top ``vocab_size`` words by document frequency, breaking ties lexicographically."""
    doc_freqs = (
        documents.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        doc_freqs.filter(col("count") >= min_doc_freq)
        .orderBy(desc("count"), "word")
        .limit(vocab_size)
    )
    return scratch.checkpoint(top_words.select("word"))


def filter_to_vocabulary(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Remove out-of-vocabulary tokens from ``words`` and drop documents left empty."""
    lookup = WordLookup(vocabulary.select("word", "word"))
    filtered = lookup.apply(
        documents, col("words"), "words", lambda _, matches: array_compact(matches)
    )
    return filtered.filter(size("words") > 0)


def build_count_vectorizer(vocabulary: DataFrame) -> CountVectorizerModel:
    """Build a model that converts ``words`` to ``features``, a term count vector over the vocabulary."""
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_MAX_VOCABULARY_SIZE
    )
    return vectorizer.fit(vocabulary.select(array("word").alias("words")))
