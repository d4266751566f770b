"""Unsupervised topic modelling with a mixture of unigrams fitted by EM (Nigam et al., 2000).

The model assumes one topic per document, which suits short reviews. It is stored as a DataFrame with one row per
word, and every pass reads all documents, so there is no vocabulary limit or sampling.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from starsift.functions.arrays import let, with_column_once
from starsift.operators.groups import top_per_group
from starsift.operators.lookup import TokenizedRows, WordLookup
from starsift.sources import scratch

PASSES = 10
SMOOTHING = 0.1


def topic_shares(
    documents: DataFrame,
    topics: int = 10,
    top_words: int = 8,
    passes: int = PASSES,
    seed: int = 0,
) -> DataFrame:
    """Fit a single topic model across all banks and return one row per bank and topic.

    ``share`` is the topic's mean probability over the bank's non-empty documents, and sums to 1 per bank.
    ``reviews`` counts the documents in which it is the most likely topic. Documents with no words are counted under
    a null topic, so a bank's ``reviews`` sum to its document count.
    """
    documents = scratch.checkpoint(
        documents.select("bank", array_distinct("words").alias("words"))
    )
    non_empty_docs = documents.filter(F.size("words") > 0)
    initial_topic = pmod(xxhash64(lit(seed), array_max("words")), lit(topics))
    doc_topics = non_empty_docs.withColumn(
        "mixture",
        array(*((initial_topic == topic).cast("double") for topic in range(topics))),
    )
    tokenized = TokenizedRows(non_empty_docs, col("words"))
    for _ in range(passes):
        counts = scratch.stage(_word_counts(doc_topics, topics))
        doc_topics = _with_topic_distribution(tokenized, counts, topics)

    shares = _shares_per_bank(doc_topics).join(
        _top_words_per_topic(counts, top_words), "topic"
    )
    empty_doc_counts = (
        documents.filter(F.size("words") == 0)
        .groupBy("bank")
        .agg(F.count("*").alias("reviews"))
    )
    return shares.unionByName(empty_doc_counts, allowMissingColumns=True).select(
        "bank", "topic", "leading_words", "share", "reviews"
    )


def _sum_per_topic(column: str, topics: int) -> Column:
    return array(*(F.sum(col(column)[topic]) for topic in range(topics)))


def _word_counts(doc_topics: DataFrame, topics: int) -> DataFrame:
    """Compute each word's expected document frequency per topic. A null sentinel word holds the document totals."""
    occurrences = doc_topics.select(
        explode(array_append("words", lit(None).cast("string"))).alias("word"),
        "mixture",
    )
    return occurrences.groupBy("word").agg(
        _sum_per_topic("mixture", topics).alias("counts")
    )


def _with_topic_distribution(
    documents: TokenizedRows, counts: DataFrame, topics: int
) -> DataFrame:
    """Add each document's posterior topic probabilities as ``mixture``."""
    stats = (
        counts.groupBy(col("word").isNull())
        .agg(F.count("*"), _sum_per_topic("counts", topics))
        .collect()
    )
    if not stats:
        return with_column_once(
            documents.rows, "mixture", array_repeat(lit(1 / topics), topics)
        )
    (_, vocab_size, word_totals), (_, _, topic_sizes) = sorted(stats)
    log_priors = lit([math.log(size + 1) for size in topic_sizes])
    smoothed_totals = lit([total + SMOOTHING * vocab_size for total in word_totals])
    log_probs = zip_with(
        "counts", smoothed_totals, lambda count, total: log((count + SMOOTHING) / total)
    )

    def compute_posterior(_: Column, word_log_probs: Column) -> Column:
        return _softmax(
            aggregate(
                word_log_probs,
                log_priors,
                lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
            )
        )

    lookup = WordLookup(counts.dropna(subset="word").select("word", log_probs))
    return lookup.apply_to(documents, "mixture", compute_posterior)


def _softmax(scores: Column) -> Column:
    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: transform(weights, lambda weight: weight / denominator),
        )

    return let(
        let(
            scores,
            lambda logits: transform(logits, lambda x: exp(x - array_max(logits))),
        ),
        normalize,
    )


def _top_words_per_topic(counts: DataFrame, top_words: int) -> DataFrame:
    word_topic_counts = counts.dropna(subset="word").select(
        "word", posexplode("counts").alias("topic", "count")
    )
    ranked = top_per_group(
        word_topic_counts, ["topic"], [F.round("count", 6).desc(), "word"], top_words
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return ranked.groupBy("topic").agg(
        array_join(sorted_words, ", ").alias("leading_words")
    )


def _shares_per_bank(doc_topics: DataFrame) -> DataFrame:
    dominant_topic = (array_position("mixture", array_max("mixture")) - 1).alias(
        "strongest"
    )
    weights = doc_topics.select(
        "bank", dominant_topic, posexplode("mixture").alias("topic", "weight")
    )
    return weights.groupBy("bank", "topic").agg(
        avg("weight").alias("share"),
        count_if(col("topic") == col("strongest")).alias("reviews"),
    )
