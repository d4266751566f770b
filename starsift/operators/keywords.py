"""Keyword extraction: per-bank TF-IDF, and the terms that distinguish groups of reviews.

Most functions take *documents*: rows with a ``bank`` and the ``words`` array added by ``tokenize_documents``.
A *term* is a unigram or bigram. Terms are counted and weighted within each document's row,
so only partial aggregates per bank and term are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import drop_first, let, value_counts
from starsift.functions.dates import month_number
from starsift.functions.numbers import to_decimal
from starsift.functions.text import has_text, keyword_words, unigrams_and_bigrams
from starsift.operators.groups import top_per_group
from starsift.operators.lemmas import TextCleaner, get_stop_list
from starsift.operators.lookup import WordLookup
from starsift.operators.totals import with_month
from starsift.sources import scratch

KEYWORD_STOP_LIST = "keywords"
VOCABULARY_SIZE = 50
TOP_KEYWORDS = 10
MIN_DOCUMENTS = 5

# Round scores to this many decimal places when ranking, so floating-point summation order cannot break ties.
_RANKING_DIGITS = 6
# A sentinel term added to every document, so its document frequency equals the bank's document count.
_DOCUMENT_COUNT_SENTINEL = ""


def tokenize_documents(
    df: DataFrame, stopwords: DataFrame, text: str = "review"
) -> DataFrame:
    """Replace the text column with ``words``, an ordered array of tokens with keyword stop words removed."""
    lookup = WordLookup(
        get_stop_list(stopwords, KEYWORD_STOP_LIST).withColumn("is_stop", lit(True))
    )

    def remove_stopwords(words: Column, is_stop: Column) -> Column:
        return F.filter(words, lambda _, i: is_stop[i].isNull())

    return lookup.apply(df, keyword_words(col(text)), "words", remove_stopwords).drop(
        text
    )


def count_ngrams(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct term, with its n-gram size ``n`` and term frequency ``tf``."""
    other_cols = [name for name in documents.columns if name != "words"]
    counts = documents.select(
        *other_cols,
        inline(value_counts(unigrams_and_bigrams(col("words")))).alias("term", "tf")
    )
    ngram_size = when(col("term").contains(" "), 2).otherwise(1)
    return counts.select(
        *other_cols, "term", ngram_size.alias("n"), col("tf").cast("bigint")
    )


def build_bank_vocabulary(
    documents: DataFrame, size: int = VOCABULARY_SIZE, min_documents: int = 1
) -> DataFrame:
    """Return each bank's most frequent terms with their smoothed inverse document frequency ``idf``.

    Empty documents count toward a bank's total. Banks with fewer than ``min_documents`` documents are excluded.
    """
    # Sorting makes duplicate terms adjacent, so only the last occurrence counts toward document frequency.
    terms = sort_array(
        array_append(unigrams_and_bigrams(col("words")), _DOCUMENT_COUNT_SENTINEL)
    )
    term_pairs = inline(arrays_zip("terms", drop_first(col("terms")))).alias(
        "term", "next_term"
    )
    occurrences = documents.withColumn("terms", terms).select("bank", term_pairs)
    is_last_occurrence = ~col("term").eqNullSafe(col("next_term"))
    counts = occurrences.groupBy("bank", "term").agg(
        F.count("*").alias("total_count"),
        count_if(is_last_occurrence).alias("doc_count"),
    )
    # Rank the sentinel first, ahead of the real terms.
    counts = counts.withColumn("is_term", col("term") != _DOCUMENT_COUNT_SENTINEL)
    top_terms = top_per_group(
        counts, ["bank"], ["is_term", desc("total_count"), "term"], size + 1
    )
    with_totals = top_terms.withColumn(
        "documents", F.max("doc_count").over(Window.partitionBy("bank"))
    )
    idf = log((1 + col("documents")) / (1 + col("doc_count"))) + 1
    return with_totals.filter(
        col("is_term") & (col("documents") >= min_documents)
    ).select(
        "bank",
        (col("position") - 1).alias("position"),
        "term",
        "total_count",
        "doc_count",
        idf.alias("idf"),
    )


def build_tfidf_matrix(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document and matching vocabulary term, with weights L2-normalised per document."""
    idf_by_term = map_from_entries(collect_list(struct("term", "idf")))
    idf_by_bank = scratch.stage(
        vocabulary.groupBy("bank").agg(idf_by_term.alias("idf"))
    )

    def compute_tfidf(term_count: Column) -> Column:
        term = term_count["value"]
        return struct(
            term.alias("term"), (term_count["times"] * col("idf")[term]).alias("weight")
        )

    def l2_normalize(entries: Column) -> Column:
        sum_of_squares = aggregate(
            entries,
            lit(0.0),
            lambda acc, entry: acc + entry["weight"] * entry["weight"],
        )
        return let(
            sqrt(sum_of_squares),
            lambda norm: transform(
                entries, lambda entry: entry.withField("weight", entry["weight"] / norm)
            ),
        )

    vocab_terms = F.filter(
        unigrams_and_bigrams(col("words")), lambda term: col("idf")[term].isNotNull()
    )
    weights = let(transform(value_counts(vocab_terms), compute_tfidf), l2_normalize)
    other_cols = [name for name in documents.columns if name != "words"]
    return documents.join(idf_by_bank, "bank").select(*other_cols, inline(weights))


def select_top_keywords(scores: DataFrame, top: int = TOP_KEYWORDS) -> DataFrame:
    """Return each bank's top keywords by ``score``, with their rank in ``position``."""
    order_by = [F.round("score", _RANKING_DIGITS).desc(), "keyword"]
    return top_per_group(scores, ["bank"], order_by, top).select(
        "bank", "position", "keyword", "score"
    )


def extract_tfidf_keywords(
    documents: DataFrame,
    top: int = TOP_KEYWORDS,
    size: int = VOCABULARY_SIZE,
    min_documents: int = 1,
) -> DataFrame:
    """Return each bank's top terms by total TF-IDF weight. Scans ``documents`` twice."""
    weights = build_tfidf_matrix(
        documents.select("bank", "words"),
        build_bank_vocabulary(documents, size, min_documents),
    )
    scores = weights.groupBy("bank", col("term").alias("keyword")).agg(
        F.sum("weight").alias("score")
    )
    return select_top_keywords(scores, top)


def build_cleaned_documents(
    reviews: DataFrame, stopwords: DataFrame, text: str = "cleaned_review"
) -> DataFrame:
    """Build documents from cleaned reviews, skipping rows with blank text or a null bank."""
    valid_reviews = reviews.select("bank", text).filter(
        col("bank").isNotNull() & has_text(col(text))
    )
    return tokenize_documents(valid_reviews, stopwords, text)


def extract_cleaned_text_keywords(
    reviews: DataFrame,
    stopwords: DataFrame,
    nouns: DataFrame,
    top: int = TOP_KEYWORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Extract keywords from lemmatised text for banks with at least ``min_documents`` non-blank cleaned reviews."""
    cleaned = TextCleaner(stopwords, nouns).clean(reviews.select("bank", "review"))
    documents = scratch.checkpoint(build_cleaned_documents(cleaned, stopwords))
    return extract_tfidf_keywords(documents, top, min_documents=min_documents)


def extract_raw_text_keywords(
    reviews: DataFrame, stopwords: DataFrame, top: int = TOP_KEYWORDS
) -> DataFrame:
    """Extract keywords from raw text, including numbers and non-Latin scripts. Null text is treated as ``nan``."""
    texts = (
        reviews.filter(col("bank").isNotNull())
        .select("bank", "review")
        .fillna({"review": "nan"})
    )
    return extract_tfidf_keywords(tokenize_documents(texts, stopwords), top)


def _share_difference(
    count: str, total: str, other_count: str, other_total: str
) -> dict[str, Column]:
    """Return the difference between two proportions as a double, plus its exact numerator for ranking."""
    numerator = to_decimal(col(count)) * to_decimal(col(other_total)) - to_decimal(
        col(other_count)
    ) * to_decimal(col(total))
    return {
        "exact_lead": numerator,
        "lead": numerator.cast("double") / col(total) / col(other_total),
    }


def polarity_keywords(
    reviews: DataFrame, stopwords: DataFrame, top: int = TOP_KEYWORDS
) -> DataFrame:
    """Return each bank's top terms found in a larger share of positive than negative reviews, and vice versa."""
    label = col("sentiment_label")
    labelled = (
        reviews.select("bank", label, "review")
        .dropna()
        .filter(label.isin("positive", "negative"))
    )
    label_aggs = [
        count_if(label == name).alias(name) for name in ("positive", "negative")
    ]
    bank_totals = (
        labelled.groupBy("bank")
        .agg(*label_aggs)
        .filter("positive > 0 AND negative > 0")
    )
    bank_totals = scratch.stage(
        bank_totals.toDF("bank", "all_positive", "all_negative")
    )

    term = explode(array_distinct(unigrams_and_bigrams(col("words")))).alias("term")
    counts = (
        tokenize_documents(labelled, stopwords)
        .select("bank", label, term)
        .groupBy("bank", "term")
        .agg(*label_aggs)
    )
    gaps = counts.join(bank_totals, "bank").withColumns(
        _share_difference("positive", "all_positive", "negative", "all_negative")
    )
    is_positive = col("exact_lead") > 0
    polar_terms = gaps.filter(col("exact_lead") != 0).select(
        "bank",
        when(is_positive, "positive").otherwise("negative").alias("sentiment_label"),
        "term",
        when(is_positive, col("positive")).otherwise(col("negative")).alias("reviews"),
        F.abs("lead").alias("gap"),
        F.abs("exact_lead").alias("exact_gap"),
    )
    top_terms = top_per_group(
        polar_terms, ["bank", "sentiment_label"], [desc("exact_gap"), "term"], top
    )
    return top_terms.select(
        "bank", "sentiment_label", "position", "term", "reviews", "gap"
    )


def emerging_terms(reviews: DataFrame, stopwords: DataFrame, top: int = 5) -> DataFrame:
    """Return the words with the largest month-over-month rise in share of negative reviews, per bank and month."""

    def get_previous_month_count(count_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(month_number(col("month")))
        return F.sum(count_col).over(window.rangeBetween(-1, -1))

    negative_reviews = with_month(reviews.filter(col("sentiment_label") == "negative"))
    negative_reviews = negative_reviews.select("bank", "month", "review").dropna()
    monthly_totals = negative_reviews.groupBy("bank", "month").agg(
        F.count("*").alias("size")
    )
    monthly_totals = scratch.stage(
        monthly_totals.withColumn(
            "size_before", get_previous_month_count("size", "bank")
        ).dropna()
    )

    word = explode(array_distinct("words")).alias("word")
    review_words = tokenize_documents(negative_reviews, stopwords).select(
        "bank", "month", word
    )
    counts = review_words.groupBy("bank", "month", "word").agg(
        F.count("*").alias("reviews")
    )
    counts = counts.withColumn(
        "before", coalesce(get_previous_month_count("reviews", "bank", "word"), lit(0))
    )
    deltas = counts.join(monthly_totals, ["bank", "month"]).withColumns(
        _share_difference("reviews", "size", "before", "size_before")
    )
    top_terms = top_per_group(
        deltas.filter("exact_lead > 0"),
        ["bank", "month"],
        [desc("exact_lead"), "word"],
        top,
    )
    return top_terms.select(
        "bank", "month", "position", "word", "reviews", col("lead").alias("rise")
    )
