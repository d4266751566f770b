"""Term and keyword queries on the analysed reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import keywords
from starsift.operators.word_graph import extract_textrank_keywords
from starsift.sources.tables import read_table, ensure_parallelism


def _read_reviews_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ensure_parallelism(
        read_table(spark, data_dir, "labelled_reviews")
    ), read_table(spark, data_dir, "stopwords")


def _read_bank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, stopwords = _read_reviews_and_stopwords(spark, data_dir)
    return keywords.tokenize_documents(
        reviews.select("bank", "review_id", "review").dropna(), stopwords
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each review."""
    reviews, stopwords = _read_reviews_and_stopwords(spark, data_dir)
    return keywords.count_ngrams(
        keywords.tokenize_documents(reviews.select("review_id", "review"), stopwords)
    )


def bank_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's 50 most frequent terms, with document and inverse document frequencies."""
    return keywords.build_bank_vocabulary(_read_bank_documents(spark, data_dir))


def tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse review-by-term TF-IDF matrix, fitted separately for each bank."""
    documents = _read_bank_documents(spark, data_dir)
    return keywords.build_tfidf_matrix(
        documents, keywords.build_bank_vocabulary(documents)
    )


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each bank's top ten TF-IDF keywords from cleaned, lemmatised text."""
    reviews, stopwords = _read_reviews_and_stopwords(spark, data_dir)
    return keywords.extract_cleaned_text_keywords(
        reviews, stopwords, read_table(spark, data_dir, "nouns")
    )


def tfidf_keywords_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each bank's top ten TF-IDF keywords from raw text, including numbers and non-Latin words."""
    return keywords.extract_raw_text_keywords(
        *_read_reviews_and_stopwords(spark, data_dir)
    )


def polarity_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that best distinguish each bank's positive reviews from its negative ones."""
    return keywords.polarity_keywords(*_read_reviews_and_stopwords(spark, data_dir))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emerging issues: the words whose share of a bank's negative reviews rose most month over month."""
    return keywords.emerging_terms(*_read_reviews_and_stopwords(spark, data_dir))


def keyword_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each bank's top ten TextRank keywords from its word co-occurrence graph."""
    return extract_textrank_keywords(_read_bank_documents(spark, data_dir))
