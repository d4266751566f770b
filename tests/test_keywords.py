"""Tests for text cleaning and keyword extraction against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.operators import keywords
from starsift.operators.lemmas import TextCleaner
from starsift.operators.word_graph import extract_textrank_keywords
from starsift.sources.tables import read_table
from tests import awkward
from tests.building import make_df, texts
from tests.comparing import assert_matches_sql, assert_rows_equal

SAMPLE_REVIEWS = [
    "slow transfer",
    "slow transfer slow",
    "login error",
    "transfer error",
    "login",
]


@pytest.fixture(scope="module")
def stopwords(spark):
    return make_df(spark, awkward.STOPWORDS, schemas.STOPWORDS)


@pytest.fixture(scope="module")
def nouns(spark):
    return make_df(spark, awkward.NOUNS, schemas.NOUNS)


def make_bank_reviews_df(spark, **reviews_by_bank: list[str]):
    return make_df(
        spark,
        [(bank, text) for bank, reviews in reviews_by_bank.items() for text in reviews],
        "bank STRING, review STRING",
    )


def test_cleaning_preserves_order_and_duplicates_and_picks_shortest_lemma(
    spark, stopwords, nouns
):
    cases = {
        "The FEES, the fees!!": "fee fee",
        "cannot open, crashes": "open crash",
        "women policies knives": "woman policy knife",
        "leaves": "leaf",
        "glasses": "glass",
        "data": "data",
        "bases": "base",
        "axes": "axis",
        "does": "",
        "aas": "a",
        "ጥሩ ነው ok": "",
        None: "",
    }
    assert_rows_equal(
        TextCleaner(stopwords, nouns).clean(texts(spark, cases)), cases.items()
    )


def test_bigram_counts_skip_stopwords_and_include_overlaps(spark, stopwords):
    counts_df = keywords.count_ngrams(
        keywords.tokenize_documents(
            texts(spark, ["Slow, it is slow. SLOW", "it", None]), stopwords
        )
    )
    assert_rows_equal(counts_df, [("slow", 1, 3), ("slow slow", 2, 2)])


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (
            50,
            [
                ("login", 1.531772),
                ("slow", 1.353866),
                ("transfer", 1.277225),
                ("error", 1.088588),
            ],
        ),
        (2, [("transfer", 2.022050), ("slow", 1.693055)]),
    ],
)
def test_tfidf_weights_are_normalised_over_per_bank_vocabulary(
    spark, stopwords, size, expected
):
    documents_df = keywords.tokenize_documents(
        make_bank_reviews_df(spark, A=SAMPLE_REVIEWS, B=["login login", "slow"]),
        stopwords,
    )
    keywords_df = (
        keywords.extract_tfidf_keywords(documents_df, top=4, size=size)
        .filter("bank = 'A'")
        .orderBy("position")
    )
    assert keywords_df.select("keyword", F.round("score", 6)).collect() == expected


def test_keywords_require_five_non_blank_cleaned_reviews_per_bank(
    spark, stopwords, nouns
):
    reviews_df = make_bank_reviews_df(
        spark, A=SAMPLE_REVIEWS, B=[*SAMPLE_REVIEWS[:4], "the :)"]
    )
    assert_rows_equal(
        keywords.extract_cleaned_text_keywords(reviews_df, stopwords, nouns)
        .select("bank")
        .distinct(),
        [("A",)],
    )


def test_splitting_high_degree_words_preserves_textrank_scores(
    spark, awkward_dir, stopwords
):
    reviews_df = (
        read_table(spark, awkward_dir, "labelled_reviews")
        .select("bank", "review")
        .dropna()
    )
    ranked_df = extract_textrank_keywords(
        keywords.tokenize_documents(reviews_df, stopwords), max_links_per_task=7
    )
    assert_matches_sql(ranked_df, "keyword_graph_rank", awkward_dir)
