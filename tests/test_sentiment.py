"""Tests for each sentiment scoring rule against hand-computed results. "good" has valence 2 and "bad" has -2.5."""

import math
import os

import pytest
from pyspark.sql.functions import col

from starsift import schemas
from starsift.functions.sentiment import sentiment_label
from starsift.operators.sentiment import SentimentScorer, with_sentiment_features
from starsift.sources.tables import read_table
from tests.building import make_df, texts
from tests.comparing import assert_rows_equal
from tests.plain_sentiment import ReferenceScorer

LEXICON = {
    "good": 2.0,
    "bad": -2.5,
    "kind": 2.4,
    "no": -1.0,
    "super": 3.0,
    ":)": 1.5,
    "fine": 2.5,
}
MODIFIERS = [
    ("very", "booster", 0.293),
    ("super", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("barely", "negator", -0.74),
    ("kind of", "booster", -0.293),
    ("not", "negator", -0.74),
    ("no", "negator", -0.74),
    ("never", "negator", -0.74),
    ("good grief", "idiom", -1.0),
    ("yeah sure", "idiom", -2.0),
]

EXPECTED_VALENCE_SUMS = {
    "good": 2,
    "good, :)": 3.5,
    "good...": 0,
    "GOOD app": 2.733,
    "BAD app": -3.233,
    "GOOD APP": 2,
    "very good": 2.293,
    "very bad": -2.793,
    "VERY good": 2 + 0.293 + 0.733,
    # A booster that is also in the lexicon adds no valence and applies no boost.
    "super good": 2,
    "very much good": 2 + 0.293 * 0.95,
    "very much too good": 2 + 0.293 * 0.9,
    "very much too far good": 2,
    "not good": -1.48,
    "not a good": -1.48,
    "isn't good": -1.48,
    "not very good": 2.293 * -0.74,
    "not not good": 2 * 0.74 * 0.74,
    "barely good": 1.707 * -0.74,
    "no good": 1,
    "never this good": 3,
    "never this much good": 2.5,
    "it is this good": 2.5,
    "kind staff": 2.4,
    "kind of good": 2,
    "kind of okish, kind staff": 0,
    "kind staff, kind of okish": 4.8,
    "Kind of okish, kind staff": 2.4,
    "is kind of good": 1.707,
    "good grief": 2,
    "oh my oh good grief": -1,
    "yeah sure it good": -2,
    "least good": -1.48,
    "at least good": 2,
    "good but bad": 1 - 3.75,
    "good BUT bad but fine": 1 - 3.75 + 3.75,
    "not good and then some good": -1.48 * 2,
    "bad fine!!": 0,
    "good!!": 2.584,
    "bad app!!!!!": -2.5 - 4 * 0.292,
    "good?": 2,
    "good??": 2.36,
    "good app????": 2.96,
    "app!!!": 0,
    "": 0,
    None: 0,
}


@pytest.fixture(scope="module")
def scorer(spark):
    return SentimentScorer(
        make_df(spark, LEXICON.items(), schemas.LEXICON),
        make_df(spark, MODIFIERS, schemas.MODIFIERS),
    )


@pytest.fixture(scope="module")
def scores(spark, scorer):
    return dict(
        scorer.score(texts(spark, EXPECTED_VALENCE_SUMS))
        .select("review", "sentiment_score")
        .collect()
    )


@pytest.mark.parametrize("review", EXPECTED_VALENCE_SUMS)
def test_score_is_normalised_valence_sum(scores, review):
    valence_sum = EXPECTED_VALENCE_SUMS[review]
    assert scores[review] == round(
        valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4
    )


def test_scores_match_python_reference_on_large_sample(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lexicon_df, modifiers_df = (
        read_table(spark, data_dir, name) for name in ("lexicon", "modifiers")
    )
    landed_df = read_table(spark, data_dir, "landed_reviews")
    reference = ReferenceScorer(dict(lexicon_df.collect()), modifiers_df.collect())
    scored_rows = (
        SentimentScorer(lexicon_df, modifiers_df)
        .score(landed_df.select("content").distinct(), "content")
        .collect()
    )
    assert [
        text
        for text, score, _ in scored_rows
        if abs(score - reference.score(text or "")) > 0.00005 + 1e-12
    ] == []


def test_long_text_is_scored_without_truncation(spark, scorer):
    long_text = (
        " ".join(f"word{n} bad fine" for n in range(50_000)) + " and then it is good"
    )
    assert scorer.score(texts(spark, [long_text])).first()["sentiment_score"] == 0.4588


def test_explain_returns_contextual_valence_per_opinion_word_occurrence(spark, scorer):
    explanation_df = scorer.explain(
        texts(spark, ["not good, I say: it is good", "nothing"])
    )
    assert_rows_equal(explanation_df, [("good", 2, -1.48), ("good", 6, 2.0)])


def test_sentiment_features_strip_one_punctuation_affix_and_keep_emoticons(spark):
    features_df = with_sentiment_features(
        texts(spark, ['"WOW, a :) good!! \'fine ok?! "both" 😀', "ALL CAPS", None])
    ).drop("review")
    expected_tokens = ['"WOW,', ":)", "good", "fine", "ok?!", '"both"']
    assert_rows_equal(
        features_df,
        [(expected_tokens, 1, 3 * 0.292), (["ALL", "CAPS"], 0, 0.0), ([], 0, 0.0)],
    )


def test_label_boundaries(spark):
    scores_df = make_df(
        spark,
        [(0.05,), (-0.05,), (0.0499,), (-0.0499,), (math.nan,), (None,)],
        "score DOUBLE",
    )
    labels = [
        row[0] for row in scores_df.select(sentiment_label(col("score"))).collect()
    ]
    assert labels == [
        "positive",
        "negative",
        "neutral",
        "neutral",
        "neutral",
        "neutral",
    ]
