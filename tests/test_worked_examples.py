"""Tests for report queries on small inputs, with expected results derived by hand independently of their SQL."""

import math
from datetime import date, datetime

import pytest

from starsift.plans.catalogue import discover_queries
from tests.awkward import write_data_folder
from tests.building import fetch, labelled, stored
from tests.comparing import assert_rows_equal

RESOURCES = {
    "apps": [("app", "A", 1), ("second", "A", 2)],
    "lexicon": [("good", 2.0), ("bad", -2.0)],
    "stopwords": [("keywords", "the"), ("cleaning", "fee")],
    "themes": [(1, "Fees", "fee"), (1, "Fees", "cost"), (2, "Login", "pin")],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and the lookup tables in RESOURCES."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_folder(tmp_path, RESOURCES | tables, files=1)
    )


def reviews(columns: str, *rows: tuple) -> list[tuple]:
    return [
        labelled(n, **dict(zip(columns.split(), row, strict=True)))
        for n, row in enumerate(rows)
    ]


def fetches(columns: str, *rows: tuple) -> list[tuple]:
    return [
        fetch(n, **dict(zip(columns.split(), row, strict=True)))
        for n, row in enumerate(rows)
    ]


def test_agreement_averages_tied_ranks_and_counts_contradictions_at_threshold(answer):
    valid_rows = [
        ("A", 1, 0.05),
        ("A", 2, 0.0),
        ("A", 4, -0.05),
        ("A", 5, 0.0),
        ("B", 3, 0.1),
        ("B", 3, 0.2),
    ]
    invalid_rows = [("A", 6, 0.5), ("A", 3, math.nan), ("A", None, 0.5), (None, 1, 0.5)]
    rows = reviews("bank rating sentiment_score", *valid_rows, *invalid_rows)
    # Bank A's sentiment score ranks are 4, 2.5, 1 and 2.5.
    expected = [
        ("A", 4, -0.15 / math.sqrt(10 * 0.005), -3 / math.sqrt(5 * 4.5), 1, 1),
        ("B", 2, None, None, 0, 0),
    ]
    assert_rows_equal(
        answer("rating_sentiment_agreement", labelled_reviews=rows), expected
    )


def test_score_at_threshold_is_not_neutral(answer):
    rows = reviews("rating sentiment_score", (5, 0.07), (3, -0.29), (0, 0.9), (4, None))
    metrics = [(1, 0, 1, 0.5)] * 7 + [(0, 1, 1, 0.0)] * 22 + [(0, 2, 0, 0.5)] * 21
    expected = [
        (threshold_hundredths, *row)
        for threshold_hundredths, row in enumerate(metrics, 1)
    ]
    assert_rows_equal(
        answer("sentiment_threshold_sweep", labelled_reviews=rows), expected
    )


def test_peer_theme_gap_compares_against_all_other_banks_with_same_theme(answer):
    labels = [
        ("A", "T", "negative"),
        ("A", "T", "neutral"),
        ("B", "T", "Negative"),
        ("B", "T", "positive"),
    ]
    rows = reviews(
        "bank identified_theme sentiment_label",
        *labels,
        ("A", "U", "negative"),
        ("B", "U", None)
    )
    z = 0.5 / math.sqrt(0.25 * 0.75)
    expected = [
        ("A", "T", 2, 0.5, 2, 0.0, z),
        ("B", "T", 2, 0.0, 2, 0.5, -z),
        ("A", "U", 1, 1.0, 0, None, None),
    ]
    assert_rows_equal(answer("peer_theme_gap", labelled_reviews=rows), expected)


def test_ranking_prefers_higher_volume_at_equal_share_and_breaks_ties_by_name(answer):
    rows = reviews(
        "bank sentiment_label",
        *((bank, "positive") for bank in "aBCC"),
        ("D", "neutral"),
        ("D", None)
    )
    wilson_lower_n1 = 1 / (1 + 1.96**2)
    wilson_lower_n2 = 2 / (2 + 1.96**2)
    expected = [
        ("C", 2, 1.0, wilson_lower_n2, 1.0, 1),
        ("B", 1, 1.0, wilson_lower_n1, 1.0, 2),
        ("a", 1, 1.0, wilson_lower_n1, 1.0, 3),
    ]
    assert_rows_equal(
        answer("volume_adjusted_ranking", labelled_reviews=rows),
        [*expected, ("D", 1, 0.0, 0.0, 1 - wilson_lower_n1, 4)],
    )


def test_aspect_sentiment_attributes_clause_scores_to_mentioned_themes(answer):
    rows = fetches(
        "content",
        ("Good good fee cost BUT bad pin",),
        ("fee butter good bad; pin",),
        (None,),
    )
    expected = [("A", "Fees", 2, 1, 0, 2.0), ("A", "Login", 2, 0, 1, -1.0)]
    assert_rows_equal(answer("aspect_sentiment", landed_reviews=rows), expected)


def test_theme_cooccurrence_uses_only_latest_review_text(answer):
    texts = [
        ("a", "fee pin"),
        ("a", "fee"),
        ("b", "shopping COST fee"),
        ("c", "other"),
        ("d", None),
    ]
    rows = fetches("record_id content", *texts)
    assert_rows_equal(
        answer("theme_cooccurrence", landed_reviews=rows),
        [("A", "Fees", "Login", 1, 1 * 3 / (2 * 1))],
    )


def test_polarity_keywords_scores_terms_by_review_share_per_label(answer):
    texts = [
        ("A", "app the fast fast", "positive"),
        ("A", "app", "positive"),
        ("A", "app", "negative"),
    ]
    rows = reviews(
        "bank review sentiment_label",
        *texts,
        ("A", None, "negative"),
        ("B", "fast", "positive")
    )
    expected = [
        ("A", "positive", rank, term, 1, 0.5)
        for rank, term in enumerate(["app fast", "fast", "fast fast"], 1)
    ]
    assert_rows_equal(answer("polarity_keywords", labelled_reviews=rows), expected)


def test_emerging_terms_compares_only_with_previous_calendar_month(answer):
    texts = [
        ("fee", "2024-12-31"),
        ("otp", "2024-12-01"),
        ("otp otp fee", "2025-1-1"),
        ("otp crash", "2025-01-31"),
    ]
    rows = reviews(
        "review review_date sentiment_label",
        *((*row, "negative") for row in [*texts, ("ads", "2025-3-1")])
    )
    expected = [
        ("A", "2025-01", 1, "crash", 1, 0.5),
        ("A", "2025-01", 2, "otp", 2, 0.5),
    ]
    assert_rows_equal(answer("emerging_terms", labelled_reviews=rows), expected)


def test_keyword_graph_rank_distributes_scores_by_edge_weight(answer):
    app_score = fast_score = slow_score = 1.0
    for _ in range(20):
        app_score, fast_score, slow_score = (
            0.15 + 0.85 * incoming
            for incoming in (fast_score + slow_score, app_score * 2 / 3, app_score / 3)
        )
    rows = reviews("review", ("fast the app app slow",), ("app fast",), ("alone",))
    expected = [
        ("A", 1, "app", app_score),
        ("A", 2, "fast", fast_score),
        ("A", 3, "slow", slow_score),
    ]
    assert_rows_equal(answer("keyword_graph_rank", labelled_reviews=rows), expected)


def test_adjusted_rating_increases_when_sole_reviewer_has_negative_bias(answer):
    first_app_rating, second_app_rating = 3.0, 2.0
    for _ in range(10):
        reviewer_bias = (1 - first_app_rating + 2 - second_app_rating) / (2 + 2)
        first_app_rating = (1 - reviewer_bias + 5) / 2
        second_app_rating = 2 - reviewer_bias
    rows = fetches(
        "app_id reviewer_id score",
        ("app", 7, 1),
        ("app", None, 5),
        ("second", 7, 2),
        ("second", 7, 0),
    )
    expected = [
        ("app", 2, 3.0, first_app_rating),
        ("second", 1, 2.0, second_app_rating),
    ]
    assert_rows_equal(
        answer("reviewer_adjusted_ratings", landed_reviews=rows), expected
    )


def test_load_reconciliation_matches_duplicates_one_to_one_on_stored_text(answer):
    source_rows = reviews(
        "bank review", ("A", "x" * 2001), ("A", "x" * 2002), ("a", "y"), (None, None)
    )
    target_rows = [
        stored(1, bank_id=1, review_text="x" * 2000, rating=5),
        stored(2, bank_id=1),
        stored(3, rating=5),
    ]
    result = answer(
        "load_reconciliation",
        labelled_reviews=source_rows,
        stored_reviews=target_rows,
        banks=[(1, "A", None)],
    )
    assert_rows_equal(
        result,
        [
            ("A", True, 2, 2, 1, 1, 1),
            ("a", False, 1, 0, 0, 1, 0),
            (None, False, 1, 1, 1, 0, 0),
        ],
    )


def test_recency_bias_treats_latest_500_reviews_per_app_as_recent(answer):
    old = datetime(2024, 1, 1)
    new = datetime(2025, 1, 1)
    rows = fetches(
        "app_id score posted_at",
        *[("app", 5, new)] * 500,
        ("app", 1, old),
        ("second", 2, old)
    )
    expected = [
        (
            "A",
            502,
            2503 / 502,
            501,
            date(2024, 1, 1),
            2502 / 501,
            2502 / 501 - 2503 / 502,
        )
    ]
    assert_rows_equal(answer("recency_bias", landed_reviews=rows), expected)


def test_dedup_rating_bias_deduplicates_on_latest_fetched_text(answer):
    edited = [("edited", "app", "good", 1), ("edited", "second", "Good", 3)]
    invalidated = [
        ("emptied", "app", "good", 1),
        ("emptied", "app", None, 1),
        ("unrated", "app", "bad", 1),
    ]
    invalidated += [
        ("unrated", "app", "bad", None),
        ("moved", "app", "bad", 1),
        ("moved", "unknown", "bad", 1),
    ]
    unchanged = [
        ("a", "app", "", 2),
        ("b", "app", "good", 5),
        ("c", "second", "good", 4),
        ("d", "app", "", 1),
    ]
    rows = fetches("record_id app_id content score", *edited, *invalidated, *unchanged)
    assert_rows_equal(
        answer("dedup_rating_bias", landed_reviews=rows + rows[-2:]),
        [("A", 5, 3, 3.0, 10 / 3, "", 2)],
    )


def test_high_volume_low_rated_day_lowers_overall_mean(answer):
    low_rated_ts = datetime(2025, 1, 1, 23, 59)
    high_rated_ts = datetime(2025, 1, 2)
    scores = [
        ("app", 1, low_rated_ts),
        ("second", 2, low_rated_ts),
        ("app", 5, high_rated_ts),
        ("app", 3, None),
        ("app", 9, high_rated_ts),
    ]
    rows = fetches("app_id score posted_at", *scores)
    assert_rows_equal(
        answer("negativity_bias", landed_reviews=rows),
        [("A", 3, 2, 8 / 3, 3.25, 8 / 3 - 3.25)],
    )


def test_channel_bias_uses_overall_mean_not_mean_of_channel_means(answer):
    rows = reviews(
        "source rating sentiment_score",
        ("store", 5, 0.5),
        ("store", 3, 0.1),
        ("mail", 1, None),
    )
    expected = [
        ("A", "store", 2, 4.0, 1.0, 0.3, 0.0),
        ("A", "mail", 1, 1.0, -2.0, None, None),
    ]
    assert_rows_equal(answer("channel_bias", labelled_reviews=rows), expected)


def test_analysis_against_raters_builds_confusion_matrix(answer):
    texts = [
        ("good", "positive", None),
        ("bad login", "positive", "General"),
        (None, "neutral", "General"),
    ]
    expected = [
        ("sentiment_label", "positive", "positive", 1, 0.5),
        ("sentiment_label", "positive", "negative", 1, 0.5),
        ("identified_theme", "General", "Account Access Issues", 1, 1.0),
    ]
    rows = reviews("review sentiment_label identified_theme", *texts)
    assert_rows_equal(
        answer("analysis_against_raters", labelled_reviews=rows), expected
    )
