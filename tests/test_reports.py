"""Tests for reports against hand-computed results for seven reviews, and for approximations against exact values."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg

from starsift import schemas
from starsift.operators import bias, reports, sketches, trends
from starsift.sources.tables import read_table
from tests.building import BASE_TIMESTAMP, fetch, make_df, labelled, texts
from tests.comparing import assert_rows_equal

SAMPLE_REVIEWS = [
    (1, "text", 5, "2024-01-05", "A", "S", "positive", 0.6, "UI and Design"),
    (2, "text", 5, "2024-01-31", "A", "S", "positive", 0.05, "General"),
    (3, "text", 4, "2024-03-01", "A", "S", "neutral", 0.0, "General"),
    (4, "text", 4, None, "A", "S", "negative", -0.05, "UI and Design"),
    (5, "text", 1, "2024-03-09", "A", "S", "negative", -0.7, "Customer Support"),
    (6, "text", 2, "2024-02-29", "B", "S", "neutral", 0.0499, "General"),
    (7, "text", 5, "2024-02-01", "B", "S", "positive", 0.8, "General"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return make_df(spark, SAMPLE_REVIEWS, schemas.LABELLED_REVIEWS)


def test_summary_breaks_top_theme_ties_by_first_occurrence(reviews):
    expected = [
        ("A", 5, 3.8, -0.02, 40.0, 40.0, "UI and Design"),
        ("B", 2, 3.5, 0.42, 50.0, 0.0, "General"),
    ]
    assert_rows_equal(reports.bank_summary(reviews), expected)


def test_box_statistics_interpolate_and_count_outliers(reviews):
    expected = [
        ("A", 5, 4.0, 4.0, 5.0, 4.0, 5.0, 1),
        ("B", 2, 2.75, 3.5, 4.25, 2.0, 5.0, 0),
    ]
    assert_rows_equal(reports.rating_box_stats(reviews), expected)


def test_monthly_pivot_is_null_when_bank_has_no_reviews_in_month(reviews):
    expected = [
        ("2024-01", 0.325, None),
        ("2024-02", None, 0.42495),
        ("2024-03", -0.35, None),
    ]
    assert_rows_equal(reports.pivot_monthly_sentiment(reviews, ["A", "B"]), expected)


def test_counts_and_mean_ratings_are_sorted_descending(reviews):
    expected_counts = [("positive", 3), ("neutral", 2), ("negative", 2)]
    assert (
        reports.count_reviews_by(reviews, "sentiment_label").collect()
        == expected_counts
    )
    assert reports.mean_rating_by_bank(reviews).collect() == [("A", 3.8), ("B", 3.5)]


def test_day_exactly_three_stddevs_above_baseline_is_not_a_spike(spark):
    # Four complaints every other day give a mean of 2 and a standard deviation of 2, so the threshold is 8.
    app_days = [
        (app, day)
        for app in ("8", "9")
        for day in [*range(0, 28, 2)] * 4 + [28] * int(app)
    ]
    fetches = [
        fetch(n, app_id=app, score=1, posted_at=BASE_TIMESTAMP + timedelta(day))
        for n, (app, day) in enumerate(app_days)
    ]
    spikes_df = trends.detect_complaint_spikes(
        make_df(spark, fetches, schemas.LANDED_REVIEWS)
    ).filter("complaints > 4")
    assert_rows_equal(
        spikes_df.drop("day"), [("8", 8, 2.0, 2.0, False), ("9", 9, 2.0, 2.0, True)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_distinct_reviewer_estimates_are_within_tolerance(spark, request, folder):
    landed_df = read_table(spark, request.getfixturevalue(folder), "landed_reviews")
    reviewers_by_key = defaultdict(set)
    for app, posted_at, reviewer_id in (
        landed_df.select("app_id", "posted_at", "reviewer_id").dropna().collect()
    ):
        for key in ((app, f"{posted_at:%Y-%m}"), (app, "all"), (None, "all")):
            reviewers_by_key[key].add(reviewer_id)
    estimates = {
        (app, month): count
        for app, month, count in sketches.estimate_distinct_reviewers(
            landed_df
        ).collect()
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in reviewers_by_key.items()}, rel=0.03, abs=1
    )


def test_quantile_estimates_are_observed_scores_within_rank_tolerance(
    spark, awkward_dir
):
    edge_case_df = read_table(spark, awkward_dir, "labelled_reviews").select(
        "bank", "identified_theme", "sentiment_score"
    )
    df = edge_case_df.union(
        spark.range(30_000).selectExpr("'Large'", "'General'", "sin(id)")
    )
    scores_by_key = defaultdict(list)
    for bank, theme, score in df.dropna().collect():
        scores_by_key[bank, theme].append(score)

    quantile_rows = sketches.estimate_sentiment_quantiles(df).collect()

    assert {(bank, theme): n for bank, theme, n, *_ in quantile_rows} == {
        key: len(scores) for key, scores in scores_by_key.items()
    }
    for bank, theme, n, *estimates in quantile_rows:
        ranked = list(enumerate(sorted(scores_by_key[bank, theme]), start=1))
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            assert (
                min(
                    abs(rank - percentile * n / 100)
                    for rank, score in ranked
                    if score == estimate
                )
                <= n / 500 + 1
            )


def test_phrase_at_frequency_threshold_is_found_among_many_rare_phrases(spark):
    def make_word(number: int) -> str:
        return str(number).translate(str.maketrans("0123456789", "abcdefghij"))

    contents = (
        ["It is slow"] * 20
        + ["it is late"] * 19
        + [f"only one {make_word(n)}" for n in range(19_961)]
    )
    df = texts(spark, [*contents, "too short", None]).repartition(4)
    assert_rows_equal(sketches.find_frequent_phrases(df), [("it is slow", 20)])


def test_balanced_sample_is_unbiased_and_deterministic(spark):
    rows = [labelled(n, rating=n % 5 + 1) for n in range(5_000)]
    rows += [
        labelled(-1, bank="Small"),
        labelled(-2, bank="Small", rating=None),
        labelled(-3, bank=None),
    ]

    sample_df = bias.balanced_bank_sample(
        make_df(spark, rows, schemas.LABELLED_REVIEWS)
    )

    reordered_df = make_df(spark, rows[::-1], schemas.LABELLED_REVIEWS).repartition(3)
    assert_rows_equal(bias.balanced_bank_sample(reordered_df), sample_df.collect())
    assert_rows_equal(
        sample_df.groupBy("bank", "weight").count(),
        [("A", 10.0, 500), ("Small", 1.0, 1)],
    )
    means = sample_df.filter("bank = 'A'").agg(avg("rating"), avg("review_id")).first()
    assert means == pytest.approx((3, 2_500), rel=0.08)
