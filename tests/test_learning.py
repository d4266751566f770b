"""Tests for ML models against held-out reviews, closed-form solutions and synthetic data with known structure."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from starsift import schemas
from starsift.jobs import learn
from starsift.learning import evaluation
from starsift.learning.classifier import TextClassifier
from starsift.learning.clusters import cluster_documents
from starsift.learning.lexicon import learn_lexicon
from starsift.learning.neighbours import keyword_neighbours
from starsift.learning.topics import topic_shares
from starsift.operators.lookup import INLINE_ENTRIES_SETTING
from starsift.plans.learning import queries
from starsift.sources.tables import read_table, table_path
from tests.building import make_df, labelled, texts
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("target", "gain"), [(learn.SENTIMENT, 0.2), (learn.THEME, 0.3)]
)
def test_classifier_beats_majority_baseline_and_saved_model_matches(
    spark, sample_dir, tmp_path, target, gain
):
    reviews_path = table_path(sample_dir, "labelled_reviews")
    train_result = learn.train_classifier(
        spark, reviews_path, str(tmp_path / "trained"), target
    )

    held_out = train_result.rows.collect()
    accuracy = sum(actual == predicted for _, actual, predicted in held_out) / len(
        held_out
    )
    assert (
        accuracy
        >= max(Counter(actual for _, actual, _ in held_out).values()) / len(held_out)
        + gain
    )
    assert_rows_equal(train_result.reports["accuracy"], [(len(held_out), accuracy)])

    apply_result = learn.apply_classifier(
        spark,
        reviews_path,
        str(tmp_path / "trained" / "model"),
        str(tmp_path / "applied"),
    )
    predictions_by_id = dict(apply_result.rows.collect())
    assert all(
        predictions_by_id[review_id] == predicted
        for review_id, _, predicted in held_out
    )
    assert set(predictions_by_id.values()) <= set(target.classes)


def test_class_without_examples_does_not_shift_label_indices(spark):
    train_df = make_df(
        spark,
        [("awful", "b"), ("great", "c"), ("great 👍", "c"), ("x", "?")],
        "review STRING, y STRING",
    )
    model = TextClassifier.fit(train_df, "y", ["a", "b", "c"])
    expected = [("AWFUL", "b"), ("👍", "c"), ("", "c"), (None, "c")]
    assert_rows_equal(
        model.predict(texts(spark, [text for text, _ in expected]), "guess"), expected
    )


def test_precision_and_recall_per_class(spark):
    counts = [("a", "a", 3), ("a", "b", 1), ("c", "a", 2)]
    metrics_df = evaluation.precision_and_recall(
        make_df(spark, counts, "actual STRING, predicted STRING, reviews BIGINT")
    )
    assert_rows_equal(
        metrics_df, [("a", 0.6, 0.75), ("b", 0.0, None), ("c", None, 0.0)]
    )


def test_imputed_ratings_beat_mean_baseline(spark, sample_dir, tmp_path):
    result = learn.impute_ratings(
        spark, table_path(sample_dir, "landed_reviews"), str(tmp_path)
    )
    rows = result.rows.collect()
    assert all(1 <= predicted <= 5 for _, _, predicted in rows)
    actual, predicted = np.array([row[1:] for row in rows if row["rating"]]).T
    rmse = math.sqrt(np.mean((actual - predicted) ** 2))
    assert rmse <= 0.8 * actual.std()
    assert result.reports["errors"].first()["model_rmse"] == pytest.approx(rmse)


def assert_loss_near_minimum(reviews_df, lexicon_df) -> None:
    scored_rows = reviews_df.select("review", "sentiment_score").dropna().collect()
    word_sets = [
        set(regex.findall(r"\p{L}{2,}", review.lower())) for review, _ in scored_rows
    ]
    doc_freqs = {
        word: n
        for word, n in Counter(word for words in word_sets for word in words).items()
        if n >= 5
    }
    lexicon_rows = lexicon_df.collect()
    assert {word: n for word, n, _ in lexicon_rows} == doc_freqs

    features = np.array(
        [[word in words for word, _, _ in lexicon_rows] for words in word_sets],
        dtype=float,
    )
    scores = np.array([score for _, score in scored_rows])
    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(lexicon_rows)), features.T @ scores
    )
    learned_weights = np.array([weight for _, _, weight in lexicon_rows])
    min_loss, loss = (
        np.sum((scores - features @ w) ** 2) + 10 * w @ w
        for w in (optimal_weights, learned_weights)
    )
    assert loss <= 1.005 * min_loss


def test_learned_lexicon_loss_is_near_minimum(spark, sample_dir):
    reviews_df = read_table(spark, sample_dir, "labelled_reviews")
    assert_loss_near_minimum(reviews_df, learn_lexicon(reviews_df))


def test_lexicon_loss_is_near_minimum_when_too_large_to_inline(spark, configure):
    configure(INLINE_ENTRIES_SETTING, 0)
    true_weights = {"good": 0.5, "bad": -0.6, "fast": 0.2, "slow": -0.3, "fee": -0.1}
    word_samples = [random.Random(n).sample(sorted(true_weights), 2) for n in range(60)]
    rows = [
        labelled(
            n,
            review=" ".join(["app", *words]),
            sentiment_score=0.2 + sum(map(true_weights.get, words)),
        )
        for n, words in enumerate(word_samples)
    ]
    reviews_df = make_df(
        spark, [*rows, labelled(-1, sentiment_score=math.nan)], schemas.LABELLED_REVIEWS
    ).coalesce(1)
    assert_loss_near_minimum(reviews_df, learn_lexicon(reviews_df))


def test_clusters_converge_and_explain_some_variance(spark, sample_dir, tmp_path):
    result = learn.cluster_general_reviews(
        spark, table_path(sample_dir, "labelled_reviews"), sample_dir, str(tmp_path)
    )

    rows = spark.read.parquet(str(tmp_path / "assignments")).collect()
    vocabulary = sorted({word for row in rows for word in row["words"]})
    vectors = np.array(
        [[word in row["words"] for word in vocabulary] for row in rows], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cluster_ids = np.array([row["cluster"] for row in rows])
    distances = np.array(
        [
            ((vectors - vectors[cluster_ids == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(8)
        ]
    )
    assert len(vocabulary) == 200
    assert np.mean(distances.argmin(axis=0) == cluster_ids) >= 0.98
    assert (
        np.choose(cluster_ids, distances).sum()
        <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert_rows_equal(
        result.reports["clusters"].select("cluster", "reviews"),
        Counter(cluster_ids.tolist()).items(),
    )


def test_distinct_documents_get_separate_clusters_when_fewer_than_k(spark):
    rows = [(1, ["b", "a"]), (2, ["a", "b", "a"]), (3, ["c"]), (4, [])]
    documents_df = make_df(spark, rows, "id INT, words ARRAY<STRING>")
    assert_rows_equal(
        cluster_documents(documents_df).select("id", "cluster"),
        [(1, 0), (2, 0), (3, 1)],
    )


def test_topic_model_recovers_two_synthetic_topics(spark):
    words_by_bank = {
        "A": ["login", "otp", "password", "pin"],
        "B": ["charge", "fee", "price", "tariff"],
    }
    rows = [
        (bank, random.Random(n).sample(words, 3))
        for bank, words in words_by_bank.items()
        for n in range(300)
    ]
    documents_df = make_df(
        spark, [*rows, ("C", []), ("C", ["rare"])], "bank STRING, words ARRAY<STRING>"
    )

    shares = topic_shares(documents_df, topics=2, top_words=4).collect()

    assert sum(row["reviews"] for row in shares if row["bank"] == "C") == 2
    assert [tuple(row) for row in shares if row["topic"] is None] == [
        ("C", None, None, None, 1)
    ]
    for bank, words in words_by_bank.items():
        minor, major = sorted(
            (row for row in shares if row["bank"] == bank), key=lambda row: row["share"]
        )
        assert sorted(major["leading_words"].split(", ")) == words
        assert (major["reviews"], minor["reviews"]) == (300, 0)
        assert major["share"] + minor["share"] == pytest.approx(1)


def test_neighbours_are_matched_by_context_and_classified_by_spelling(spark):
    # Synthetic reviews; the misspellings are intentional.
    review_counts = {
        "transfer": 20,
        "payment": 9,
        "transfre": 2,
        "traaansfer": 1,
        "transfers": 3,
        "rarity": 1,
    }
    contents = [
        f"my {word} failed so this {word} hangs"
        for word, count in review_counts.items()
        for _ in range(count)
    ]
    contents += [
        f"add {feature} please we want {feature} soon"
        for feature in ("dark mode", "widgets")
    ] * 6
    contents += [
        f"the {step} code for {step} expired" for step in ("activation", "signup")
    ] * 6
    theme_rows = [
        (1, "T", keyword)
        for keyword in ("transfer", "dark mode", "activat", "unused", ":)")
    ]

    neighbours_df = keyword_neighbours(
        texts(spark, [*contents, "", None]), make_df(spark, theme_rows, schemas.THEMES)
    )

    expected = [
        ("transfer", "synonym", "payment"),
        ("transfer", "misspelling", "transfre"),
        ("transfer", "misspelling", "traaansfer"),
        ("transfer", "variant", "transfers"),
        ("dark mode", "synonym", "widgets"),
        ("activat", "variant", "activation"),
        ("activat", "synonym", "signup"),
    ]
    assert_rows_equal(
        neighbours_df.select("keyword", "relation", "suggestion"), expected
    )


def test_synonyms_exclude_spurious_context_matches(spark, sample_dir):
    synonyms_df = queries.keyword_neighbours(spark, sample_dir).filter(
        "relation = 'synonym'"
    )
    synonyms = set(synonyms_df.select("keyword", "suggestion").collect())
    assert ("loan", "mortgage") in synonyms
    assert not synonyms & {
        ("ugly", "saturday"),
        ("ugly", "village"),
        ("cheap", "gold"),
        ("cheap", "campus"),
    }
