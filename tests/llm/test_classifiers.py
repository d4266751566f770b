"""Tests for the quality and toxicity classifiers: numerical correctness, example sampling and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import discriminant, noisy_or, queries, toxicity
from starsift.llm.examples import sample_examples
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text, read_rows, write_corpus

SCORES = {
    "quality": (queries.quality_scores, 3, 1),
    "toxic": (queries.toxicity_scores, 5, 0),
}


def is_held_out(label: str, doc_id: int) -> bool:
    _, n_folds, held_out_fold = SCORES[label]
    return zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold


@pytest.mark.parametrize(
    ("label", "min_recalls"), [("quality", (0.9, 0.98)), ("toxic", (0.95, 0.6))]
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, sample_dir, label, min_recalls
):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", label))
    rows = SCORES[label][0](spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(label, row.doc_id)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    for cls, min_recall in enumerate(min_recalls):
        assert (
            confusion_matrix[cls, cls]
            >= min_recall * (confusion_matrix[cls, 0] + confusion_matrix[cls, 1])
            > 0
        )


@pytest.mark.parametrize("label", SCORES)
def test_scores_edge_case_rows_without_held_out_label_leakage(
    spark, mixed_dir, mixed_rows, tmp_path, label
):
    labels = read_rows(mixed_dir, "labels", "doc_id", "quality", "toxic")
    held_out_labels = [
        (doc_id, doc_id % 2, doc_id % 2)
        for doc_id in range(100, 300)
        if is_held_out(label, doc_id)
    ]
    query = SCORES[label][0]
    rows = query(spark, mixed_dir).collect()
    assert len(rows) == len(mixed_rows) and all(0 <= row.score <= 1 for row in rows)
    assert_rows_equal(
        query(spark, write_corpus(tmp_path, mixed_rows, labels + held_out_labels, [])),
        rows,
    )


def test_sampling_caps_examples_per_label_and_excludes_ambiguous_rows(spark):
    rows = [
        (1, None),
        (2, "both"),
        (3, "one"),
        (3, "other"),
        *((n, "text") for n in range(10, 30)),
    ]
    docs_df = documents(spark, rows, "label")
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 1),
        (4, 1),
        (10, 7),
        (10, None),
        *((n, 0) for n in range(10, 30)),
    ]
    examples = sample_examples(
        docs_df, make_df(spark, labels, "doc_id BIGINT, label INT"), max_per_label=3
    )
    assert examples.totals == (20, 1)
    assert_rows_equal(examples.rows.drop("draw"), [(1, ""), *[(0, "text")] * 3])


def test_gaussian_log_density_matches_closed_form():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 3))
    mean = rng.normal(size=3)
    covariance = np.cov(rng.normal(size=(3, 9)))
    squared_distances = [
        (point - mean) @ np.linalg.inv(covariance) @ (point - mean) for point in points
    ]
    expected = -(np.array(squared_distances) + np.linalg.slogdet(covariance)[1]) / 2
    assert discriminant.Gaussian.of(mean, covariance).log_density(
        points
    ) == pytest.approx(expected)


def test_separates_equal_mean_classes_by_variance_despite_constant_feature():
    rng = np.random.default_rng(0)
    labels = np.arange(2_000) % 2
    features = (
        rng.normal(size=(2_000, 5))
        * np.where(labels, 1, 8)[:, None]
        * [1, 1, 100, 0.01, 0]
    )
    model = discriminant.fit_cross_validated(
        features[:1_000], labels[:1_000], prior_log_odds=0
    )
    assert (
        np.mean((model.probability(features[1_000:]) >= 0.5) == labels[1_000:]) > 0.97
    )


def test_noisy_or_gradient_matches_finite_differences():
    data = noisy_or.Bags(
        *map(
            np.array,
            ([0, 1, 1, 0], [0, 0, 1, 2], [0, 0, 1], [1, 0, 1], [1.0, 2.0, 1.0]),
        )
    )

    def loss(w0: float, w1: float, leak: float) -> float:
        hazards = noisy_or.hazard(np.array([w0 + w1, w1, w0]))
        p_neg_both, p_neg_w1, p_neg_w0 = 1 - noisy_or.probability(hazards)
        p_no_leak = np.exp(-leak)
        return (
            -np.log(1 - p_no_leak * p_neg_both * p_neg_w1)
            - 2 * np.log(p_no_leak * p_neg_w0)
            - np.log(1 - p_no_leak)
        )

    params = np.array([0.7, 1.9, 0.1])
    weight_grad, leak_grad = noisy_or.loss_gradient(data, params[:2], params[2])
    assert [*weight_grad, leak_grad] == pytest.approx(
        [(loss(*params + d) - loss(*params - d)) / 2e-6 for d in 1e-6 * np.eye(3)]
    )


def test_locates_toxic_sentence_in_long_text_using_document_level_labels(spark):
    # "Grobnik" is an insult made up for the test.
    insertions = [
        f" grobnik{'s' * (n % 3)} " if n % 4 == 0 else " " for n in range(120)
    ]
    rows = [
        (n, generate_text(n, 40) + insertion + generate_text(-n, 40))
        for n, insertion in enumerate(insertions)
    ]
    labels_df = make_df(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], "doc_id BIGINT, label INT"
    )
    model = toxicity.train(
        documents(spark, rows),
        labels_df,
        toxicity.TrainingConfig(max_chars_per_label=40_000),
    )

    long_text = f"İ😀 {generate_text(999, 30_000)}."
    insult = "Lo GROBNIKISH den!"
    test_df = documents(
        spark, [(1, long_text), (2, f"{long_text} {insult} Ki."), (3, None)], "score"
    )
    scored_df = toxicity.score(test_df, model)

    clean_row, toxic_row, null_row = sorted(scored_df.collect())
    assert null_row.score <= clean_row.score < 0.5 < toxic_row.score
    assert clean_row.offending == null_row.offending == []
    assert [
        toxic_row.text[sentence.start : sentence.end]
        for sentence in toxic_row.offending
    ] == [insult]


def test_stem_cue_matches_only_as_prefix_of_longer_word():
    cues = toxicity.CueVocabulary([" grob-", " grob"])
    assert cues.locate("Grob. Grobs! Agrobs. Grob-ki") == [
        (0, 5, [1]),
        (6, 12, [0, 1]),
        (21, 28, [1]),
    ]


def test_feature_that_only_co_occurs_gets_positive_weight():
    # Ten positive bags have feature 0, five of them also feature 1, and ten negative bags have neither.
    features = np.repeat([0, 1], [10, 5])
    bags = np.r_[0:10, 0:5]
    data = noisy_or.Bags(
        features, np.arange(15), bags, np.repeat([1, 0], 10), np.ones(20)
    )
    (common_weight, rare_weight), _ = noisy_or.fit(data, n_features=2)
    assert common_weight > rare_weight > 0.1
