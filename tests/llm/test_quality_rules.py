"""Tests for text metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, repeat, sha2

from starsift.llm import quality_rules, queries
from starsift.llm.cascade import Rule, CascadeStep, first_rejection, plan_cascade
from starsift.llm.text_measures import evaluate_text_metrics
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text, read_rows


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_base_metrics_match_python_reference(spark, mixed_rows):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(60)]
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "# ", "\n"], [9, 4, 1, 1], k=length))
        for length in range(150)
    ]
    boundary_texts = [
        " ".join(unique_words[:n_unique] + unique_words[:n_repeated])
        for n_unique, n_repeated in ((19, 0), (20, 0), (51, 9), (50, 9))
    ]
    rows = mixed_rows + list(enumerate(repetitive_texts + boundary_texts, 1_000))
    audit_df = quality_rules.audit_quality(
        documents(spark, rows, "n_words"), sample_size=20
    )
    assert_rows_equal(
        audit_df.drop("text", "kept"),
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    words = generate_text(1).split()
    expected = {
        generate_text(1): None,
        None: "too_few_words",
        " ".join(words * 2): "repeated_passages",
        "# ".join(words): "many_symbols",
        generate_text(1).upper(): "mostly_capitals",
        "! ".join(words): "many_exclamations",
        " ".join(word * 9 for word in words): "odd_word_length",
        " 12 ".join(words): "many_words_without_letters",
        "".join(
            f"{word}\nmenu\nhome\n" for word in dict.fromkeys(words)
        ): "mostly_repeated_lines",
    }
    result_df = quality_rules.apply_rules(documents(spark, enumerate(expected), "kept"))
    assert_rows_equal(
        result_df.drop("doc_id"),
        [(text, reason is None, reason) for text, reason in expected.items()],
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_expensive(predicate):
        return lambda text: (
            F.length(sha2(repeat(text.content, 50_000), 512)) > 0
        ) & predicate(text)

    rules = [
        Rule("never", lambda text: text.n_words() < 0),
        Rule("costly", make_expensive(lambda text: text.n_words() > 4)),
        Rule("cheap", lambda text: text.n_words() <= 3),
    ]
    steps = plan_cascade(
        documents(spark, [(n, "word " * (n % 10 + 1)) for n in range(100)]), rules
    )
    rates = [(step.rule.name, step.rejection_rate) for step in steps]
    assert rates == [("cheap", 0.3), ("costly", 6 / 7), ("never", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda text: raise_error(text.content).isNull())
    rules = [Rule("short", lambda text: text.n_words() < 2), raising_rule]
    reason_col = evaluate_text_metrics(
        col("text"),
        lambda text: first_rejection(text, [CascadeStep(rule, 1, 1) for rule in rules]),
    )
    assert_rows_equal(documents(spark, [(1, "word")]).select(reason_col), [("short",)])


def test_keeps_high_quality_documents_passing_base_rules_and_rejects_most_low_quality(
    spark, sample_dir
):
    quality_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
