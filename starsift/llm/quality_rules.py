"""Heuristic quality filtering with a short-circuiting rule cascade. Uses only DataFrame functions, with no shuffle.

The rules check text structure rather than vocabulary, so they apply to any language with space-delimited
words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide, when

from starsift.functions.arrays import let, with_column_once
from starsift.llm.cascade import SAMPLE_SIZE, Rule, first_rejection, plan_cascade
from starsift.llm.corpus import text_or_empty, with_struct_fields
from starsift.llm.text_measures import SYMBOLS, TextMetrics, evaluate_text_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _exceeds_percent(percent: int, count: Column, total: Column) -> Column:
    return 100 * count > percent * total


BASE_RULES = (
    Rule("too_few_words", lambda metrics: metrics.n_words() < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda metrics: _exceeds_percent(
            MAX_REPEAT_PERCENT, metrics.n_repeat_words(), metrics.n_words()
        ),
    ),
)
SHAPE_RULES = (
    Rule(
        "many_symbols",
        lambda metrics: _exceeds_percent(
            10, metrics.n_chars_in(SYMBOLS), metrics.n_words()
        ),
    ),
    Rule(
        "mostly_capitals",
        lambda metrics: _exceeds_percent(
            50, metrics.n_chars_in(r"\p{Lu}"), metrics.word_chars
        ),
    ),
    Rule(
        "many_exclamations",
        lambda metrics: _exceeds_percent(
            30, metrics.n_chars_in("!"), metrics.n_words()
        ),
    ),
    Rule(
        "odd_word_length",
        lambda metrics: ~try_divide(metrics.word_chars, metrics.n_words()).between(
            2, 15
        ),
    ),
    Rule(
        "many_words_without_letters",
        lambda metrics: _exceeds_percent(
            40, metrics.n_words_without_letters(), metrics.n_words()
        ),
    ),
    Rule(
        "mostly_repeated_lines",
        lambda metrics: _exceeds_percent(50, metrics.n_dup_lines(), metrics.n_lines()),
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + SHAPE_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade that the full text fails.

    This is the fast path for filtering, since no further metrics are computed once a text is rejected. The default
    rules reject null or empty text for having too few words.
    """
    steps = plan_cascade(docs, rules, sample_size)
    evaluated = with_column_once(
        docs,
        "rejected_by",
        evaluate_text_metrics(
            text_or_empty(), lambda metrics: first_rejection(metrics, steps)
        ),
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def audit_quality(
    docs: DataFrame, rules: Sequence[Rule] = SHAPE_RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Evaluate ``BASE_RULES`` and ``rules``, and report the base metrics for every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
    ``kept``. The base rules are evaluated from these metrics, and the ``rules`` cascade runs only on texts that pass.
    Null or empty text has 0 for every metric and fails the base rules.
    """
    steps = plan_cascade(docs, rules, sample_size)

    def build_report(metrics: TextMetrics) -> Column:
        def with_rule_results(base: Column) -> Column:
            base_failed = (base.n_words < MIN_WORDS) | _exceeds_percent(
                MAX_REPEAT_PERCENT, base.n_repeat_words, base.n_words
            )
            passed = when(base_failed, False).otherwise(
                first_rejection(metrics, steps).isNull()
            )
            return base.withField("base_failed", base_failed).withField("kept", passed)

        base_metrics = struct(
            metrics.n_words().alias("n_words"),
            metrics.word_chars.alias("word_chars"),
            metrics.n_chars_in(SYMBOLS).alias("n_symbols"),
            metrics.n_dup_lines().alias("n_dup_lines"),
            metrics.n_repeat_words().alias("n_repeat_words"),
        )
        return let(base_metrics, with_rule_results)

    return with_struct_fields(
        docs, evaluate_text_metrics(text_or_empty(), build_report)
    )
