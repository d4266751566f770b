"""Cost-based ordering and short-circuit evaluation of rejection rules. Uses no UDFs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    reflect,
    struct,
    when,
)

from starsift.functions.arrays import let, with_column_once
from starsift.llm.corpus import text_or_empty
from starsift.llm.text_measures import TextMetrics, evaluate_text_metrics

SAMPLE_SIZE = 2_000


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text. A null result counts as a pass."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its mean cost per sampled document and its rejection rate on documents that pass earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[CascadeStep]:
    """Order the rules by rejections per unit of cost, measured on about ``sample_size`` documents.

    Each step counts only documents that passed the earlier rules, so redundant rules rank lower.
    Ties are broken by lower cost, then input order. An empty sample preserves the input order.
    Ordering affects performance and which rule is reported for a rejection, never whether a document passes.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    profiled = with_column_once(
        sample,
        "trials",
        evaluate_text_metrics(
            text_or_empty(), lambda metrics: _profile_rules(metrics, rules)
        ),
    )
    times = array(
        *(F.sum(col("trials")[index].nanoseconds) for index in range(len(rules)))
    )
    outcomes = (
        profiled.groupBy(col("trials.rejected"))
        .agg(count("*").alias("size"), times.alias("times"))
        .collect()
    )

    num_sampled = max(sum(outcome.size for outcome in outcomes), 1)
    total_times = [
        sum(outcome.times[index] for outcome in outcomes) for index in range(len(rules))
    ]
    costs = {
        index: max(total / num_sampled, 1.0) for index, total in enumerate(total_times)
    }
    steps = []
    while costs:
        num_remaining = max(sum(outcome.size for outcome in outcomes), 1)
        rates = {
            index: sum(outcome.size for outcome in outcomes if outcome.rejected[index])
            / num_remaining
            for index in costs
        }
        best = max(
            costs, key=lambda index: (rates[index] / costs[index], -costs[index])
        )
        steps.append(CascadeStep(rules[best], costs.pop(best), rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return steps


def first_rejection(metrics: TextMetrics, steps: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(step.rule.rejects(metrics), step.rule.name) for step in steps),
        lit(None).cast("string"),
    )


def _profile_rules(metrics: TextMetrics, rules: Sequence[Rule]) -> Column:
    """Evaluate and time every rule, using the executor's clock to exclude scheduling and read time."""

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rule(rule: Rule) -> Column:
        return let(
            nano_time(),
            lambda start_ns: struct(rule.rejects(metrics), nano_time() - start_ns),
        )

    return array(*map(profile_rule, rules)).cast(
        "ARRAY<STRUCT<rejected: BOOLEAN, nanoseconds: BIGINT>>"
    )
