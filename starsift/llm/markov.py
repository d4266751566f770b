"""Character-level language models for accepted and rejected strings, stored and applied as DataFrames.

Each is a variable-order Markov model with Witten-Bell smoothing: the more distinct characters follow a context,
the more weight goes to the next shorter context. Rare contexts back off entirely.
Counts cover every example and are never collected to the driver. Uses only DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.operators.joins import salted_join
from starsift.sources import scratch

MAX_CONTEXT = 4
MIN_CONTEXT_COUNT = 2

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MarkovModelPair:
    """Per-class character n-gram counts (``grams``) and total and distinct successor counts (``contexts``)."""

    grams: DataFrame
    contexts: DataFrame
    max_context: int


def fit(
    examples: DataFrame,
    max_context: int = MAX_CONTEXT,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> MarkovModelPair:
    """Count n-grams in ``examples(string, is_rejected)`` with contexts of 0 to ``max_context`` characters."""
    by_window = examples.select(
        "is_rejected", explode(_char_windows(max_context)).alias("window")
    ).groupBy("window")
    is_rejected = col("is_rejected")
    window_counts = by_window.agg(
        count_if(~is_rejected).alias("accepted"),
        count_if(is_rejected).alias("rejected"),
    )
    grams = scratch.stage(
        _explode_suffixes(window_counts)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )

    def successor_counts(label: str) -> Column:
        summary = struct(
            F.sum(label).alias("total"), count_if(col(label) > 0).alias("kinds")
        )
        return when(F.sum(label) >= max(min_context_count, 1), summary).alias(
            f"after_{label}"
        )

    return MarkovModelPair(
        grams,
        grams.groupBy(_gram_context().alias("context")).agg(
            *map(successor_counts, _CLASSES)
        ),
        max_context,
    )


def log_ratios(strings: DataFrame, model: MarkovModelPair) -> DataFrame:
    """Score a materialized table ``strings(id, string)``, returning ``id`` and ``log_ratio``.

    ``log_ratio`` is the per-character log-likelihood under the rejected model minus that under the accepted model,
    so positive values favor rejection. The end-of-string marker counts as a character, so empty strings are scored
    too. Each distinct window is evaluated once.
    """
    occurrences = strings.select(
        "id", explode(_char_windows(model.max_context)).alias("window")
    )
    ratios = scratch.stage(
        _window_ratios(scratch.stage(occurrences.select("window").distinct()), model)
    )
    # Sum as decimals so that order-dependent rounding cannot move a score across a threshold.
    mean_ratio = F.sum(col("ratio").cast("decimal(18,12)")).cast("double") / count("*")
    return (
        salted_join(occurrences, ratios, ["window"])
        .groupBy("id")
        .agg(mean_ratio.alias("log_ratio"))
    )


def _window_ratios(windows: DataFrame, model: MarkovModelPair) -> DataFrame:
    suffixes = _explode_suffixes(windows)
    gram_counts = (
        suffixes.select("gram")
        .distinct()
        .join(model.grams, "gram", "left")
        .withColumn("context", _gram_context())
    )
    # Each context has at most one row per character in the alphabet, so this join has no hot key.
    gram_stats = gram_counts.join(model.contexts, "context", "left")
    level = struct(
        F.length("gram"), *_CLASSES, *(f"after_{label}" for label in _CLASSES)
    )
    levels = sort_array(collect_list(level)).alias("levels")
    backoff_levels = (
        salted_join(suffixes, gram_stats, ["gram"]).groupBy("window").agg(levels)
    )

    def log_probability(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            successors = level[f"after_{label}"]
            smoothed_prob = (
                coalesce(level[label], lit(0)) + successors.kinds * backoff_prob
            ) / (successors.total + successors.kinds)
            return coalesce(smoothed_prob, backoff_prob)

        return log(aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate))

    return backoff_levels.select(
        "window",
        (log_probability("rejected") - log_probability("accepted")).alias("ratio"),
    )


def _char_windows(max_context: int) -> Column:
    """Return each character with its preceding context. A regex lookahead takes linear time, unlike ``substring``."""
    padded = concat(lit(_START * max_context), "string", lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)


def _explode_suffixes(windows: DataFrame) -> DataFrame:
    lengths = sequence(lit(1), F.length("window"))
    return windows.withColumn(
        "gram", explode(transform(lengths, lambda length: right("window", length)))
    )


def _gram_context() -> Column:
    return left("gram", F.length("gram") - 1)
