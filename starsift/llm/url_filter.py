"""URL filtering by allow/block rules, with a character-level Markov classifier for URLs that match no rule.

DataFrame functions only. Pass only the columns you need, since joining the scores back shuffles the rows once.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.concurrency import run_concurrently
from starsift.llm import markov
from starsift.llm.calibration import calibrate_scores
from starsift.llm.corpus import unique_column_name
from starsift.operators.joins import salted_join
from starsift.sources import scratch

ALLOW, BLOCK = "allow", "block"
MIN_BLOCK_PROBABILITY = 0.9
# Words commonly found in the hostnames of gambling, pharmacy, adult and piracy spam.
SPAM_WORDS = (
    "bets betting casino jackpot poker roulette slots cialis pills viagra escort porn xxx keygen torrent warez"
).split()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a lowercase ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has
    no ``://``. The longest matching rule takes precedence, with ties broken by list order.
    """
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})

    def matches(rule: UrlRule) -> Column:
        return concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    null_string = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(when(matches(rule), rule.name) for rule in longest_first), null_string
            ),
            "verdict": coalesce(
                *(when(matches(rule), rule.verdict) for rule in longest_first),
                null_string,
            ),
        }
    )


def host_has_word(words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return whether any alphabetic token in ``host`` exactly matches one of the lowercase ``words``."""
    return arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))


def classify_unmatched_urls(
    pages: DataFrame,
    min_block_probability: float = MIN_BLOCK_PROBABILITY,
    max_context: int = markov.MAX_CONTEXT,
    suspect: Column | None = None,
) -> DataFrame:
    """Fill in each null ``verdict`` using character models trained on the allowed and blocked ``url`` values.

    Full URLs are ASCII-lowercased and deduplicated, with null treated as empty. A URL with both verdicts is labelled
    as blocked. Two-fold cross-fitting prevents label leakage and lets every example be used to calibrate
    ``log_ratio`` into ``block_probability``. Both columns are added. If either class has too few examples to
    calibrate, the probability is null and unmatched URLs are allowed.

    A small rule set gives unrepresentative training data: from a single blocked directory, the models learn to block
    the whole site. Pass a heuristic such as ``host_has_word`` as ``suspect`` to add weak labels. A URL is then also
    labelled as blocked where the heuristic is true, and an unmatched URL as allowed where it is false. Weak labels
    are used only for training: they never set a verdict directly or override an existing one.
    """
    normalised_url = _lower_ascii(coalesce(col("url"), lit("")))
    is_blocked = col("verdict") == BLOCK
    is_rejected = is_blocked if suspect is None else greatest(is_blocked, suspect)
    distinct_urls = pages.groupBy(normalised_url.alias("string")).agg(
        F.max(is_rejected).alias("is_rejected")
    )
    with_folds = distinct_urls.withColumn("half", pmod(xxhash64("string"), lit(2)))
    urls = scratch.stage(with_folds.withColumn("id", monotonically_increasing_id()))

    def score_fold(fold: int) -> DataFrame:
        model = markov.fit(
            urls.filter(col("half") != fold).dropna(subset="is_rejected"), max_context
        )
        return markov.log_ratios(urls.filter(col("half") == fold), model)

    first_fold, second_fold = run_concurrently(
        pages.sparkSession, [partial(score_fold, fold) for fold in (0, 1)]
    )
    scored = scratch.stage(urls.join(first_fold.union(second_fold), "id"))
    probability = calibrate_scores(
        scored.dropna(subset="is_rejected"), "log_ratio", "is_rejected"
    )

    key = unique_column_name(pages, "address")
    scores = unique_column_name(pages, "scores")
    lookup = scored.select(
        col("string").alias(key),
        struct("log_ratio", probability.alias("chance")).alias(scores),
    )
    predicted_verdict = when(
        col(scores).chance >= min_block_probability, BLOCK
    ).otherwise(ALLOW)
    output_cols = {
        "verdict": coalesce("verdict", predicted_verdict),
        "log_ratio": col(scores).log_ratio,
        "block_probability": col(scores).chance,
    }
    return (
        salted_join(pages.withColumn(key, normalised_url), lookup, [key])
        .withColumns(output_cols)
        .drop(key, scores)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
