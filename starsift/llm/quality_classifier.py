"""Document quality classification using quadratic discriminant analysis (QDA) on a few text statistics.

Good prose clusters tightly on these features while low-quality text varies widely. Per-class covariances capture
this, which a linear model cannot. Scoring is a single pass with no shuffle, and the model is two small matrices.
"""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.functions.arrays import with_column_once
from starsift.llm import discriminant, workers
from starsift.llm.corpus import unique_column_name, text_or_empty
from starsift.llm.discriminant import Discriminant
from starsift.llm.examples import sample_examples

MAX_EXAMPLES_PER_LABEL = 20_000

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]\\^~",
)
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    np.int64,
)
# Smooth with pseudo-counts of typical prose so that very short texts do not get extreme values by chance.
_PRIOR_WORDS = 20
_PRIOR_WORD_LENGTH = 5
_PRIOR_SHORT_SHARE = 0.4
_SHORT_WORD_LENGTH = 3


def statistics(text: str) -> list[float]:
    """Extract features from the full text, applying log to sizes and arcsine square root to ratios for normality."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = len(words) + _PRIOR_WORDS
    n_chars = int(word_lengths.sum()) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    char_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text.encode(), np.uint8), minlength=256
    )

    short_words = (
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH)
        + _PRIOR_WORDS * _PRIOR_SHORT_SHARE
    )
    top_word_count = max(Counter(words).values(), default=0)
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    repeated_trigrams = max(len(words) - 2, 0) - len(
        set(zip(words, words[1:], words[2:]))
    )
    repeated_line_chars = sum(map(len, lines)) - sum(map(len, set(lines)))

    sizes = [n_words, n_chars / n_words, n_words / (len(lines) + 1)]
    ratios = [
        *(char_class_counts / n_chars),
        *(
            count / n_words
            for count in (
                short_words,
                top_word_count,
                adjacent_repeats,
                repeated_trigrams,
            )
        ),
        repeated_line_chars / (len(text) + 1),
    ]
    return [*map(math.log, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


NUM_FEATURES = len(statistics(""))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
) -> Discriminant:
    """Train on documents that ``labels(doc_id, label)`` marks as good (1) or bad (0); see ``sample_examples``.

    Collects only the features, for at most ``max_examples_per_label`` documents per label. The class prior uses all
    labels. If either class is missing, every text is scored with that prior, which is 0.5 when there are no labels.
    """
    examples = sample_examples(docs, labels, max_examples_per_label)
    extract_features = workers.per_value(docs.sparkSession, statistics, "ARRAY<DOUBLE>")
    table = (
        examples.rows.select("draw", "label", extract_features("text").alias("point"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    n_bad, n_good = examples.totals
    return discriminant.fit_cross_validated(
        features, table["label"].to_numpy(), math.log((n_good + 1) / (n_bad + 1))
    )


def score(docs: DataFrame, model: Discriminant, into: str = "score") -> DataFrame:
    """Add the probability that each document's full text is high quality. Null and empty texts are also scored."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        features = np.array([statistics(text) for text in texts.to_pylist()]).reshape(
            -1, NUM_FEATURES
        )
        return pa.array(model.probability(features))

    return with_column_once(
        docs,
        into,
        workers.per_batch(docs.sparkSession, predict_batch, "DOUBLE")(text_or_empty()),
    )


def drop_low_quality(
    docs: DataFrame, model: Discriminant, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score(docs, model, into=score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
