"""Detection of toxic documents and their offending sentences, trained on document-level labels.

Sentences are scored on cues (words, stems and character n-grams), so inflected and compound insults are detected in
any language. A document is toxic if any sentence is (see ``noisy_or``), so one insult in a long text is not diluted.
Spark counts and selects the cues, and only their occurrences in a bounded sample are collected to the driver for
training. Scoring is a single pass with no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    sequence,
    substring,
    try_divide,
    when,
)

from starsift.llm import noisy_or, workers
from starsift.llm.corpus import text_or_empty, with_struct_fields
from starsift.llm.examples import LABELS, sample_examples
from starsift.sources import scratch

CUE_LENGTHS = range(4, 9)
MIN_CUE_LIFT = 2
TOXICITY_THRESHOLD = 0.5
STEM_WILDCARD = "-"

# A sentence ends at terminal punctuation, a newline, or the first space after 400 characters.
_SENTENCE_PATTERN = re.compile(
    r"[^\s.!?…。！？][^.!?…。！？\n]{0,400}[^\s.!?…。！？]*[.!?…。！？]*"
)
# Control characters, whitespace, and ASCII, Latin-1, general and CJK punctuation.
_SEPARATOR_PATTERN = re.compile(
    r"[\x00-\x1f!-/:-@\[-`{-\xbf\u1680\u2000-\u206f\u3000-\u3003！，？]"
)
# For cue selection, words longer than 40 characters are split into chunks.
_WORD_PATTERN = re.compile(r"[^ ]{1,40}")
_PREDICTION_TYPE = "STRUCT<score: DOUBLE, offending: ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits on the documents and characters sampled per label, and on the number of cues.

    A cue is a candidate if the log-likelihood ratio of its being more frequent in toxic documents is at least
    ``min_evidence``.
    """

    max_examples_per_label: int = 10_000
    max_chars_per_label: int = 30_000_000
    max_cues: int = 20_000
    min_evidence: float = 7.0


@dataclass(frozen=True)
class CueVocabulary:
    """Lowercase substrings of words, in which a space marks a word boundary.

    A stem ends with ``STEM_WILDCARD`` and matches only if the word continues. Weights are non-negative, so this is
    the only way to distinguish a set of insults from a harmless word that is their common prefix.
    """

    strings: Sequence[str]

    def locate(self, text: str) -> list[tuple[int, int, list[int]]]:
        """Return the start, end and distinct cue indices of each sentence that contains a cue."""
        matches = self._hits(_normalise_text(text)) if self.strings else []
        if not matches:
            return []
        spans = [sentence.span() for sentence in _SENTENCE_PATTERN.finditer(text)]
        starts = [start for start, _ in spans]
        cues_by_sentence: dict[int, set[int]] = {}
        for last_pos, cue in matches:
            # Padding shifts the normalised text by one, and only a cue's last character can fall after its word.
            cues_by_sentence.setdefault(
                bisect_right(starts, last_pos - 2) - 1, set()
            ).add(cue)
        return [
            (*spans[sentence], sorted(cues))
            for sentence, cues in cues_by_sentence.items()
        ]

    def _hits(self, normalised: str) -> list[tuple[int, int]]:
        """Return the inclusive end position and cue index of each match."""
        return [
            (last_pos, index)
            for last_pos, variants in self._automaton.iter(normalised)
            for index, is_stem in variants
            if not is_stem or normalised[last_pos + 1] != " "
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for index, cue in enumerate(self.strings):
            pattern = cue.removesuffix(STEM_WILDCARD)
            automaton.add_word(
                pattern, [*automaton.get(pattern, []), (index, pattern != cue)]
            )
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with one weight per cue and a leak term, the hazard of a document with no cues."""

    cues: CueVocabulary
    weights: np.ndarray
    leak: float

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the probability that the text is toxic, and the start, end and score of each offending sentence.

        A sentence is offending if it reaches the threshold on its own. If only the combined score does, the
        highest-scoring sentences are returned.
        """
        sentences = self.cues.locate(text)
        hazards = noisy_or.hazard(
            np.array([self.weights[cues].sum() for _, _, cues in sentences])
        )
        doc_score = float(noisy_or.probability(self.leak + hazards.sum()))
        scores = noisy_or.probability(hazards)
        cutoff = (
            min(TOXICITY_THRESHOLD, scores.max(initial=0))
            if doc_score >= TOXICITY_THRESHOLD
            else TOXICITY_THRESHOLD
        )
        return doc_score, [
            (start, end, float(prob))
            for (start, end, _), prob in zip(sentences, scores)
            if prob >= cutoff
        ]


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that ``labels(doc_id, label)`` marks as toxic (1) or not (0); see ``sample_examples``.

    If either class is missing, the model has no cues and all texts get the same score: near 1 if there are only
    toxic examples, otherwise near 0.
    """
    examples = sample_examples(docs, labels, config.max_examples_per_label)
    train_df = _limit_to_char_budget(examples.rows, config.max_chars_per_label)
    candidates = _select_cues(train_df, config)
    weights, leak = noisy_or.fit(
        _build_bags(train_df, CueVocabulary(candidates), examples.totals),
        len(candidates),
    )
    active_indices = np.flatnonzero(weights)
    return ToxicityModel(
        CueVocabulary([candidates[index] for index in active_indices]),
        weights[active_indices],
        leak,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's ``score`` and its ``offending`` sentences, with end-exclusive code point offsets.

    A null or empty text has no sentences and gets the model's lowest score.
    """
    return with_struct_fields(
        docs,
        workers.per_value(docs.sparkSession, model.judge, _PREDICTION_TYPE)(
            text_or_empty()
        ),
    )


def _normalise_text(text: str) -> str:
    """Lowercase the text, replace separators with spaces and pad each end with one space.

    Characters map one-to-one. Dotted capital I is replaced first, as it is the only one that lowercases to two.
    """
    return f" {_SEPARATOR_PATTERN.sub(' ', text.replace('İ', 'I').lower())} "


def _distinct_words(text: str) -> list[str]:
    return list(dict.fromkeys(_WORD_PATTERN.findall(_normalise_text(text))))


def _limit_to_char_budget(examples: DataFrame, max_chars: int) -> DataFrame:
    """Keep the examples that fit untruncated within ``max_chars`` characters per label, taken in sampling order."""
    remaining_chars = dict.fromkeys(LABELS, max_chars)
    excluded = []
    for draw, label, length in sorted(
        examples.select("draw", "label", F.length("text")).collect()
    ):
        if length <= remaining_chars[label]:
            remaining_chars[label] -= length
        else:
            excluded.append(draw)
    return (
        examples.filter(f"draw NOT IN ({', '.join(map(str, excluded))})")
        if excluded
        else examples
    )


def _select_cues(examples: DataFrame, config: TrainingConfig) -> list[str]:
    """Select the cues most strongly associated with toxic documents, counting each word once per document."""
    distinct_words_udf = workers.per_value(
        examples.sparkSession, _distinct_words, "ARRAY<STRING>"
    )
    occurrences = examples.select(
        "label", explode(distinct_words_udf("text")).alias("word")
    )
    words = scratch.stage(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), count("*").alias("total")
        )
    )
    toxic_rate = words.select(try_divide(F.sum("toxic"), F.sum("total"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return []

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(observed / (expected_rate * col("total"))), lit(0.0)
        )

    cues = (
        _explode_cues(words)
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    llr = llr_term(col("toxic"), toxic_rate) + llr_term(
        col("total") - col("toxic"), 1 - toxic_rate
    )
    # In a large sample, a frequent cue with tiny lift is significant, but useless to noisy-OR and expensive to match.
    has_min_lift = col("toxic") / toxic_rate >= MIN_CUE_LIFT * (
        col("total") - col("toxic")
    ) / (1 - toxic_rate)
    candidates = cues.filter(has_min_lift & (llr >= config.min_evidence))
    return [
        row.cue
        for row in candidates.orderBy(llr.desc(), "cue")
        .limit(config.max_cues)
        .collect()
    ]


def _explode_cues(words: DataFrame) -> DataFrame:
    """Explode each word into one row per ``cue``: its n-grams and stems of ``CUE_LENGTHS``, and the padded word."""
    size = F.length("word") + 2
    padded = words.withColumns(
        {"padded": concat(lit(" "), "word", lit(" ")), "size": size}
    )
    lengths = array(
        *(when(col("size") > length, length) for length in CUE_LENGTHS), col("size")
    )
    starts = sequence(lit(1), col("size") - col("length") + 1)
    spans = padded.withColumn("length", explode(lengths)).withColumn(
        "start", explode(starts)
    )
    ngram = substring("padded", col("start"), col("length"))
    is_stem = (col("start") == 1) & (col("length") < col("size") - 1)
    variants = when(is_stem, array(ngram, concat(ngram, lit(STEM_WILDCARD)))).otherwise(
        array(ngram)
    )
    return spans.withColumn("cue", explode(variants))


def _build_bags(
    examples: DataFrame, cues: CueVocabulary, label_counts: Sequence[int]
) -> noisy_or.Bags:
    """Collect each example's per-sentence cues into a bag. Weights correct for oversampling of the minority class."""
    locate_udf = workers.per_value(
        examples.sparkSession,
        lambda text: [indices for _, _, indices in cues.locate(text)],
        "ARRAY<ARRAY<INT>>",
    )
    table = (
        examples.select("draw", "label", locate_udf("text").alias("sentences"))
        .toArrow()
        .sort_by("draw")
    )
    labels = table["label"].to_numpy()
    documents = table["sentences"].combine_chunks()
    sentences = documents.flatten()
    sample_weights = (
        np.array(label_counts)[labels] / np.bincount(labels, minlength=2)[labels]
    )
    return noisy_or.Bags(
        features=sentences.flatten().to_numpy().astype(np.intp),
        instances=pc.list_parent_indices(sentences).to_numpy(),
        bags=pc.list_parent_indices(documents).to_numpy(),
        labels=labels,
        weights=sample_weights * len(labels) / max(sum(label_counts), 1),
    )
