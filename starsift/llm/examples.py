"""Sample a bounded set of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when, xxhash64

from starsift.llm.corpus import text_or_empty
from starsift.sources import scratch

LABELS = (0, 1)


@dataclass(frozen=True)
class LabelledSample:
    """A staged DataFrame ``rows(draw, label, text)`` and the document count per label before sampling.

    ``draw`` is a deterministic pseudo-random sort key.
    """

    rows: DataFrame
    totals: tuple[int, int]


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> LabelledSample:
    """Deterministically sample up to ``max_per_label`` documents for each label in ``labels(doc_id, label)``.

    Labels other than 0 and 1 are ignored, and duplicate labels count once. An ID is excluded as ambiguous if it is
    null, has conflicting labels or matches multiple rows of ``docs``. Sampling uses only IDs, and the bounded
    sample is then broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(*LABELS)
    )
    id_occurrences = valid_labels.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).dropna(subset="doc_id")
    is_unambiguous = (F.min("label") == F.max("label")) & (
        count_if(col("label").isNull()) == 1
    )
    labelled_ids = (
        id_occurrences.groupBy("doc_id")
        .agg(when(is_unambiguous, F.min("label")).alias("label"))
        .dropna()
    )
    candidates = scratch.stage(labelled_ids).withColumn("draw", xxhash64("doc_id"))

    totals = candidates.select(
        *(count_if(col("label") == label) for label in LABELS)
    ).first()
    negative, positive = (
        candidates.filter(col("label") == label).orderBy("draw").limit(max_per_label)
        for label in LABELS
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    return LabelledSample(
        scratch.stage(sampled.select("draw", "label", text_or_empty().alias("text"))),
        tuple(totals),
    )
