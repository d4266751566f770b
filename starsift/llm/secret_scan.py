"""Credential scanning that uses corpus-wide ownership counts to distinguish leaked secrets from examples.

A tutorial key appears in many repositories under many owners, whereas a live key has a single owner. Each candidate
value is therefore hashed, and its distinct repositories and owners are counted. Texts are read once. Only offsets
and digests are stored or shuffled, never the secret itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.llm import workers
from starsift.llm.corpus import (
    DOC_KEY,
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
)
from starsift.llm.secret_patterns import (
    BASE_DETECTORS,
    CANDIDATE_TYPE,
    SUSPECT_DETECTORS,
    Detector,
    find_candidates,
)
from starsift.operators.joins import salted_join
from starsift.sources import scratch

EXAMPLE = "example"
INERT = "inert"
SHARED = "shared"
LIVE = "live"
REPLACEMENT = "[SECRET]"

_LOCATION_FIELDS = ("start", "priority", "kind", "end", "value_start", "value_end")
_FINDING_FIELDS = (*_LOCATION_FIELDS, "is_base", "status", "repositories", "owners")


@dataclass(frozen=True)
class ScanPolicy:
    """The detectors to run, and the minimum owner and repository counts that mark a value as an example."""

    detectors: Sequence[Detector] = BASE_DETECTORS + SUSPECT_DETECTORS
    example_owners: int = 3
    example_repositories: int = 5


def scan(
    docs: DataFrame, repository: str, owner: str, policy: ScanPolicy = ScanPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, ``findings`` (sorted by start, then detector) and ``doc_key`` join key.

    A finding has a ``kind``, the ``start`` and ``end`` of the match, the ``value_start`` and ``value_end`` of
    the secret within it, the number of ``repositories`` and ``owners`` with that value, and a ``status``:

    * ``example``: widely copied, whether or not it looks generated;
    * ``inert``: not widely copied, but a placeholder, a word or a plain number;
    * ``live``: looks generated and belongs to one owner;
    * ``shared``: looks generated and has several owners, but does not meet both example thresholds.

    Base matches are always reported; suspect matches only if live or shared. ``repository`` and ``owner`` are column
    names. Repositories are counted per owner, and null counts as a single unknown owner or repository. Duplicate
    rows do not affect the counts. A null or empty text has no findings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(f"ARRAY<{CANDIDATE_TYPE}>"))
    candidates_udf = workers.per_batch(
        docs.sparkSession,
        lambda texts: pa.array(find_candidates(texts, policy.detectors), arrow_type),
        f"ARRAY<{CANDIDATE_TYPE}>",
    )
    scanned = docs.select(
        document_key().alias(DOC_KEY),
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        candidates_udf(text_or_empty()).alias("candidates"),
    )
    staged = scratch.stage(scanned.withColumn("row", monotonically_increasing_id()))
    candidates = staged.select("row", "repository", "owner", inline("candidates"))
    classified = salted_join(
        candidates, _count_owners_and_repositories(candidates), ["digest"]
    ).withColumn("status", _classify_status(policy))
    reported = classified.where(col("is_base") | col("status").isin(LIVE, SHARED))
    row_findings = reported.groupBy("row").agg(
        sort_array(collect_list(struct(*_FINDING_FIELDS))).alias("findings")
    )
    return staged.join(row_findings, "row", "left").select(
        col(DOC_KEY).doc_id.alias("doc_id"),
        coalesce("findings", array()).alias("findings"),
        DOC_KEY,
    )


def redact(
    docs: DataFrame,
    repository: str,
    owner: str,
    policy: ScanPolicy = ScanPolicy(),
    skip_statuses: Sequence[str] = (),
) -> DataFrame:
    """Redact the secret values found by ``scan``, except those whose status is in ``skip_statuses``.

    Overlapping values are merged into one replacement. Texts without findings, including nulls, are unchanged.
    """
    to_redact = F.filter(
        "findings", lambda finding: ~finding.status.isin(list(skip_statuses))
    )
    value_spans = sort_array(
        transform(
            to_redact, lambda finding: array(finding.value_start, finding.value_end)
        )
    )
    affected = (
        scan(docs, repository, owner, policy)
        .select(DOC_KEY, value_spans.alias("values"))
        .where(size("values") > 0)
    )
    spans_column = unique_column_name(docs, "spans")
    joined = join_results(docs, affected.distinct(), "values", into=spans_column)
    redact_udf = workers.per_value(docs.sparkSession, _redact_spans, "STRING")
    # Only texts that need redaction are sent to the Python workers.
    redacted = redact_udf(
        when(col(spans_column).isNotNull(), col("text")), spans_column
    )
    return joined.withColumn("text", coalesce(redacted, "text")).drop(spans_column)


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts per digest in three steps, pre-aggregating before each shuffle to avoid skew."""
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _classify_status(policy: ScanPolicy) -> Column:
    is_example = (col("owners") >= policy.example_owners) & (
        col("repositories") >= policy.example_repositories
    )
    ownership_status = when(col("owners") == 1, LIVE).otherwise(SHARED)
    return (
        when(is_example, EXAMPLE)
        .when(col("looks_live"), ownership_status)
        .otherwise(INERT)
    )


def _redact_spans(
    text: str | None, spans: Sequence[Sequence[int]] | None
) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], REPLACEMENT]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
