"""Jobs that track changes to reviews across repeated fetches."""

from collections.abc import Mapping
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.jobs.results import JobResult, frees_scratch
from starsift.operators import history
from starsift.sources import scratch
from starsift.sources.store import UpsertTable, TableStore
from starsift.sources.tables import (
    file_fingerprint,
    list_files,
    read_landed,
    write_table,
)

LATEST_REVIEWS = UpsertTable(
    "latest_reviews", history.STATE_SCHEMA, history.merge_states
)
_MERGED_FILES = "merged_files"


def merge_batches(store: TableStore, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert named batches of fetched reviews into the latest reviews table and return the table.

    Each batch name is committed atomically with its rows, so a rerun resumes from the first unmerged batch.
    An older fetch never overwrites a newer one, regardless of batch order.
    """
    for name, batch in batches.items():
        if name not in store.notes.get("merged_batches", []):
            with store.transaction():
                LATEST_REVIEWS.upsert(store, history.to_review_states(batch))
                store.notes.setdefault("merged_batches", []).append(name)
    return LATEST_REVIEWS.read(store)


def split_into_batches(landed: DataFrame, max_batches: int) -> dict[str, DataFrame]:
    """Split the landed rows into at most ``max_batches`` batches, keyed by their ``ingest_seq`` range."""
    min_seq, max_seq = landed.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    if min_seq is None:
        return {}
    width = (max_seq - min_seq) // max_batches + 1
    ranges = (
        (low, min(low + width - 1, max_seq))
        for low in range(min_seq, max_seq + 1, width)
    )
    return {
        f"{low}..{high}": landed.filter(col("ingest_seq").between(low, high))
        for low, high in ranges
    }


@frees_scratch
def upsert_latest_reviews(
    spark: SparkSession, landed_path: str, output: str, batches: int = 3
) -> JobResult:
    """Incrementally update the latest reviews table under ``output`` in resumable batches.

    Merged files are tracked, so each run reads only new and modified files, regardless of their
    ``ingest_seq`` values.
    """
    store = TableStore(spark, output)
    landed = read_landed(spark, landed_path)
    new_files = scratch.stage(
        list_files(spark, landed_path).subtract(
            store.read(_MERGED_FILES, "file_id BIGINT")
        )
    )
    # Safe to collect: one ID per new file is less than the per-file metadata Spark holds to plan the scan.
    file_ids = sorted(row.file_id for row in new_files.collect())
    if file_ids:
        new_batches = split_into_batches(
            landed.filter(file_fingerprint().isin(file_ids)), batches
        )
        merge_batches(
            store,
            {
                f"{name} of {reduce(xor, file_ids)}": batch
                for name, batch in new_batches.items()
            },
        )
        with store.transaction():
            store.append(_MERGED_FILES, new_files)
    return JobResult(LATEST_REVIEWS.read(store))


@frees_scratch
def write_edit_history(spark: SparkSession, landed_path: str, output: str) -> JobResult:
    """Write every version of every review to ``output/history``."""
    landed = read_landed(spark, landed_path)
    return JobResult(write_table(history.edit_history(landed), f"{output}/history"))
