"""Base class and helpers for file-source streaming jobs with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from heapq import nlargest
from itertools import chain, pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import timestamp_to_date
from starsift.sources import files, scratch
from starsift.sources.store import UpsertTable, TableStore

FILES_PER_BATCH = 1_000
MAX_RANGES = 32
MAX_PUSHDOWN_KEYS = 1_000


class StreamJob(ABC):
    """Incrementally updates tables in ``store`` from a stream of Parquet files.

    Each micro-batch's output and batch ID are committed atomically, so a batch replayed after a restart
    is detected and has no effect. No job uses a watermark, so late rows are always processed.
    """

    name: ClassVar[str]
    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: TableStore):
        self.store = store

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Write one micro-batch of the transformed stream to the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. ``1 minute``) or else ``availableNow``."""
        spark = self.store.spark
        if files.is_file(spark, source):
            # The file source requires a directory or glob, so express a single file as a glob.
            folder, file_name = files.qualify_path(spark, source).rsplit("/", 1)
            source = f"{folder}/{{{file_name}}}"
        reader = spark.readStream.schema(self.input_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = self.transform(reader.parquet(source)).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        checkpoint_dir = f"{self.store.root}/_streams/{self.name}"
        return (
            writer.foreachBatch(self.apply_once)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def catch_up(
        self, source: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all available input and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping the write if it is already committed."""
        last_batch_key = f"last_batch_of_{self.name}"
        if batch_id <= self.store.notes.get(last_batch_key, -1):
            # Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch.short_lived(self.store.spark), self.store.transaction():
            self.apply(batch)
            self.store.notes[last_batch_key] = batch_id


def collect_day_ranges(df: DataFrame, time_column: str) -> list[tuple[date, date]]:
    """Collect the dates in ``time_column`` as at most ``MAX_RANGES`` inclusive ranges, split at the largest gaps."""
    # Safe to collect: the number of distinct dates is bounded regardless of row count.
    days = sorted(
        day
        for (day,) in df.select(timestamp_to_date(col(time_column)))
        .distinct()
        .collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*days[:1], *chain.from_iterable(largest_gaps), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def overlaps_ranges(
    ranges: Sequence[tuple[date, date]], start: str, end: str, margin_minutes: int = 0
) -> Column:
    """Build a predicate for whether the ``start`` to ``end`` interval overlaps any date range padded by the margin.

    It only compares columns with constants, so predicate pushdown skips non-matching Parquet files and pages.
    """
    margin = f"INTERVAL {margin_minutes} MINUTES"
    conditions = [
        f"{end} >= TIMESTAMP_NTZ'{first}' - {margin} AND {start} < TIMESTAMP_NTZ'{last}' + INTERVAL 1 DAY + {margin}"
        for first, last in ranges
    ]
    return expr(" OR ".join(conditions) or "false")


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a ``table`` sorted by ``key`` to the keys in ``batch``, which must have one row per key.

    A small batch's keys are pushed down to the scan, so only matching pages are read. Large batches use a semi join.
    """
    keys = [value for (value,) in batch.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return table.join(batch, key, "left_semi")
    # Parquet only uses the min and max of a long IN list for data skipping, so build a balanced tree of ORs.
    conditions = [col(key) == value for value in keys] or [lit(False)]
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return table.filter(conditions[0])


def insert_new_events(
    store: TableStore, table: str, events: DataFrame, time_column: str
) -> DataFrame:
    """Deduplicate ``events``, then insert and return those not yet in ``table``. Events must not contain nulls.

    Unlike streaming deduplication, this drops duplicates before the shuffle and keeps no in-memory state. The table
    is sorted by ``time_column`` and read only for the batch's dates, so a single old row does not cause a full scan.
    """
    history = UpsertTable(
        table,
        events.schema.toDDL(),
        lambda df: df.distinct(),
        sort_by=(time_column, *events.columns),
    )
    if not store.has(table):
        return history.upsert(store, events)
    deduped = scratch.stage(events.distinct())
    existing = history.unmerged(store).filter(
        overlaps_ranges(
            collect_day_ranges(deduped, time_column), time_column, time_column
        )
    )
    duplicates = existing.join(deduped, events.columns, "left_semi")
    return history.upsert(store, deduped.join(duplicates, events.columns, "left_anti"))
