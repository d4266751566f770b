"""Streaming versions of the batch steps: parse dumps, clean, analyse and load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift import schemas
from starsift.concurrency import run_concurrently
from starsift.operators import cleaning, dumps, star_schema
from starsift.operators.analysis import Analyser
from starsift.operators.collection import (
    DEFAULT_POLICY,
    CollectionPolicy,
    tag_provenance,
)
from starsift.sources import scratch
from starsift.sources.dumps import parse_lines
from starsift.sources.store import UpsertTable, TableStore
from starsift.sources.tables import ensure_parallelism
from starsift.sources.warehouse import REVIEWS, SET_ASIDE, Warehouse
from starsift.streaming.base import StreamJob


class _RegistryJob(StreamJob):
    """Base class for jobs that filter reviews to registered apps and the policy's language."""

    def __init__(
        self,
        store: TableStore,
        apps: DataFrame,
        policy: CollectionPolicy = DEFAULT_POLICY,
    ):
        super().__init__(store)
        self.apps = apps
        self.policy = policy

    def _reviews(self, landed_reviews: DataFrame) -> DataFrame:
        return cleaning.select_canonical_columns(
            tag_provenance(landed_reviews, self.apps, self.policy)
        )


class DumpIngest(_RegistryJob):
    """Parses incoming JSON dump lines and routes each to the review table or to quarantine."""

    name = "dump_reviews"
    input_schema = schemas.DUMP_LINES
    _ACCEPTED = (
        "line_id BIGINT, status STRING, bank STRING, record_id STRING, content STRING, score INT, "
        "posted_at TIMESTAMP_NTZ"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return dumps.with_status(parse_lines(stream), self.apps, self.policy)

    def apply(self, batch: DataFrame) -> None:
        lines = scratch.stage(batch.drop("is_good", "is_error"))
        is_accepted = col("status") == dumps.ACCEPTED
        rejected = lines.filter(~is_accepted).select(*self.quarantine().columns)
        run_concurrently(
            self.store.spark,
            [
                lambda: self.store.append(
                    self.name, lines.filter(is_accepted).drop("payload")
                ),
                lambda: self.store.append("quarantine", rejected),
            ],
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and ``status``."""
        return self.store.read("quarantine", f"{schemas.DUMP_LINES}, status STRING")

    def result(self) -> DataFrame:
        """Return every line's status, with the parsed review fields for accepted lines."""
        accepted = self.store.read(self.name, self._ACCEPTED)
        return cleaning.union_batches(
            accepted, self.quarantine().select("line_id", "status")
        )


class CleanReviews(_RegistryJob):
    """Deduplicates reviews by bank and text, keeping the earliest ingested row even if it arrives out of order."""

    name = "clean_reviews"
    input_schema = schemas.LANDED_REVIEWS
    _FIRST_COPIES = UpsertTable(
        name,
        "ingest_seq BIGINT, bank STRING, review STRING, rating INT, date DATE, copies BIGINT",
        cleaning.first_copies,
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._reviews(stream).dropna(subset="review").drop("source")

    def apply(self, batch: DataFrame) -> None:
        self._FIRST_COPIES.upsert(self.store, batch)

    def result(self) -> DataFrame:
        return cleaning.drop_incomplete(self._FIRST_COPIES.read(self.store))


class ScoreReviews(_RegistryJob):
    """Enriches each complete review with its sentiment and theme, and appends it to the analysed table."""

    name = "analysed_reviews"
    input_schema = schemas.LANDED_REVIEWS
    _ANALYSED = (
        "ingest_seq BIGINT, bank STRING, review STRING, rating INT, date DATE, source STRING, "
        "sentiment_score DOUBLE, sentiment_label STRING, identified_theme STRING"
    )

    def __init__(
        self,
        store: TableStore,
        apps: DataFrame,
        analyser: Analyser,
        policy: CollectionPolicy = DEFAULT_POLICY,
    ):
        super().__init__(store, apps, policy)
        self.analyser = analyser

    def transform(self, stream: DataFrame) -> DataFrame:
        return cleaning.drop_incomplete(self._reviews(stream))

    def apply(self, batch: DataFrame) -> None:
        self.store.append(self.name, self.analyser.analyse(ensure_parallelism(batch)))

    def result(self) -> DataFrame:
        return self.store.read(self.name, self._ANALYSED)


class WarehouseLoad(StreamJob):
    """Appends analysed reviews to the fact table with sequential surrogate keys. Quarantines unknown-bank rows."""

    name = "warehouse_load"
    input_schema = schemas.LABELLED_REVIEWS
    store: Warehouse

    def apply(self, batch: DataFrame) -> None:
        resolved = star_schema.with_bank_id(batch, self.store.banks)
        run_concurrently(
            self.store.spark,
            [
                lambda: self._append(star_schema.to_fact_rows(resolved)),
                lambda: self.store.append(
                    SET_ASIDE, star_schema.get_unknown_bank_rows(resolved)
                ),
            ],
        )

    def _append(self, facts: DataFrame) -> None:
        # Cache the next ID with the fact table's latest path, so the table is only scanned after another job loads it.
        last_path, first_id = self.store.notes.get("next_review_id", (None, None))
        if last_path != self.store.paths(REVIEWS)[-1:]:
            first_id = star_schema.get_next_id(self.store.reviews, "review_id")
        inserted = self.store.append(
            REVIEWS, star_schema.assign_surrogate_keys(facts, first_id)
        )
        self.store.notes["next_review_id"] = (
            self.store.paths(REVIEWS)[-1:],
            first_id + inserted.count(),
        )

    def result(self) -> DataFrame:
        """Return the fact table, with each streamed row's source ID in ``input_review_id``."""
        return self.store.read(
            REVIEWS, f"input_review_id BIGINT, {schemas.STORED_REVIEWS}"
        )
