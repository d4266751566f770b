"""Streaming metrics per app and bank: star distribution, daily ratings, monthly sentiment and complaint bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, try_divide

from starsift import schemas
from starsift.concurrency import run_concurrently
from starsift.functions.dates import timestamp_to_date
from starsift.functions.numbers import STAR_RATINGS, is_low_rating, is_star_rating
from starsift.operators.collection import FETCH_ORDER
from starsift.operators.groups import last_per_key
from starsift.operators.totals import non_null_totals
from starsift.sources import scratch
from starsift.sources.store import UpsertTable
from starsift.streaming.base import (
    StreamJob,
    collect_day_ranges,
    insert_new_events,
    overlaps_ranges,
    filter_by_batch_keys,
)

LATE_AFTER_HOURS = 168
BURST_GAP_MINUTES = 60
MIN_BURST_SIZE = 2

_STAR_COLUMNS = {stars: f"stars_{stars}" for stars in STAR_RATINGS}
_RUN_SCHEMA = (
    "app_id STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, complaints BIGINT"
)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return last_per_key(fetches, ["record_id"], FETCH_ORDER)


class CurrentRatings(StreamJob):
    """Maintains each app's star distribution, counting only the latest rating of an edited review."""

    name = "current_ratings"
    input_schema = schemas.LANDED_REVIEWS
    _STANDING = UpsertTable(
        "standing_ratings",
        "record_id STRING, app_id STRING, score INT, fetched_at TIMESTAMP_NTZ, ingest_seq BIGINT",
        _get_latest_fetches,
        sort_by=("record_id",),
    )
    _PER_APP = (
        "app_id STRING, reviews BIGINT, "
        + "".join(f"{column} BIGINT, " for column in _STAR_COLUMNS.values())
        + "avg_rating DOUBLE"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("record_id", "app_id", "score", *FETCH_ORDER)

    def apply(self, batch: DataFrame) -> None:
        """Retract the previous ratings of the batch's reviews and add their latest ratings."""
        existing = self._STANDING.unmerged(self.store)
        incoming = self._STANDING.upsert(self.store, batch)
        previous = scratch.stage(
            _get_latest_fetches(filter_by_batch_keys(existing, incoming, "record_id"))
        )
        latest = _get_latest_fetches(previous.unionByName(incoming))
        deltas = self._star_counts(latest, 1).union(self._star_counts(previous, -1))
        counts = self.result().select(*deltas.columns).union(deltas)
        totals = {stars: F.sum(column) for stars, column in _STAR_COLUMNS.items()}
        review_count = sum(totals.values())
        per_app = counts.groupBy("app_id").agg(
            review_count.alias("reviews"),
            *(totals[stars].alias(column) for stars, column in _STAR_COLUMNS.items()),
            try_divide(
                sum(stars * totals[stars] for stars in STAR_RATINGS), review_count
            ).alias("avg_rating"),
        )
        self.store.replace(self.name, per_app.filter(col("reviews") > 0))

    @staticmethod
    def _star_counts(reviews: DataFrame, sign: int) -> DataFrame:
        return reviews.selectExpr(
            "app_id",
            *(
                f"IF(score = {stars}, {sign}, 0) AS {column}"
                for stars, column in _STAR_COLUMNS.items()
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.name, self._PER_APP)


def _sum_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("app_id", "day").agg(
        *(F.sum(name).alias(name) for name in ("reviews", "low_star", "stars"))
    )


class DailyRatings(StreamJob):
    """Aggregates reviews and ratings by app and posting date. Rows fetched over a week later go to ``late_rows``."""

    name = "daily_ratings"
    input_schema = schemas.LANDED_REVIEWS
    _DAYS = UpsertTable(
        name,
        "app_id STRING, day DATE, reviews BIGINT, low_star BIGINT, stars BIGINT",
        _sum_daily_totals,
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            col("posted_at").isNotNull() & is_star_rating(col("score"))
        )

    def apply(self, batch: DataFrame) -> None:
        is_late = expr(f"fetched_at > posted_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
        run_concurrently(
            self.store.spark,
            [
                lambda: self._count(batch.filter(~is_late)),
                lambda: self.store.append("late_rows", batch.filter(is_late)),
            ],
        )

    def _count(self, on_time_reviews: DataFrame) -> None:
        ratings = on_time_reviews.select("record_id", "app_id", "posted_at", "score")
        increments = insert_new_events(
            self.store, "counted_ratings", ratings, "posted_at"
        ).select(
            "app_id",
            timestamp_to_date(col("posted_at")).alias("day"),
            lit(1).alias("reviews"),
            is_low_rating(col("score")).cast("int").alias("low_star"),
            col("score").alias("stars"),
        )
        self._DAYS.upsert(self.store, increments)

    def late_rows(self) -> DataFrame:
        """Return the late-arriving rows that were excluded from the daily totals."""
        return self.store.read("late_rows", schemas.LANDED_REVIEWS)

    def result(self) -> DataFrame:
        return (
            self._DAYS.read(self.store)
            .withColumn("avg_rating", col("stars") / col("reviews"))
            .drop("stars")
        )


class MonthlySentiment(StreamJob):
    """Maintains each bank's sentiment trend. Streaming state is one small row per bank and month, never evicted."""

    name = "monthly_sentiment"
    input_schema = schemas.LABELLED_REVIEWS
    output_mode = "complete"
    _TREND = "bank STRING, month STRING, reviews BIGINT, positive BIGINT, negative BIGINT, avg_sentiment DOUBLE"

    def transform(self, stream: DataFrame) -> DataFrame:
        return non_null_totals(stream, "bank", "month").select(*self.result().columns)

    def apply(self, batch: DataFrame) -> None:
        self.store.replace(self.name, batch)

    def result(self) -> DataFrame:
        return self.store.read(self.name, self._TREND)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each app's complaint runs that overlap or are at most ``BURST_GAP_MINUTES`` apart."""
    app_window = Window.partitionBy("app_id").orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = col("first_at") > max_prev_end + expr(
        f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    )
    with_run_id = runs.withColumn("after_gap", is_new_run).withColumn(
        "run", count_if("after_gap").over(app_window)
    )
    merged_runs = with_run_id.groupBy("app_id", "run").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("complaints").alias("complaints"),
    )
    return merged_runs.drop("run")


def _drop_superseded_runs(runs: DataFrame) -> DataFrame:
    """Drop runs that have since been extended or merged into a larger run."""
    app_window = Window.partitionBy("app_id").orderBy(
        "first_at", desc("last_at"), desc("complaints")
    )
    max_prev_end = F.max("last_at").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("inside", col("last_at") <= max_prev_end)
        .filter("inside IS NOT TRUE")
        .drop("inside")
    )


class ComplaintBursts(StreamJob):
    """Flags possible outages: runs of one- and two-star reviews of an app, each within an hour of the previous one.

    Complaints in the same ``BURST_GAP_MINUTES`` time bucket always share a run, so they are pre-aggregated by
    bucket. Each app's window partition then has at most one or two rows per hour, regardless of complaint volume.
    A batch reads only the runs near its own dates and writes only those that changed.
    """

    name = "complaint_bursts"
    input_schema = schemas.LANDED_REVIEWS
    _RUNS = UpsertTable(
        "complaint_runs",
        _RUN_SCHEMA,
        _drop_superseded_runs,
        sort_by=("first_at", "app_id"),
    )
    _ALERTS = UpsertTable(name, _RUN_SCHEMA, _drop_superseded_runs)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_low_rating(col("score")))
            .select("app_id", "record_id", "posted_at")
            .dropna()
        )

    def apply(self, batch: DataFrame) -> None:
        complaints = insert_new_events(self.store, "complaints", batch, "posted_at")
        time_bucket = expr(
            f"(posted_at - TIMESTAMP_NTZ'0001-01-01') div INTERVAL {BURST_GAP_MINUTES} MINUTES"
        )
        new_runs = complaints.groupBy("app_id", time_bucket.alias("stretch")).agg(
            F.min("posted_at"), F.max("posted_at"), count("*")
        )
        in_range = overlaps_ranges(
            collect_day_ranges(complaints, "posted_at"),
            "first_at",
            "last_at",
            BURST_GAP_MINUTES,
        )
        candidates = (
            self._RUNS.unmerged(self.store)
            .filter(in_range)
            .join(complaints.select("app_id").distinct(), "app_id")
        )
        existing_runs = scratch.stage(_drop_superseded_runs(candidates))
        merged_runs = merge_runs(existing_runs.union(new_runs.drop("stretch")))
        changed_runs = self._RUNS.upsert(
            self.store, merged_runs.subtract(existing_runs)
        )
        self._ALERTS.upsert(
            self.store, changed_runs.filter(col("complaints") >= MIN_BURST_SIZE)
        )

    def result(self) -> DataFrame:
        return self._ALERTS.read(self.store)
