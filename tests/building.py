"""Helpers for building small test DataFrames and rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift import schemas

BASE_TIMESTAMP = datetime(2025, 1, 1)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def texts(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single ``review`` column."""
    return make_df(spark, [(value,) for value in values], "review STRING")


def _row(schema: str, values: dict) -> tuple:
    column_names = [column.split()[0] for column in schema.split(", ")]
    assert set(values) <= set(column_names)
    return tuple(values.get(name) for name in column_names)


def fetch(ingest_seq: int, **overrides) -> tuple:
    """Build a landed review row. Defaults to a unique, complete English review from the primary storefront."""
    defaults = {
        "ingest_seq": ingest_seq,
        "record_id": f"r{ingest_seq}",
        "app_id": "app",
        "lang": "en",
        "country": "et",
        "content": f"text {ingest_seq}",
        "score": 5,
        "posted_at": BASE_TIMESTAMP,
        "fetched_at": BASE_TIMESTAMP,
    }
    return _row(schemas.LANDED_REVIEWS, defaults | overrides)


def labelled(review_id: int, **overrides) -> tuple:
    """Build a labelled review row. Defaults to a unique five-star review of bank A with null analysis columns."""
    defaults = {
        "review_id": review_id,
        "review": f"text {review_id}",
        "rating": 5,
        "bank": "A",
    }
    return _row(schemas.LABELLED_REVIEWS, defaults | overrides)


def stored(review_id: int | None, **overrides) -> tuple:
    """Build a row of the review fact table. Unspecified columns are null."""
    return _row(schemas.STORED_REVIEWS, {"review_id": review_id} | overrides)
