"""Read and parse JSON dumps of app store requests: one file per request, one review or error per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

from starsift import schemas
from starsift.functions.arrays import with_column_once
from starsift.functions.dates import parse_timestamp
from starsift.sources import files, scratch
from starsift.sources.tables import read_parquet

# Read the score as a VARIANT to preserve its JSON type, which distinguishes 5 from "5" and 5.0.
_PAYLOAD_SCHEMA = "ARRAY<STRUCT<record_id: STRING, content: STRING, score: VARIANT, at: STRING, error: STRING>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "\N{SYMBOL FOR END OF TEXT}"


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump lines from a Parquet table or from files partitioned as ``app_id=.../lang=.../country=.../``."""
    if files.is_parquet(spark, path):
        return read_parquet(spark, path, schemas.DUMP_LINES)
    raw_lines = spark.read.schema(
        "value STRING, app_id STRING, lang STRING, country STRING"
    ).text(path)
    lines = raw_lines.select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("dump_name"),
        "app_id",
        "lang",
        "country",
        col("value").alias("payload"),
    )
    # Materialise once so that all consumers see the same line IDs.
    return scratch.stage(lines)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_error``, ``is_good`` and the parsed ``record_id``, ``content``, ``score`` and ``posted_at``.

    ``is_error`` flags lines holding a single JSON object with an ``error``. ``is_good`` flags lines holding a single
    JSON object with a ``record_id``, whose ``score`` (if any) is a 32-bit integer and whose ``at`` (if any) is a valid
    timestamp. Spark's parser ignores trailing content after the first JSON value, so the payload is wrapped in an
    array with a sentinel that must parse as the second element.
    """
    wrapped_payload = concat(
        lit("["), "payload", lit(f',{{"record_id":"{_END_SENTINEL}"}}]')
    )
    parsed_lines = with_column_once(
        lines,
        "objects",
        from_json(wrapped_payload, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    is_single_object = (size("objects") == 2) & (
        get("objects", 1)["record_id"] == _END_SENTINEL
    )
    payload = when(is_single_object, get("objects", 0))

    score_type = coalesce(schema_of_variant(payload["score"]), lit("VOID"))
    score = when(score_type == "BIGINT", try_variant_get(payload["score"], "$", "int"))
    posted_at = parse_timestamp(payload["at"])
    is_valid = (
        payload["record_id"].isNotNull()
        & (score.isNotNull() | (score_type == "VOID"))
        & (posted_at.isNotNull() | payload["at"].isNull())
    )
    return parsed_lines.select(
        *lines.columns,
        payload["error"].isNotNull().alias("is_error"),
        is_valid.alias("is_good"),
        payload["record_id"].alias("record_id"),
        payload["content"].alias("content"),
        score.alias("score"),
        posted_at.alias("posted_at"),
    )
