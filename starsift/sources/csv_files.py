"""Read and write the clean and analysed review CSV datasets used by downstream jobs and spreadsheets.

Both use UTF-8, have a header and escape quotes by doubling them. Whitespace is preserved and backslashes are literal.
Columns are resolved by name from each file's header, in any order, and unknown columns are ignored. A header missing
any of the five clean columns raises an error. Files without a header use the dataset's default column order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    ltrim,
    min_by,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.functions.arrays import with_column_once
from starsift.functions.dates import parse_date
from starsift.functions.numbers import parse_rating
from starsift.sources import files
from starsift.sources.csv_syntax import read_records, split_fields, unquote
from starsift.sources.tables import read_parquet

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MAX_ROWS_PER_FILE = 1_000_000

# Null markers written by DataFrame libraries and spreadsheets.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

HEADER = "header"
REJECTED = "rejected"
PARSED = "parsed"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A file's first record is treated as a header if it contains at least this many expected column names.
_MIN_HEADER_NAMES = 2


def _null_if_missing(column_name: str) -> Column:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"IF({column_name} IN ({markers}), NULL, {column_name})")


def drop_missing_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews whose text would be read back from CSV as null."""
    return reviews.filter(_null_if_missing("review").isNotNull())


def _parse_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` as strings using each record's ``header``, and classify the record in ``kind``."""
    raw_fields = col("fields")
    header = col("header")
    is_header = ltrim("record_text", lit(BOM)) == col("header_text")
    kind = (
        when(is_header, HEADER)
        .when(size(raw_fields) == size(header), PARSED)
        .otherwise(REJECTED)
    )
    values = (
        unquote(get(raw_fields, array_position(header, name).cast("int") - 1)).alias(
            name
        )
        for name in columns
    )
    split_records = with_column_once(
        records, "fields", split_fields(col("record_text"))
    )
    return split_records.select(
        "record_seq", "file_name", "record_text", "header", kind.alias("kind"), *values
    )


def _read_records_with_headers(
    spark: SparkSession, path: str, columns: Sequence[str], need_header: bool = False
) -> DataFrame:
    """Read CSV records with their file's ``header``, defaulting to ``columns`` for files without one."""
    records = read_records(spark, path)
    column_names = transform(
        split_fields(col("record_text")), _normalize_column_name
    ).alias("header")
    first_records = records.filter("opens_file").select(
        "file_name", column_names, col("record_text").alias("header_text")
    )
    is_header = size(array_intersect("header", lit(list(columns)))) >= _MIN_HEADER_NAMES
    headers = first_records if need_header else first_records.filter(is_header)

    missing_columns = array_except(lit(list(schemas.CLEAN_COLUMNS)), "header").alias(
        "absent"
    )
    if (
        invalid_header := headers.select("file_name", missing_columns)
        .filter(size("absent") > 0)
        .first()
    ):
        raise ValueError(
            f"The header of {invalid_header.file_name} lacks these columns: {', '.join(invalid_header.absent)}"
        )
    header_exprs = {
        name: coalesce(name, default)
        for name, default in _standard_header(columns).items()
    }
    return records.join(headers, "file_name", "left").withColumns(header_exprs)


def _normalize_column_name(field: Column) -> Column:
    """Unquote a header field and map the warehouse column name ``review_date`` to ``date``."""
    return when(unquote(field) == "review_date", "date").otherwise(unquote(field))


def _standard_header(columns: Sequence[str]) -> dict[str, Column]:
    return {"header": lit(list(columns)), "header_text": lit(",".join(columns))}


def _parse_clean_records(records_with_headers: DataFrame) -> DataFrame:
    return _parse_fields(records_with_headers, schemas.CLEAN_COLUMNS).select(
        "record_seq",
        "file_name",
        "record_text",
        "kind",
        _null_if_missing("review").alias("review"),
        parse_rating(col("rating")).alias("rating"),
        parse_date(col("date")).alias("date"),
        _null_if_missing("bank").alias("bank"),
        _null_if_missing("source").alias("source"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse raw CSV records from the clean dataset, adding ``kind`` and the five typed columns.

    ``kind`` is ``header``, ``rejected`` (not exactly five fields) or ``parsed``. Empty values,
    null markers and unparseable values become null.
    """
    return _parse_clean_records(
        records.withColumns(_standard_header(schemas.CLEAN_COLUMNS))
    )


def read_clean_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean dataset from CSV files or a Parquet table of records, with the ``parse_records`` output schema.

    ``record_seq`` defines the record order. CSV records are ordered by path, then by position in the file.
    """
    return read_clean_with_order(spark, path)[0]


def read_clean_with_order(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``read_clean_records`` output and a ``record_seq`` projection that requires no parsing."""
    if files.is_parquet(spark, path):
        raw_records = read_parquet(spark, path, schemas.CSV_RECORDS).withColumns(
            _standard_header(schemas.CLEAN_COLUMNS)
        )
    else:
        raw_records = _read_records_with_headers(spark, path, schemas.CLEAN_COLUMNS)
    return _parse_clean_records(raw_records), raw_records.select("record_seq")


def shed_raw_text(records: DataFrame) -> DataFrame:
    """Set ``record_text`` to null except for rejected records, which halves the table size."""
    return records.withColumn(
        "record_text", when(col("kind") == REJECTED, col("record_text"))
    )


def select_parsed_reviews(records: DataFrame) -> DataFrame:
    """Return the successfully parsed reviews with their ``record_seq``."""
    return records.filter(col("kind") == PARSED).select(
        "record_seq", *schemas.CLEAN_COLUMNS
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records with the wrong field count, including their raw text and any parseable values."""
    return records.filter(col("kind") == REJECTED).drop("kind")


def audit_files(records: DataFrame) -> DataFrame:
    """Count headers, rejected records, nulls and usable records per file from the ``parse_records`` output."""
    is_parsed = col("kind") == PARSED
    return records.groupBy("file_name").agg(
        min_by(col("record_text").startswith(BOM), "record_seq").alias("has_bom"),
        count("*").alias("records"),
        count_if(col("kind") == HEADER).alias("headers"),
        count_if(col("kind") == REJECTED).alias("rejected"),
        count_if(is_parsed).alias("parsed"),
        count_if(is_parsed & col("review").isNull()).alias("null_reviews"),
        count_if(is_parsed & col("rating").isNull()).alias("null_ratings"),
        count_if(is_parsed & col("date").isNull()).alias("null_dates"),
        count_if(
            is_parsed & col("review").isNotNull() & col("rating").isNotNull()
        ).alias("usable"),
    )


def read_analysed(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine-column analysed dataset from CSV or Parquet, keeping ``review_date`` as a string.

    Parquet input may name that column ``review_date`` or ``date``. A CSV record with the wrong field count fails
    the job; use ``read_analysed_records`` to return malformed records instead.
    """
    if not files.is_parquet(spark, path):
        field_count_error = raise_error(
            concat_ws(" ", lit("Wrong number of fields in"), "file_name", "record_text")
        )
        validated_kind = when(col("kind") == REJECTED, field_count_error).otherwise(
            col("kind")
        )
        return analysed_reviews(
            read_analysed_records(spark, path).withColumn("kind", validated_kind)
        )
    if (files.read_parquet_columns(spark, path) or set()) & {"date", "review_date"} == {
        "date"
    }:
        schema = StructType.fromDDL(schemas.LABELLED_REVIEWS)
        reviews = spark.read.parquet(path).withColumnRenamed("date", "review_date")
        return reviews.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
    return read_parquet(spark, path, schemas.LABELLED_REVIEWS)


def read_analysed_records(
    spark: SparkSession, path: str, need_header: bool = False
) -> DataFrame:
    """Read analysed CSV records with their ``kind`` and the nine typed columns.

    Missing analysis columns are null. Files without a ``review_id`` column fall back to ``record_seq``.
    """
    records = _parse_fields(
        _read_records_with_headers(spark, path, schemas.ANALYSED_COLUMNS, need_header),
        schemas.ANALYSED_COLUMNS,
    )
    review_id = when(
        array_contains("header", "review_id"), col("review_id").try_cast("bigint")
    )
    return records.select(
        "record_seq",
        "file_name",
        "record_text",
        "kind",
        review_id.otherwise(col("record_seq")).alias("review_id"),
        _null_if_missing("review").alias("review"),
        col("rating").try_cast("double").try_cast("int").alias("rating"),
        _null_if_missing("date").alias("review_date"),
        _null_if_missing("bank").alias("bank"),
        _null_if_missing("source").alias("source"),
        _null_if_missing("sentiment_label").alias("sentiment_label"),
        _null_if_missing("sentiment_score").try_cast("double").alias("sentiment_score"),
        _null_if_missing("identified_theme").alias("identified_theme"),
    )


def analysed_reviews(records: DataFrame) -> DataFrame:
    """Return the successfully parsed reviews from the ``read_analysed_records`` output."""
    return records.filter(col("kind") == PARSED).drop(
        "record_seq", "file_name", "record_text", "kind"
    )


def write_csv(
    df: DataFrame, path: str, bom: bool = False, mode: str = "overwrite"
) -> None:
    """Write a directory of CSV files with headers. Reading them in filename order preserves the input sort order.

    If ``bom`` is set, each file starts with a byte order mark so that spreadsheets detect UTF-8.
    """
    first_column = df.columns[0]
    output_df = df.withColumnRenamed(first_column, BOM + first_column) if bom else df
    writer = output_df.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, dateFormat="yyyy-MM-dd", **_DIALECT
    )
    writer.csv(path, mode=mode, header=True, encoding="UTF-8", lineSep="\n")
