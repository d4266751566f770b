"""Shared helpers for document DataFrames: text access, join keys and joining results back to documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from starsift.functions.arrays import with_column_once

DOC_KEY = "doc_key"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a non-null join key that sorts by ID and distinguishes different texts with the same ID."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a name derived from ``base_name`` that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "result")
    computed = with_column_once(df, temp_col, struct_expr)
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    docs: DataFrame, results: DataFrame, value_col: str, into: str
) -> DataFrame:
    """Left join ``value_col`` onto ``docs`` as ``into``. ``results`` must have at most one row per ``DOC_KEY``.

    Results grow with the corpus, so they are never broadcast. Texts are shuffled once, on an evenly distributed key.
    """
    key_col = unique_column_name(docs, DOC_KEY)
    keyed_results = results.select(
        col(DOC_KEY).alias(key_col), col(value_col).alias(into)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(keyed_results.hint("merge"), key_col, "left")
        .drop(key_col)
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``DOC_KEY`` in ``keys``. Texts are shuffled once.

    Rows with the same ID and text are deduplicated deterministically, using the other columns to break ties.
    """
    key_col = unique_column_name(docs, DOC_KEY)
    row_number_col = unique_column_name(docs, "place")
    tiebreaker = struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text")
    )
    # Join on strings: struct keys would be cast to a common nullability, so the window could not reuse the shuffle.
    string_keys = keys.select(col(DOC_KEY).cast("string").alias(key_col))
    matched = docs.withColumn(key_col, document_key().cast("string")).join(
        string_keys.hint("merge"), key_col, "left_semi"
    )
    ranked = matched.withColumn(
        row_number_col,
        row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker.cast("string"))
        ),
    )
    return ranked.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
