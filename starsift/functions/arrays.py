"""Array expressions for processing each review within its own row, avoiding a shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and for every element when it is inside a lambda,
    which would make the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent later filters and projections from re-evaluating an expensive expression."""
    return df.withColumn(name, explode(array(value)))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested Python value. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def indices(items: Column) -> Column:
    """Return the indices ``0 .. size - 1``, or an empty array for empty input."""
    return transform(items, lambda _, index: index)


def drop_first(items: Column, n: int = 1) -> Column:
    """Drop the first ``n`` elements, giving a shifted array to zip with the original."""
    return F.slice(items, n + 1, size(items))


def slice_by_index(items: Column, start: Column, stop: Column) -> Column:
    """Return the elements at indices ``[start, stop)``. Inside a lambda, ``slice`` would copy the whole array."""
    return when(
        start < stop, transform(sequence(start, stop - 1), lambda i: items[i])
    ).otherwise(array())


def ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings."""

    def build_ngrams(tokens: Column) -> Column:
        grams = tokens
        for offset in range(1, n):
            grams = zip_with(
                grams,
                drop_first(tokens, offset),
                lambda gram, word: concat(gram, lit(" "), word),
            )
        return array_compact(grams)

    return let(words, build_ngrams)


def value_counts(items: Column) -> Column:
    """Count each distinct value in a null-free array, returning ``(value, times)`` structs in ascending order."""

    def run_length_encode(sorted_items: Column) -> Column:
        def build_counts(end_indices: Column) -> Column:
            return transform(
                end_indices,
                lambda end, run_index: struct(
                    sorted_items[end].alias("value"),
                    (end - coalesce(get(end_indices, run_index - 1), lit(-1))).alias(
                        "times"
                    ),
                ),
            )

        run_ends = F.filter(
            indices(sorted_items),
            lambda i: ~sorted_items[i].eqNullSafe(get(sorted_items, i + 1)),
        )
        return let(run_ends, build_counts)

    return let(sort_array(items), run_length_encode)
