"""Salted joins for tables with skewed join keys."""

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starsift.functions.arrays import nested_literal
from starsift.operators.groups import salt_count

MIN_ROWS_PER_SALT = 500
SAMPLED_ROWS_PER_SALT = 200


def find_hot_keys(table: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt count for keys that would fill at least half a shuffle partition.

    The number of hot keys is at most about twice the number of partitions. Candidates come from a sample, since
    missing one only affects performance, and are then counted exactly so salt counts do not depend on the sample.
    """
    row_count = table.count()
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, row_count / (2 * salt_count(table.sparkSession))
    )
    if row_count <= rows_per_salt:
        return {}
    hashes = table.select(xxhash64(*keys).alias("key"))
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    sample = hashes.sample(fraction=SAMPLED_ROWS_PER_SALT / rows_per_salt, seed=0)
    frequent_keys = (
        sample.groupBy("key").count().filter(col("count") > SAMPLED_ROWS_PER_SALT)
    )
    candidates = [row.key for row in frequent_keys.collect()]
    if not candidates:
        return {}
    counts = (
        hashes.filter(col("key").isin(candidates))
        .groupBy("key")
        .count()
        .filter(col("count") > rows_per_salt)
    )
    return {key: math.ceil(count / rows_per_salt) for key, count in counts.collect()}


def salted_join(
    table: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Left- or inner-join a materialised ``table`` to a ``lookup`` that is too large to broadcast.

    Rows with a hot key are distributed across its salts and the matching lookup rows are replicated per salt, so
    ``lookup`` should have few rows per key. The salt is derived from the input partition ID, which can separate
    even identical rows and is stable across task retries. Pass ``hot`` to reuse a result of ``find_hot_keys``.
    The join keys must have the same types on both sides.
    """
    hot = find_hot_keys(table, keys) if hot is None else hot
    if not hot:
        return table.join(lookup, list(keys), how)
    key_hash, salts, salt = (
        f"{name}_{uuid.uuid4().hex[:8]}" for name in ("key_hash", "salts", "salt")
    )
    hot_keys_df = table.sparkSession.range(0, 1, 1, 1).select(
        inline(
            nested_literal(
                [{key_hash: key, salts: count} for key, count in hot.items()],
                f"ARRAY<STRUCT<{key_hash}: BIGINT, {salts}: INT>>",
            )
        )
    )

    def join_hot_keys(df: DataFrame) -> DataFrame:
        return df.withColumn(key_hash, xxhash64(*keys)).join(
            broadcast(hot_keys_df), key_hash, "left"
        )

    num_salts = coalesce(salts, lit(1))
    salted = (
        join_hot_keys(table)
        .withColumn(salt, spark_partition_id() % num_salts)
        .drop(key_hash, salts)
    )
    replicated = (
        join_hot_keys(lookup)
        .withColumn(salt, explode(sequence(lit(0), num_salts - 1)))
        .drop(key_hash, salts)
    )
    return salted.join(replicated, [*keys, salt], how).drop(salt)
