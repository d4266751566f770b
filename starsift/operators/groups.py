"""Skew-tolerant deduplication and top-k selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_MIN_SALTS = 128
_RANK_COLUMN = "_rank"


def salt_count(spark: SparkSession) -> int:
    """Return enough salt buckets for a hot key to be able to reach every shuffle partition."""
    return max(_MIN_SALTS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, measures: dict[str, Column]
) -> DataFrame:
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    deduped = (
        df.groupBy(*keys)
        .agg(row_agg.alias("chosen"), *agg_exprs)
        .select(*keys, "chosen.*", *measures)
    )
    return deduped.select(*dict.fromkeys([*df.columns, *measures]))


def _other_columns(df: DataFrame, *excluded: str) -> Column:
    return struct(*(name for name in df.columns if name not in excluded))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, with optional aggregates over all rows of the key.

    Null keys compare equal. This uses an aggregation, so rows are combined map-side before the shuffle.
    """
    first_row = min_by(_other_columns(df, *keys, *measures), struct(*order))
    return _deduplicate_by_key(df, keys, first_row, measures)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key; otherwise the same as ``first_per_key``.

    Without measures, a ``row_number`` window is used instead. Each task still keeps one row per key, but shuffles it
    unchanged, whereas the aggregation would wrap it in a struct and shuffle the ``order`` columns twice.
    """
    if not measures:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
        )
        return (
            df.withColumn(_RANK_COLUMN, rank)
            .filter(col(_RANK_COLUMN) == 1)
            .drop(_RANK_COLUMN)
        )
    last_row = max_by(_other_columns(df, *keys, *measures), struct(*order))
    return _deduplicate_by_key(df, keys, last_row, measures)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with their 1-based ``position``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle.
    Above ``windowGroupLimitThreshold``, a salted top-k pass runs first to achieve the same effect.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(col("position") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, *keys, pmod(xxhash64(*df.columns), lit(salt_count(df.sparkSession)))
        )
    return take_top_k(df, *keys)
