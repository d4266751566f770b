"""Global row numbering and running sums, computed over range partitions (slices) instead of in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from starsift.functions.arrays import nested_literal
from starsift.sources import scratch

SLICE, _PLACE = "_slice", "_place"
_ACCURACY_PER_SLICE = 10
_MIN_SLICE_ROWS = 100


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into sorted slices of roughly equal size, with the partition ID in ``SLICE``.

    Range boundaries are sampled, so the result is materialised to ensure that every reader and every
    retried task sees the same slices.
    """
    return scratch.stage(
        _add_slice_positions(df.repartitionByRange(*order_by), order_by)
    )


def _add_slice_positions(
    partitioned: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    position_cols = {SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
    return partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)


def number_rows(
    df: DataFrame, order_by: Sequence[str], into: str = "review_id", start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` must not have ties."""
    return number_sliced_rows(range_partition(df, order_by), into, start)


def number_sliced_rows(
    staged: DataFrame, into: str = "review_id", start: int = 1
) -> DataFrame:
    """Assign row numbers to the materialised output of ``range_partition`` or ``KeyRanges.place``.

    Row positions must be consecutive within each slice.
    """
    # Collects only one small row per shuffle partition, regardless of table size.
    offset = _slice_offset(
        staged.groupBy(SLICE).agg(F.min(_PLACE), count("*")).collect(), start
    )
    other_cols = (name for name in staged.columns if name not in (into, SLICE, _PLACE))
    return staged.select((col(_PLACE) + offset).alias(into), *other_cols)


def _slice_offset(slice_stats: Sequence[Sequence[int]], start: int) -> Column:
    """Return the offset from row position to global row number, given each slice's index, first position and size."""
    offsets = [0] * (max(slice_stats, default=[0])[0] + 1)
    for index, first_position, row_count in sorted(slice_stats):
        offsets[index] = start - first_position
        start += row_count
    return nested_literal(offsets, "ARRAY<BIGINT>")[col(SLICE)]


class KeyRanges:
    """Fixed range boundaries for a BIGINT key, computed by scanning only the key column.

    Unlike ``range_partition``, this evaluates wide rows once and keeps slices stable without materialising them.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._key = key
        num_slices = min(
            int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _estimate_parallelism(keys_df),
        )
        fractions = nested_literal(
            [index / num_slices for index in range(1, num_slices + 1)], "ARRAY<DOUBLE>"
        )
        row_count, quantiles = keys_df.agg(
            count("*"),
            percentile_approx(key, fractions, _ACCURACY_PER_SLICE * num_slices),
        ).first()
        stride = math.ceil(_MIN_SLICE_ROWS * num_slices / max(row_count, 1))
        self._cuts = sorted(set((quantiles or [])[stride - 1 : -1 : stride]))

    def place(self, df: DataFrame, *sort_prefix: Column) -> DataFrame:
        """Repartition into slices, each sorted by ``sort_prefix`` and then the key, for ``number_sliced_rows``."""
        return _add_slice_positions(
            df.repartitionById(len(self._cuts) + 1, self._slice()),
            [*sort_prefix, self._key],
        )

    def number(self, df: DataFrame, into: str, start: int = 1) -> DataFrame:
        """Assign row numbers in key order. ``df`` must be deterministic.

        The initial counting pass reads only the key and any columns needed by filters.
        """
        sliced = df.withColumn(SLICE, self._slice())
        offset = _slice_offset(
            sliced.groupBy(SLICE).agg(lit(1), count("*")).collect(), start
        )
        position = row_number().over(
            Window.partitionBy(SLICE).orderBy(self._key, *df.columns)
        )
        return sliced.withColumn(into, position + offset).drop(SLICE)

    def _slice(self) -> Column:
        """Return the slice index: the number of boundaries below the key, found by binary search."""
        boundaries = nested_literal(self._cuts, "ARRAY<BIGINT>")
        strides = nested_literal(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))],
            "ARRAY<INT>",
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) < col(self._key), index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)


def _estimate_parallelism(df: DataFrame) -> int:
    """Return the larger of the default parallelism and the number of input partitions."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def with_preceding_sum(
    df: DataFrame, key: str, order_by: str, value_col: str, into: str
) -> DataFrame:
    """Add a running sum of ``value_col`` per non-null ``key``, ordered by ``order_by``, excluding the current row."""

    def sum_preceding(window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    sliced = range_partition(df, [key, order_by])
    slice_totals = sliced.groupBy(key, SLICE).agg(F.sum(value_col).alias(value_col))
    offsets = slice_totals.select(
        key,
        SLICE,
        sum_preceding(Window.partitionBy(key).orderBy(SLICE)).alias("carried"),
    )
    # Only a slice's first key can continue from an earlier slice, so at most one row per slice is broadcast.
    offsets = broadcast(offsets.filter(col("carried") != 0))
    running_sum = sum_preceding(
        Window.partitionBy(key, SLICE).orderBy(order_by)
    ) + coalesce("carried", lit(0))
    return sliced.join(offsets, [key, SLICE], "left").select(
        *df.columns, running_sum.alias(into)
    )
