"""Probability calibration by isotonic regression (Zadrozny and Elkan, 2002). Uses no UDFs."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, when

BIN_WIDTH = 0.02
MIN_EXAMPLES_PER_CLASS = 5


class _PooledBins(NamedTuple):
    """Consecutive bins that share one calibrated probability."""

    first: int
    last: int
    positives: int
    size: int

    @property
    def share(self) -> float:
        return self.positives / self.size


def calibrate_scores(examples: DataFrame, score_col: str, label_col: str) -> Column:
    """Estimate the probability that ``label_col`` is true as an increasing step function of ``score_col``.

    The result is null if either class has too few examples. The fit is non-parametric, so it tolerates multimodal
    classes and some label noise. All examples are aggregated and one row per bin is collected to the driver, so
    the score range must be small.
    """
    score_bin = floor(col(score_col) / BIN_WIDTH)
    pools: list[_PooledBins] = []
    for bin_index, positives, size in sorted(
        examples.groupBy(score_bin).agg(count_if(label_col), count("*")).collect()
    ):
        pool = _PooledBins(bin_index, bin_index, positives, size)
        while pools and pools[-1].share >= pool.share:
            lower = pools.pop()
            pool = _PooledBins(
                lower.first,
                pool.last,
                lower.positives + pool.positives,
                lower.size + pool.size,
            )
        pools.append(pool)

    positives = sum(pool.positives for pool in pools)
    size = sum(pool.size for pool in pools)
    if min(positives, size - positives) < MIN_EXAMPLES_PER_CLASS:
        return lit(None).cast("double")
    steps = [
        when(score_bin <= (lower.last + upper.first) / 2, lower.share)
        for lower, upper in pairwise(pools)
    ]
    return coalesce(*steps, lit(pools[-1].share))
