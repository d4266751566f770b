"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments has at most l * d / m differing bits. This gives two filters:

* Bucket keys are derived from each chain's prefix, so only fingerprints that could match on it are compared.
* Candidate pairs in a bucket are checked along the rest of the chain and pruned once they exceed a distance budget.
  Only the remaining pairs get the full Hamming distance check.

Neither filter has false negatives. Neither can prune near-duplicates, which are true matches, so very large buckets
are first linked within random blocks. Members connected by that pass are not compared with each other afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsift.functions.arrays import nested_literal
from starsift.llm import workers
from starsift.llm.components import connected_components, union_sets
from starsift.operators.joins import salted_join
from starsift.sources import scratch

FINGERPRINT_BITS = 64
BLOCK_SIZE = 2048
MAX_PAIRED_BLOCKS = 16

_EXPECTED_BUCKET_SIZE = 64
_LARGE_TILE_SIZE = 256
_INITIAL_NEIGHBOURS = 64
# Rows with the same node are known to be connected. Initially, each fingerprint is its own node.
_TILE_COLUMNS = ("tile", "node", "start", "fingerprint")


@dataclass(frozen=True)
class Ring:
    """A ring of ``max_distance + 1`` segments, so that a passing chain starts with an exactly matching segment."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 15:
            raise ValueError("max_distance must be between 0 and 15")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs such that any chain within its first ``length`` budgets matches on a mask.

        Each mask covers the chain except for one combination of half segments that the budgets allow to differ.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._half(2 * start + half)
                    for half in range(2 * length)
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def key_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain length whose keys have enough bits to keep unrelated fingerprints in small buckets.

        At distance 4, two segments give 10 keys of 19 bits, three give 25 of 26 bits, and four give 70 of 32 bits.
        """
        for length in range(2, self.segments):
            key_bits = (
                (length - self.budget(length) / 2) * FINGERPRINT_BITS / self.segments
            )
            if n_fingerprints <= _EXPECTED_BUCKET_SIZE * 2**key_bits:
                return length
        return self.segments

    def passing(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs that are within budget at every chain length short of the full ring."""
        candidates = np.arange(len(differences))
        distances = np.zeros(len(differences), np.uint8)
        for step in range(self.segments - 1):
            distances += np.bitwise_count(
                differences[candidates]
                & self._segment_masks[(starts[candidates] + step) % self.segments]
            )
            within_budget = distances <= self.budget(step + 1)
            candidates = candidates[within_budget]
            distances = distances[within_budget]
        return candidates

    @cached_property
    def _segment_masks(self) -> np.ndarray:
        return np.array(
            [self._half(2 * i) | self._half(2 * i + 1) for i in range(self.segments)],
            np.uint64,
        )

    def _half(self, index: int) -> int:
        n_halves = 2 * self.segments
        index %= n_halves
        return (1 << (index + 1) * FINGERPRINT_BITS // n_halves) - (
            1 << index * FINGERPRINT_BITS // n_halves
        )


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    key_length: int | None = None,
    max_paired_blocks: int = MAX_PAIRED_BLOCKS,
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table with one distinct BIGINT ``fingerprint`` per row. The unit of work
    is a tile: an entire small bucket, or two blocks of a large one. Each task returns a spanning forest of its
    matches. Finding each bucket's core (largest component) takes extra passes, which run only if a bucket exceeds
    ``max_paired_blocks``. That limit, ``block_size`` and ``key_length`` affect performance but not the components.
    """
    ring = Ring(max_distance)
    members = _bucket_members(
        fingerprints, ring, key_length or ring.key_length(fingerprints.count())
    )
    block_counts = members.groupBy("bucket").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    large_buckets = scratch.stage(block_counts.filter(col("blocks") > 1))
    max_blocks = large_buckets.agg(F.max("blocks")).first()[0]
    if max_blocks is None:
        return _find_links(members.withColumnRenamed("bucket", "tile"), ring)

    sized_members = salted_join(members, large_buckets, ["bucket"]).fillna(
        {"blocks": 1}
    )
    n_blocks = col("blocks")
    if max_blocks <= max_paired_blocks:
        return _find_links(
            _block_pair_tiles(
                sized_members, own=_assign_block(n_blocks), partners=n_blocks
            ),
            ring,
        )
    intra_block_links = scratch.stage(
        _find_links(
            sized_members.withColumn(
                "tile", xxhash64("bucket", _assign_block(n_blocks))
            ),
            ring,
        )
    )
    roots = connected_components(intra_block_links).hint("merge")
    contracted = (
        sized_members.filter(n_blocks > 1)
        .join(roots, "node", "left")
        .withColumn("node", coalesce("root", "node"))
    )
    return intra_block_links.union(
        _find_links(
            _non_core_pair_tiles(scratch.stage(contracted.drop("root")), block_size),
            ring,
        )
    )


def _bucket_members(fingerprints: DataFrame, ring: Ring, key_length: int) -> DataFrame:
    """Return one row per fingerprint and key, with its ``bucket`` and the ``start`` of the key's chain."""
    signed_masks = [
        {
            "start": start,
            "mask": mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS),
        }
        for start, mask in ring.key_masks(key_length)
    ]
    keyed = fingerprints.select(
        "fingerprint",
        inline(nested_literal(signed_masks, "ARRAY<STRUCT<start: INT, mask: BIGINT>>")),
    )
    bucket = xxhash64("start", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return keyed.select(
        bucket.alias("bucket"), col("fingerprint").alias("node"), "start", "fingerprint"
    )


def _assign_block(n_blocks: Column) -> Column:
    """Hash each row to a block. Assignments differ by bucket, so intra-block links connect across buckets."""
    return pmod(xxhash64("bucket", "fingerprint"), n_blocks)


def _block_pair_tiles(members: DataFrame, own: Column, partners: Column) -> DataFrame:
    """Replicate each row to every ``tile`` pairing block ``own`` with one of its bucket's first ``partners`` blocks."""
    replicated = members.withColumn("partner", explode(sequence(lit(0), partners - 1)))
    return replicated.withColumn(
        "tile", xxhash64("bucket", least(own, "partner"), greatest(own, "partner"))
    )


def _non_core_pair_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its core, the node with the most members.

    Non-core blocks are numbered first and paired with every block. Core blocks are paired only with non-core blocks.
    """
    node_counts = members.groupBy("bucket", "node").count()
    cores = node_counts.groupBy("bucket").agg(
        F.max(struct("count", "node")).node.alias("core"),
        ceil(F.max("count") / block_size).alias("inner"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("outer"),
    )
    core_blocks = col("inner")
    non_core_blocks = col("outer")
    in_core = col("node") == col("core")
    return _block_pair_tiles(
        salted_join(
            members,
            scratch.stage(cores.filter(non_core_blocks > 0)),
            ["bucket"],
            "inner",
        ),
        own=when(in_core, non_core_blocks + _assign_block(core_blocks)).otherwise(
            _assign_block(non_core_blocks)
        ),
        partners=when(in_core, non_core_blocks).otherwise(
            non_core_blocks + core_blocks
        ),
    )


def _find_links(tiles: DataFrame, ring: Ring) -> DataFrame:
    sorted_tiles = (
        tiles.select(*_TILE_COLUMNS)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return workers.per_partition(
        sorted_tiles, partial(_link_tiles, ring=ring), "one BIGINT, other BIGINT"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Yield links from batches sorted by tile, buffering each batch's last tile since it may continue in the next."""
    buffered_rows = np.empty((len(_TILE_COLUMNS), 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered_rows, [batch[name].to_numpy() for name in _TILE_COLUMNS]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield _spanning_forest(ring, *rows[:, :last_tile_start])
        buffered_rows = rows[:, last_tile_start:]
    yield _spanning_forest(ring, *buffered_rows)


def _spanning_forest(
    ring: Ring,
    tiles: np.ndarray,
    nodes: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Build a spanning forest over the nodes of matching rows in each tile, vectorized across tiles in linear memory.

    In large tiles, each row is first compared with the next few rows, which merges most near-duplicates into one
    component. Rows are then sorted by component, largest first, and compared with the rows of all later components.
    """
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    bits = fingerprints.astype(np.uint64)
    roots = np.arange(len(unique_nodes))

    def union_matches(left: np.ndarray, right: np.ndarray) -> None:
        disconnected = roots[node_indices[left]] != roots[node_indices[right]]
        left = left[disconnected]
        right = right[disconnected]
        differences = bits[left] ^ bits[right]
        candidates = ring.passing(differences, starts[left])
        matches = candidates[
            np.bitwise_count(differences[candidates]) <= ring.max_distance
        ]
        union_sets(roots, node_indices[left[matches]], node_indices[right[matches]])

    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows = np.flatnonzero(tile_ends - np.searchsorted(tiles, tiles) > _LARGE_TILE_SIZE)
    for offset in range(1, _INITIAL_NEIGHBOURS + 1):
        rows = rows[rows + offset < tile_ends[rows]]
        union_matches(rows, rows + offset)

    components = roots[node_indices]
    order = np.lexsort((components, -np.bincount(components)[components], tiles))
    run_ids = np.cumsum(np.diff(components[order], prepend=-1) != 0)
    rows = np.arange(len(tiles))
    other_rows = np.searchsorted(run_ids, run_ids, side="right")
    while (in_tile := other_rows < tile_ends[rows]).any():
        rows = rows[in_tile]
        other_rows = other_rows[in_tile]
        union_matches(order[rows], order[other_rows])
        other_rows += 1
    has_parent = roots != np.arange(len(unique_nodes))
    return pa.record_batch(
        {"one": unique_nodes[has_parent], "other": unique_nodes[roots[has_parent]]}
    )
