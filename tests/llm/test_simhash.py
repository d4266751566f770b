"""Tests for SimHash fingerprints, links and connected components against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from starsift.llm import queries, simhash
from starsift.llm.components import connected_components
from starsift.llm.pigeonring import Ring, spanning_links
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text


def reference_fingerprint(text: str) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+", regex.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(links) -> set[frozenset]:
    component_by_node = {}
    for src, dst in links:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def find_close_pairs(fingerprints, max_distance: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 5))
@settings(database=None, deadline=None)
def test_every_close_pair_shares_a_key_and_passes_its_chain_filter(
    flipped_bits, key_length
):
    ring = Ring(max(len(flipped_bits), 4))
    difference = sum(1 << bit for bit in flipped_bits)
    starts = np.array(
        [start for start, mask in ring.key_masks(key_length) if not difference & mask]
    )
    assert len(ring.passing(np.full(len(starts), difference, np.uint64), starts))


def test_chain_filter_prunes_candidates_despite_matching_segment():
    two_bits_in_second_segment = 0b11 << 14
    one_bit_per_segment = 1 << 14 | 1 << 26 | 1 << 40 | 1 << 60
    differences = np.array([two_bits_in_second_segment, one_bit_per_segment], np.uint64)
    assert Ring(4).passing(differences, np.zeros(2, int)).tolist() == [1]


@pytest.mark.parametrize(("block_size", "key_length"), [(2048, None), (16, 3)])
def test_spanning_links_match_brute_force_with_skewed_buckets(
    spark, configure, block_size, key_length
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng, values = random.Random(0), set()
    for centre, cluster_size in [
        (0, 300),
        *((rng.getrandbits(64), 4) for _ in range(100)),
    ]:
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(cluster_size)
        }
    signed_values = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values], "fingerprint BIGINT"
    )
    links = spanning_links(fingerprints_df, 4, block_size, key_length).collect()
    assert reference_components(links) == reference_components(
        find_close_pairs(signed_values)
    )


@pytest.mark.parametrize("block_size", [8, 64, 400])
def test_links_dense_clusters_and_outliers_exactly_without_pairwise_core_comparison(
    spark, block_size
):
    rng = random.Random(1)
    variable_bits = range(0, 63, 4)
    cluster = {
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(4)))
        for _ in range(900)
    }
    outliers = {
        value ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([4, 5])))
        for value in cluster
    }
    # The second cluster differs from the first in only one segment, so they share most of their buckets.
    values = cluster | outliers | {value ^ 0b1110_1110_1110 for value in cluster}
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    links = spanning_links(
        fingerprints_df, 4, block_size, max_paired_blocks=1
    ).collect()
    assert reference_components(links) == reference_components(find_close_pairs(values))


@pytest.mark.parametrize("max_remnant_edges", [0, 10_000])
def test_connected_components_of_path_star_and_pair_graphs(spark, max_remnant_edges):
    links = [
        *((n, n + 1) for n in range(12)),
        *((500, n) for n in range(100, 900)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    node_roots = connected_components(
        make_df(spark, links, "one BIGINT, other BIGINT"), max_remnant_edges
    ).collect()
    components = {
        frozenset(node for node, node_root in node_roots if node_root == root)
        for root in {root for _, root in node_roots}
    }
    assert components == reference_components(links)
    assert len(node_roots) == sum(map(len, components))


def test_near_duplicates_match_brute_force_on_edge_case_and_sample_documents(
    spark, mixed_dir, mixed_rows
):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in mixed_rows
    ]
    group_by_fingerprint = {
        value: group
        for group in reference_components(
            find_close_pairs(value for _, value in doc_fingerprints)
        )
        for value in group
    }

    def min_doc_id(value: int) -> int | None:
        group = group_by_fingerprint.get(value, {value})
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", min_doc_id(value))
        for doc_id, value in doc_fingerprints
    ]
    assert group_by_fingerprint
    assert_rows_equal(queries.near_duplicates(spark, mixed_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, words=3_000)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (5, text),
        (5, text),
        (8, None),
        (9, ""),
        (None, generate_text(2)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, rows, "fingerprint", "a.b")
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, "fingerprint", "a.b")
            for row in [(5, text), (8, None), (None, generate_text(2))]
        ],
    )
