"""Tests for every catalogue query on sample, edge-case and empty tables."""

from functools import partial

import pytest

from starsift.concurrency import run_concurrently
from starsift.plans.catalogue import discover_queries, has_sql
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def check_query(data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    run_concurrently(
        spark,
        [
            partial(check_query, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    edge_case_df, empty_df = run_concurrently(
        spark,
        [
            partial(QUERIES[name], spark, data_dir)
            for data_dir in (awkward_dir, empty_dir)
        ],
    )
    assert edge_case_df.collect()
    assert empty_df.collect() == (
        [(None, "all", 0)] if name == "approx_distinct_reviewers" else []
    )
    assert empty_df.dtypes == edge_case_df.dtypes
