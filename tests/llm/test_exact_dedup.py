"""Tests for exact deduplication: chunk id sequences match if and only if the texts are identical."""

from importlib.resources import files

import duckdb
import pytest
from pyspark.sql.functions import col

from starsift.llm import exact_dedup, queries
from starsift.llm.corpus import DOC_KEY, document_key, filter_by_keys
from starsift.sources import scratch
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture(scope="module")
def stated_groups(mixed_dir) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{mixed_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(
            (files("starsift.llm") / "exact_duplicates.sql").read_text()
        ).fetchall()


def test_duplicate_groups_match_reference_sql(spark, mixed_dir, stated_groups):
    assert_rows_equal(queries.exact_duplicates(spark, mixed_dir), stated_groups)


def test_hash_collisions_are_resolved_by_content(spark, mixed_dir, stated_groups):
    groups_df = exact_dedup.duplicate_groups(
        queries.read_documents(spark, mixed_dir), id_bits=7
    )
    assert_rows_equal(groups_df.drop(DOC_KEY), stated_groups)


def test_chunking_is_lossless_and_edits_affect_only_nearby_chunks(spark):
    text = generate_text(1, words=5_000)
    texts = [
        text,
        f"A new first sentence. {text}",
        *(body for _, body in EDGE_CASE_ROWS if body is not None),
    ]
    chunks_by_doc = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", exact_dedup.split_into_chunks(col("text")))
        .collect()
    )
    assert ["".join(chunks_by_doc[doc_id]) for doc_id in range(len(texts))] == texts
    assert len(chunks_by_doc[0]) > 20
    assert len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 2


def test_filter_by_keys_shuffles_documents_once(spark, mixed_dir, capsys):
    docs_df = queries.read_documents(spark, mixed_dir)
    filter_by_keys(
        docs_df, scratch.stage(docs_df.select(document_key().alias(DOC_KEY)))
    ).explain()
    # One exchange for the documents and one for the keys.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_keeps_one_row_per_text_on_skewed_input(spark):
    rows = [
        *((n, "same") for n in range(3_000)),
        (2_999, "same"),
        (-1, "Same"),
        (-2, None),
        (None, ""),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(
        documents(spark, rows, "recipe", "_place")
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row, "recipe", "_place")
            for row in [(2_999, "same"), (-1, "Same"), (-2, None)]
        ],
    )
