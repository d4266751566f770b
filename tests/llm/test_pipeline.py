"""Tests for the corpus pipeline stages and for empty-input handling in every query."""

from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.concurrency import run_concurrently
from starsift.llm import queries, workers
from starsift.llm.token_ids import ID_TYPE, resolve_tokenizer_path
from starsift.sources import scratch
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus

JVM_ONLY_QUERIES = [
    queries.deduplicated_lines,
    queries.quality_rule_verdicts,
    queries.exact_duplicates,
    queries.url_verdicts,
]
PYTHON_WORKER_QUERIES = [
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.secret_findings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "chosen",
    [JVM_ONLY_QUERIES, PYTHON_WORKER_QUERIES],
    ids=["without Python", "with Python"],
)
def test_queries_return_no_rows_for_empty_tables(
    spark, empty_corpus_dir, monkeypatch, chosen
):
    if chosen is JVM_ONLY_QUERIES:
        monkeypatch.delattr(workers, "per_batch")
        monkeypatch.delattr(workers, "per_partition")

    def collect_rows(query) -> list:
        return query(spark, empty_corpus_dir).collect()

    assert run_concurrently(
        spark, [partial(collect_rows, query) for query in chosen]
    ) == [[]] * len(chosen)


def test_each_stage_removes_injected_bad_data_and_keeps_clean_documents(
    spark, tmp_path
):
    clean_rows = [(n, generate_text(n, 60 + 20 * (n - 100))) for n in range(100, 160)]
    low_quality_rows = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(200, 220)
    ]
    # The password is a dummy test value.
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, clean_rows[-1][1] + " zo"),
        (302, f"{generate_text(302, 900)} password=k3x9q7w2m5z8"),
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _ in clean_rows + low_quality_rows
    ]
    data_dir = write_corpus(
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + EDGE_CASE_ROWS,
        labels,
        [],
    )

    docs_df = queries.read_documents(spark, data_dir)
    removed_by_stage = []
    input_dtypes = docs_df.dtypes
    remaining_ids = {
        doc_id for doc_id, _ in clean_rows + low_quality_rows + injected_rows
    }
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.stage(stage(spark, docs_df, data_dir))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        removed_by_stage.append(remaining_ids - {row.doc_id for row in output_rows})
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(200, 220)), {100}, {301}, set()]
    assert all(row.n_chars == len(row.text or "") for row in output_rows)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in output_rows}
    tokens = np.frombuffer(
        b"".join(piece.ids for piece in sorted(p for p in pieces if p.doc_id == 302)),
        ID_TYPE,
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert (
        tokenizer.decode(tokens[:-1].tolist())
        == f"{generate_text(302, 900)} password=[SECRET]"
    )
