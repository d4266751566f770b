"""Tests for line deduplication, which keeps only the first occurrence of each three-line window."""

import random

from starsift.llm import queries
from starsift.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents


def reference_line_dedup(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    """Deduplicate lines in a single pass, returning each row's id, remaining text and removed line count."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (index, line.encode().strip())
            for index, line in enumerate(lines)
            if line.encode().strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and remaining_text, len(removed_indices))
    return [results[row] for row in rows]


def test_merges_overlapping_windows_and_keeps_repeats_below_window_size(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\n c\r\nd\ny\nb\nc\nd"),
        (3, "a\nb\nq\nc\nd"),
        (4, "k\nk\nk\nk\nk"),
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, rows, "_ranges", "_doc_key", "removed_lines")
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "_ranges",
        "_doc_key",
        "removed_lines",
        "n_removed_lines",
    ]
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.removed_lines])
        for row in deduped_df.collect()
    }
    assert actual == {
        1: (rows[0][1], []),
        2: ("x\ny", [(1, 6), (7, 10)]),
        3: (rows[2][1], []),
        4: ("k", [(1, 5)]),
    }


def test_matches_reference_on_low_cardinality_lines(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    rows = [
        (
            n,
            "\n".join(
                rng.choices([*"abcdefghijkl", "", "x\ny\nz"], k=rng.randrange(12))
            ),
        )
        for n in range(600)
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows[::-1]))
    assert_rows_equal(deduped_df.drop("removed_lines"), reference_line_dedup(rows))


def test_matches_reference_on_edge_case_and_sample_documents(
    spark, mixed_dir, mixed_rows
):
    assert_rows_equal(
        queries.deduplicated_lines(spark, mixed_dir).drop("removed_lines"),
        reference_line_dedup(mixed_rows),
    )
