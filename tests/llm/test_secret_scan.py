"""Tests for secret detection, classification and redaction. All credentials are synthetic."""

import random
import re
from hashlib import sha256

from starsift.llm import queries, secret_scan
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import write_corpus

SCAN_INPUT_SCHEMA = "doc_id BIGINT, text STRING, project STRING, `row` STRING"


def make_fake_token(seed: int) -> str:
    rng = random.Random(seed)
    return "ghp_" + "".join(
        rng.choice("GHJKmnpqrs") + rng.choice("0123456789") for _ in range(12)
    )


def reference_spans(text: str) -> list[tuple[int, str, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = [
        (match.start(), kind, match.end())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_python_reference(spark, mixed_rows, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        "=",
        " : ",
        '"',
        "AKIA",
        "ZZ12345",
        "09af09af",
        " ",
        "😀\n",
    ]
    rows = mixed_rows + [
        (n, "".join(rng.choices(parts, k=30))) for n in range(1_000, 1_500)
    ]
    rows += [
        (
            1_500,
            f"AKIA{'Z' * 13} AKIA{'Z' * 14} {'a' * 15} {'a' * 16} token={'x' * 11} token={'x' * 12}",
        )
    ]

    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, rows, [], []))

    def expected_row(doc_id: int | None, spans: list[tuple]) -> tuple:
        serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        return (
            doc_id,
            *map(serialized.count, ("assign", "access", "hex")),
            sha256(serialized.encode()).hexdigest(),
        )

    assert_rows_equal(
        findings_df.select(findings_df.columns[:5]),
        [expected_row(doc_id, reference_spans(text or "")) for doc_id, text in rows],
    )


def test_status_depends_on_corpus_wide_repository_and_owner_counts(spark):
    repos_by_text = {
        make_fake_token(1): [(f"p{n}", "ann") for n in range(9)],
        make_fake_token(2): [("p", "ann"), ("p", "bo"), ("p", "bo")],
        make_fake_token(3): [(None, None)],
        make_fake_token(4): [("p", f"owner{n}") for n in range(900)],
        f"token={make_fake_token(5)}": [(f"p{n}", f"owner{n % 3}") for n in range(5)],
        "password=your_password_here": [("p", "ann")],
    }
    rows = [
        (doc_id, text, *repo)
        for doc_id, text in enumerate(repos_by_text)
        for repo in repos_by_text[text]
    ]
    scanned_rows = secret_scan.scan(
        make_df(spark, rows, SCAN_INPUT_SCHEMA), repository="project", owner="row"
    ).collect()
    assert len(scanned_rows) == len(rows)
    assert {
        (row.doc_id, f.kind, f.status, f.repositories, f.owners)
        for row in scanned_rows
        for f in row.findings
    } == {
        (0, "service_key", "live", 9, 1),
        (1, "service_key", "shared", 2, 2),
        (2, "service_key", "live", 1, 1),
        (4, "assign", "example", 5, 3),
        (5, "assign", "inert", 1, 1),
    }


def test_redaction_replaces_each_secret_once_and_preserves_other_data(spark):
    secret_text = f'😀 token = "{"0a1b2c3d" * 4}" and {make_fake_token(1)}, db://me:p4s5w0r9d7@host'
    rows = [
        (1, secret_text),
        (1, secret_text),
        (1, "harmless"),
        (None, secret_text),
        (2, None),
    ]
    redacted_df = secret_scan.redact(
        make_df(spark, [(*row, "p", "ann") for row in rows], SCAN_INPUT_SCHEMA),
        "project",
        "row",
    )
    redacted_text = '😀 token = "[SECRET]" and [SECRET], db://me:[SECRET]@host'
    assert_rows_equal(
        redacted_df,
        [
            (doc_id, redacted_text if text == secret_text else text, "p", "ann")
            for doc_id, text in rows
        ],
    )
