"""Credential patterns and detection of candidate secrets in a batch of texts."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_TYPE = (
    "STRUCT<start: INT, priority: INT, kind: STRING, end: INT, value_start: INT, value_end: INT,"
    " digest: BINARY, looks_live: BOOLEAN, is_base: BOOLEAN>"
)
MIN_ENTROPY_PER_CHAR = 2.8

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx|12345678",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    ``pattern`` must be valid in both Python and RE2, and case-insensitive matching is ASCII-only. The leftmost
    non-overlapping matches are found first, then dropped if their value (capture group ``value_group``) is shorter
    than ``min_length``. Matches from a base detector are always reported. Matches from other (suspect) detectors
    are reported only if they look live and are not widely copied.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0
    is_base: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        value_group=2,
        is_base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", is_base=True),
    Detector("hex", r"[0-9a-f]{16,}", is_base=True),
)
# Publicly documented credential formats, ordered from most to least specific.
SUSPECT_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([A-Za-z0-9+/=\s]+)",
        40,
        value_group=1,
    ),
    Detector(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    Detector(
        "service_key",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 8, value_group=1),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=-]+)", 20, value_group=1),
    Detector("random_string", r"[A-Za-z0-9+/]{32,}={0,2}"),
)


class Candidate(NamedTuple):
    """A detector match with end-exclusive code point offsets. Only the digest of the value is stored."""

    start: int
    priority: int
    kind: str
    end: int
    value_start: int
    value_end: int
    digest: bytes
    looks_live: bool
    is_base: bool


def looks_live(value: str) -> bool:
    """Return whether a value looks generated: high entropy, frequent letter/digit transitions and no placeholder."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    transitions = len(re.findall(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", value))
    return (
        entropy >= MIN_ENTROPY_PER_CHAR
        and 10 * transitions >= len(value)
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def find_candidates(
    texts: pa.Array, detectors: Sequence[Detector]
) -> list[list[Candidate]]:
    """Return the candidates in each text, sorted by start offset and then by detector order.

    Arrow's linear-time regex engine prefilters the batch, so each detector runs in Python only on matching texts.
    """
    results: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for priority, detector in enumerate(detectors):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            results[row] += list(
                _iter_matches(
                    texts[row].as_py(), detector, priority, earlier=results[row]
                )
            )
    return [sorted(candidates) for candidates in results]


def _iter_matches(
    text: str, detector: Detector, priority: int, earlier: Sequence[Candidate]
) -> Iterator[Candidate]:
    """Yield a detector's matches, skipping suspect matches whose value is fully covered by ``earlier`` values."""
    covered = bytearray(len(text))
    for candidate in earlier:
        covered[candidate.value_start : candidate.value_end] = b"\1" * (
            candidate.value_end - candidate.value_start
        )
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value, (start, end) = match[detector.value_group], match.span(
            detector.value_group
        )
        if len(value) >= detector.min_length and (
            detector.is_base or 0 in covered[start:end]
        ):
            digest = hashlib.sha256(value.encode()).digest()
            is_live = looks_live(value)
            yield Candidate(
                match.start(),
                priority,
                detector.kind,
                match.end(),
                start,
                end,
                digest,
                is_live,
                detector.is_base,
            )
