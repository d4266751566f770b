"""Split text into pre-tokens at exactly the same boundaries as tiktoken.

``regex`` and tiktoken each bundle their own Unicode version, so a recently added character can be a letter in one
and unassigned in the other. Each Unicode class in a pattern is corrected to match tiktoken's definition.
"""

import sys
from functools import cache
from itertools import groupby

import numpy as np
import regex
import tiktoken

_UNICODE_CLASS = regex.compile(r"\\p\{\w+\}")


class PreTokenizer:
    """A compiled split pattern."""

    def __init__(self, pattern: str) -> None:
        self.pattern = pattern
        self._plain = regex.compile(pattern, regex.V1)
        self._corrected = regex.compile(
            _UNICODE_CLASS.sub(lambda match: _corrected_class(match[0]), pattern),
            regex.V1,
        )

    def split(self, text: str) -> list[str]:
        """Return all matches. ASCII is the same in every Unicode version, so it skips the slower corrected pattern."""
        return (self._plain if text.isascii() else self._corrected).findall(text)


@cache
def _corrected_class(unicode_class: str) -> str:
    """Return a ``regex`` character class that matches exactly what ``unicode_class`` matches in tiktoken."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # The encoder drops characters that its pattern does not match.
    encoder = tiktoken.Encoding(
        "sieve", pat_str=unicode_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = bytes(encoder.encode_ordinary(all_chars)).decode()
    mismatches = sorted(
        map(
            ord,
            set(tiktoken_chars).symmetric_difference(
                regex.findall(unicode_class, all_chars)
            ),
        )
    )
    return (
        f"[{unicode_class}~~[{_format_ranges(mismatches)}]]"
        if mismatches
        else unicode_class
    )


def _format_ranges(code_points: list[int]) -> str:
    runs = (
        [point for _, point in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
