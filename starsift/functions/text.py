"""Tokenisation expressions for review text. No Unicode normalisation is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    try_element_at,
)

from starsift.functions.arrays import let, ngrams

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Single-word contractions that are split into two tokens after the third letter.
FUSED_CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Java regex lookbehind only works on full code points if the pattern contains a supplementary (non-BMP) character.
_ASTRAL_LETTER = "\N{DESERET CAPITAL LETTER LONG I}"
_CLAUSE_BREAK_PATTERN = rf"[.;\n!?]|(?=but)(?<![\p{{L}}{_ASTRAL_LETTER}])but(?!\p{{L}})"
_CONTRACTION_PREFIX_PATTERN = (
    rf"(?<![a-z])(?=(?:{'|'.join(FUSED_CONTRACTIONS)})(?![a-z]))[a-z]{{3}}"
)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def has_text(text: Column) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return text.rlike(NOT_SPACE)


def extract_words(text: Column, min_length: int = 1) -> Column:
    """Extract lowercased sequences of Unicode letters. Null input gives an empty array."""
    return _extract_matches(lower(text), rf"\p{{L}}{{{min_length},}}")


def keyword_words(text: Column) -> Column:
    """Extract lowercased tokens of two or more Unicode letters, numbers or underscores. Null gives an empty array."""
    return _extract_matches(lower(text), r"[\p{L}\p{N}_]{2,}")


def normalize_text(text: Column) -> Column:
    """Lowercase the text and remove everything except a-z and whitespace: ``Can't`` becomes ``cant``."""
    return regexp_replace(lower(text), rf"[^a-z{SPACE}]+", "")


def tokenize(normalized: Column, min_length: int = 1) -> Column:
    """Tokenise normalised text, splitting fused contractions: ``cannot`` becomes ``can``, ``not``."""
    return _extract_matches(
        regexp_replace(normalized, _CONTRACTION_PREFIX_PATTERN, "$0 "),
        f"[a-z]{{{min_length},}}",
    )


def unigrams_and_bigrams(words: Column) -> Column:
    """Return the unigrams followed by the bigrams."""
    return let(words, lambda tokens: concat(tokens, ngrams(tokens, 2)))


def clauses(text: Column) -> Column:
    """Lowercase the text and split it on sentence terminators, semicolons, newlines and the word ``but``."""
    return split(lower(text), _CLAUSE_BREAK_PATTERN)


def contains_whole_word(text: Column, word: Column) -> Column:
    """Return true if ``word`` occurs literally with no letter or number directly before or after it."""
    escaped = regexp_replace(word, r"\p{Punct}", r"\\$0")
    lookbehind = rf"(?<![\p{{L}}\p{{N}}{_ASTRAL_LETTER}])"
    lookahead = r"(?![\p{L}\p{N}])"
    return regexp_like(
        text,
        concat(lit("(?="), escaped, lit(")" + lookbehind), escaped, lit(lookahead)),
    )


def last_word(text: Column) -> Column:
    """Return the last whitespace-delimited token, or an empty string if there is none."""
    return coalesce(
        try_element_at(_extract_matches(text, f"{NOT_SPACE}+"), lit(-1)), lit("")
    )
