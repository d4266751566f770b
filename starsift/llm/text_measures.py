"""Document-level text metrics as column expressions, each computed within a single row."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bitwise_not,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.arrays import drop_first, let

# In Java regexes, whitespace is the ASCII space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class TextMetrics:
    """A non-null text, its words and their total length in code points. Each metric is computed only where used."""

    content: Column
    words: Column
    word_chars: Column

    def n_words(self) -> Column:
        return _size(self.words)

    def n_words_without_letters(self) -> Column:
        return regexp_count(self.content, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")).cast(
            "long"
        )

    def n_chars_in(self, character_class: str) -> Column:
        """Count the code points matching a regex character class, given without its enclosing brackets."""
        return regexp_count(self.content, lit(f"[{character_class}]")).cast("long")

    def n_lines(self) -> Column:
        """Count the non-blank lines."""
        return _size(self._lines())

    def n_dup_lines(self) -> Column:
        """Count the non-blank lines that duplicate an earlier line."""
        return let(
            self._lines(), lambda lines: _size(lines) - _size(array_distinct(lines))
        )

    def n_repeat_words(self, window: int = REPEAT_WINDOW) -> Column:
        """Count the words covered by a repeated n-gram of ``window`` words, including its first occurrence."""

        def count_covered_words(hashes: Column) -> Column:
            length = let(
                _repeated_ngram_starts(self.words, hashes, window),
                lambda starts: _covered_length(starts, window),
            )
            return when(size(array_distinct(hashes)) < size(hashes), length).otherwise(
                0
            )

        return let(_ngram_hashes(self.words, window), count_covered_words).cast("long")

    def _lines(self) -> Column:
        return F.filter(
            split(self.content, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )


def evaluate_text_metrics(
    content: Column, build_expr: Callable[[TextMetrics], Column]
) -> Column:
    """Apply ``build_expr`` to the metrics of a non-null text, splitting the text into words only once."""

    def evaluate_with_words(words: Column) -> Column:
        return let(
            F.length(array_join(words, "")).cast("long"),
            lambda chars: build_expr(TextMetrics(content, words, chars)),
        )

    return let(regexp_extract_all(content, lit(WORD_PATTERN), 0), evaluate_with_words)


def _size(items: Column) -> Column:
    return size(items).cast("long")


def _ngram_hashes(words: Column, n: int) -> Column:
    """Hash each word n-gram by combining the hashes of two shorter n-grams that cover it, without building strings."""
    if n == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = n // 2

    def combine_hashes(hashes: Column) -> Column:
        count = greatest(size(hashes) - shift, lit(0))
        return zip_with(
            F.slice(hashes, 1, count),
            drop_first(hashes, shift),
            lambda a, b: xxhash64(a, b),
        )

    return let(_ngram_hashes(words, n - shift), combine_hashes)


def _repeated_ngram_starts(words: Column, hashes: Column, n: int) -> Column:
    """Return the sorted start indices of repeated n-grams. An index may appear twice.

    Each start index replaces the low bits of its n-gram's hash, so a plain numeric sort groups equal n-grams.
    Adjacent entries are then compared word by word.
    """

    def find_starts(mask: Column) -> Column:
        def starts_if_equal(left: Column, right: Column) -> Column:
            left_start, right_start = (
                entry.bitwiseAND(mask).cast("int") for entry in (left, right)
            )
            is_equal = right.isNotNull() & (
                left.bitwiseOR(mask) == right.bitwiseOR(mask)
            )
            for offset in range(n):
                is_equal &= words[left_start + offset] == words[right_start + offset]
            return when(is_equal, array(left_start, right_start))

        entries = transform(
            hashes,
            lambda ngram_hash, start: ngram_hash.bitwiseAND(bitwise_not(mask)) + start,
        )
        pairs = let(
            sort_array(entries),
            lambda ordered: zip_with(ordered, drop_first(ordered), starts_if_equal),
        )
        return sort_array(flatten(array_compact(pairs)))

    return let(F.pow(2, F.length(F.bin(size(hashes)))).cast("long") - 1, find_starts)


def _covered_length(starts: Column, length: int) -> Column:
    """Count the positions covered by ranges of size ``length`` beginning at ``starts``, which must be ascending."""
    clipped_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(length))
    )
    return aggregate(clipped_lengths, lit(0), lambda acc, x: acc + x)
