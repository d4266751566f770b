"""Corpus-wide deduplication of consecutive lines, using only DataFrame functions.

Finding duplicates shuffles only window hashes and positions. The text is shuffled at most once, for the join with
the line ranges to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.arrays import slice_by_index, let
from starsift.llm.corpus import (
    DOC_KEY,
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
)
from starsift.operators.groups import salt_count

_RANGES_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate windows of ``window_lines`` consecutive lines, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then line number, so duplicates within a document are also removed. Lines
    are split on ``\\n`` and trimmed of ASCII whitespace for comparison. Blank lines are skipped when building
    windows, and removed only if they fall inside a removed window. Null texts and texts shorter than one window are
    unchanged. Rows with the same id and text are treated as one document and get the same result.

    Replaces ``text`` and adds ``removed_lines``, the merged ``(start, end)`` ranges removed from the original text
    (zero-based, end-exclusive), and ``n_removed_lines``, the total number of lines removed.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    windows = docs.select(document_key().alias(DOC_KEY), "text").select(
        DOC_KEY, inline(_hash_line_windows(window_lines))
    )
    duplicates = (
        _duplicate_occurrences(windows)
        .groupBy(DOC_KEY)
        .agg(collect_set(struct("start", "end")).alias("windows"))
    )
    ranges_col = unique_column_name(docs, "ranges")
    joined = join_results(
        docs,
        duplicates.withColumn("ranges", let(sort_array("windows"), _merge_ranges)),
        "ranges",
        into=ranges_col,
    )
    ranges = coalesce(col(ranges_col), array().cast(_RANGES_TYPE))
    deduplicated_text = let(
        _lines(), lambda lines: array_join(_lines_outside_ranges(lines, ranges), "\n")
    )
    return joined.withColumns(
        {
            "text": when(col(ranges_col).isNull(), col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": ranges,
            "n_removed_lines": aggregate(
                ranges,
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        }
    ).drop(ranges_col)


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_line_windows(size: int) -> Column:
    """Return each window's line range and 128-bit hash. A 64-bit hash would collide on a large corpus."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            contents = [lines[index + offset].content for offset in range(size)]
            return struct(
                xxhash64(*contents).alias("high"),
                xxhash64(lit(size), *contents).alias("low"),
                first_line.number.alias("start"),
                (lines[index + size - 1].number + 1).alias("end"),
            )

        return transform(
            F.slice(lines, 1, greatest(F.size(lines) - size + 1, lit(0))), hash_window
        )

    numbered_lines = transform(
        _lines(),
        lambda line, number: struct(
            btrim(line, lit(_TRIM_CHARS)).alias("content"), number.alias("number")
        ),
    )
    return let(F.filter(numbered_lines, lambda line: line.content != ""), hash_windows)


def _duplicate_occurrences(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window.

    Finds the first occurrence per salted key, then the global first among those. Salting spreads a hot key (a
    window shared by most documents) across all tasks, and no join back to the input is needed.
    """

    def flag_duplicates(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window_spec = Window.partitionBy("high", "low", *salt_cols).orderBy(
            DOC_KEY, "start"
        )
        # A rank filter would be pushed below the shuffle, preventing exchange reuse between the two branches.
        position = struct(DOC_KEY, "start")
        return df.withColumn(
            "is_later", position != F.first(position).over(window_spec)
        )

    salted_pass = flag_duplicates(
        windows, pmod(xxhash64(DOC_KEY, "start"), lit(salt_count(windows.sparkSession)))
    )
    global_pass = flag_duplicates(salted_pass.filter(~col("is_later")))
    return salted_pass.filter("is_later").unionByName(global_pass.filter("is_later"))


def _merge_ranges(windows: Column) -> Column:
    """Merge a document's overlapping or adjacent windows into ranges. The input must be sorted and distinct."""
    first_windows = F.filter(
        windows,
        lambda window, i: coalesce(get(windows, i - 1).end < window.start, lit(True)),
    )
    last_windows = F.filter(
        windows,
        lambda window, i: coalesce(window.end < get(windows, i + 1).start, lit(True)),
    )
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    """Return the lines not covered by any range."""
    starts = array_prepend(ranges.getField("end"), 0)
    ends = array_append(ranges.getField("start"), F.size(lines))
    return flatten(
        zip_with(starts, ends, lambda start, end: slice_by_index(lines, start, end))
    )
