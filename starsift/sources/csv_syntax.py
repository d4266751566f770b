"""Parse CSV files in parallel splits, using the same grammar regardless of file size.

* Lines end with LF, CR or CRLF. Blank lines between records are skipped.
* A quote starts a quoted field only as its first character. Elsewhere it is literal, as in ``my 5" screen``.
* Inside quotes, commas and line endings are literal, and a doubled quote is an escaped quote.
* A quote not closed within ``MAX_RECORD_LINES`` does not merge lines, so a malformed record cannot consume a file.

A task that starts mid-file cannot know whether it is inside quotes, so each line is evaluated for both initial states.
Only these state transitions, without the text, are then composed within each split and across splits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    when,
)

from starsift.operators.ordering import with_preceding_sum
from starsift.sources import files, scratch

MAX_RECORD_LINES = 100_000

# Files above this size are checked for line feeds first, since a task buffers everything between two line feeds.
_LARGE_FILE_BYTES = 64 << 20
_QUOTED = '"((?:[^"]++|"")*+)'
_FIELD = f'\\G((?:{_QUOTED}")?+[^,]*+),'
_ENDS_IN_QUOTES = f'\\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\\z'
_SPLIT_KEYS = ["file_name", "split"]


def split_fields(record: Column) -> Column:
    """Split a record into raw fields. Use ``unquote`` to get their values."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Unclosed quotes and any text after the closing quote are kept as is."""
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)\\A(?:{_QUOTED}")?+(.*)', group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def quote(value: Column) -> Column:
    """Quote a value as a CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from UTF-8 files as ``record_seq``, ``file_name``, ``record_text`` and ``opens_file``.

    ``record_seq`` orders records by path, then by position in the file. A file's leading BOM is stripped.
    Each file's first record is staged separately, so filtering on ``opens_file`` avoids scanning the rest.
    """
    lines = _numbered(
        scratch.stage(
            _read_lines(spark, path).withColumn("place", monotonically_increasing_id())
        )
    )
    multiline_index = scratch.stage(_find_multiline_record_lines(lines))
    first_records = scratch.stage(
        _extract_first_records(lines, multiline_index)
    ).withColumn("opens_file", lit(True))
    remaining_records = _extract_remaining_records(lines, multiline_index).withColumn(
        "opens_file", lit(False)
    )
    return first_records.union(remaining_records)


def _extract_first_records(lines: DataFrame, multiline_index: DataFrame) -> DataFrame:
    """Return each file's first record, filtering by line number to avoid shuffling other lines."""
    earliest_spans = multiline_index.filter("earliest").groupBy(
        col("first_line").alias("top_line")
    )
    last_lines = scratch.stage(earliest_spans.agg(F.max("line").alias("last_line")))
    in_first_record = col("line").between(
        col("top_line"), coalesce("last_line", "top_line")
    )
    return _concat_record_lines(
        lines.join(last_lines, "top_line", "left").filter(in_first_record), "top_line"
    )


def _extract_remaining_records(
    lines: DataFrame, multiline_index: DataFrame
) -> DataFrame:
    """Return all records except the first in each file.

    The single-line and multiline branches share one scan and shuffle, which Spark reuses only if their filters match.
    All filters are therefore applied before branching, including the null checks Spark would infer for multiline records.
    """
    is_multiline = col("first_line").isNotNull()
    tagged_lines = lines.filter(col("line").isNotNull()).join(
        multiline_index.filter(is_multiline), "line", "left"
    )
    is_after_first_record = coalesce("first_line", "line") > col("top_line")
    remaining_lines = tagged_lines.filter(
        is_after_first_record & (is_multiline | (_strip_line_ending() != ""))
    )
    return _to_records(remaining_lines.filter(~is_multiline), "line").union(
        _concat_record_lines(remaining_lines.filter(is_multiline), "first_line")
    )


def _concat_record_lines(lines: DataFrame, first_line_col: str) -> DataFrame:
    """Group lines by ``first_line_col`` and concatenate each group in order into one record."""
    record_text = array_join(
        sort_array(collect_list(struct("line", "value")))["value"], ""
    )
    return _to_records(
        lines.groupBy(first_line_col, "file_name").agg(record_text.alias("value")),
        first_line_col,
    )


def _to_records(texts: DataFrame, first_line_col: str) -> DataFrame:
    return texts.select(
        col(first_line_col).alias("record_seq"),
        "file_name",
        _strip_line_ending().alias("record_text"),
    )


def _strip_line_ending() -> Column:
    return rtrim("value", lit("\r\n"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with their line endings. The separator used for the initial read does not affect the result."""
    file_path = col("_metadata.file_path")
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > _LARGE_FILE_BYTES)
        .select("path", file_path)
    )
    paths_without_lf = [
        uri
        for location, uri in large_files.collect()
        if b"\n" not in files.read_head(spark, location)
    ]
    filters_by_separator = {
        "\n": ~file_path.isin(paths_without_lf),
        "\r": file_path.isin(paths_without_lf),
    }

    def read_with_separator(separator: str) -> DataFrame:
        lines = regexp_extract_all(
            concat("value", lit(separator)), lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
        )
        source = spark.read.text(path, lineSep=separator).filter(
            filters_by_separator[separator]
        )
        split_offset = col("_metadata.file_block_start").alias("split")
        return source.select(
            file_path.alias("file_name"), split_offset, explode(lines).alias("value")
        )

    return reduce(DataFrame.union, map(read_with_separator, filters_by_separator))


def _numbered(lines: DataFrame) -> DataFrame:
    """Add a global ``line`` number and each file's first non-empty line number (``top_line``) from per-split counts."""
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("size"),
        F.min("place").alias("first"),
        F.min(when(_strip_line_ending() != "", col("place"))).alias("first_filled"),
    )
    keyed_splits = scratch.stage(split_stats).withColumns(
        {"all": lit(0), "order": struct(*_SPLIT_KEYS)}
    )
    line_offset = col("before") + 1 - col("first")
    top_line = F.min(col("first_filled") + line_offset).over(
        Window.partitionBy("file_name")
    )
    offsets = with_preceding_sum(
        keyed_splits, "all", "order", "size", into="before"
    ).select(*_SPLIT_KEYS, line_offset.alias("shift"), top_line.alias("top_line"))
    return lines.join(scratch.stage(offsets), _SPLIT_KEYS).withColumn(
        "line", col("place") + col("shift")
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to that record's ``first_line``.

    ``earliest`` flags the only multiline record in a file that could also be its first record.
    """
    boundaries = scratch.stage(_find_quote_boundary_lines(lines)).withColumn(
        "one", lit(1)
    )
    numbered_boundaries = with_preceding_sum(
        boundaries, "file_name", "line", "one", into="earlier_ends"
    )
    spans = numbered_boundaries.groupBy(
        "file_name", floor(col("earlier_ends") / 2).alias("span")
    ).agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
    valid_spans = spans.filter(col("last_line") - col("first_line") < MAX_RECORD_LINES)
    line_number = explode(sequence("first_line", "last_line")).alias("line")
    return valid_spans.select(
        line_number, "first_line", (col("span") == 0).alias("earliest")
    )


def _find_quote_boundary_lines(lines: DataFrame) -> DataFrame:
    """Find lines that start outside quotes and end inside, or vice versa. The two kinds alternate within a file."""
    transitions = lines.filter(col("value").contains('"')).select(
        *_SPLIT_KEYS,
        "line",
        col("value").rlike(_ENDS_IN_QUOTES).alias("from_outside"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES).alias("from_inside"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    file_window = Window.partitionBy("file_name").orderBy("split")
    line_states = _accumulate_quote_state(transitions, split_window)
    split_transitions = line_states.groupBy(*_SPLIT_KEYS).agg(
        *(max_by(name, "line").alias(name) for name in ("from_outside", "from_inside"))
    )
    entry_states = _accumulate_quote_state(split_transitions, file_window).select(
        *_SPLIT_KEYS, lag("from_outside", 1, False).over(file_window).alias("entry")
    )

    ends_in_quotes = when(col("entry"), col("from_inside")).otherwise(
        col("from_outside")
    )
    state_changed = ends_in_quotes != coalesce(
        lag(ends_in_quotes).over(split_window), "entry"
    )
    return (
        line_states.join(entry_states, _SPLIT_KEYS)
        .withColumn("changes", state_changed)
        .filter("changes")
        .select("file_name", "line")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions over ``window`` to determine whether each row ends inside quotes, for both initial states.

    A transition preserves the state, toggles it or resets it to a fixed value, so the result depends only on the
    last reset and the toggles since then.
    """
    has_odd_toggles = (
        count_if(col("from_outside") & ~col("from_inside")).over(window) % 2 == 1
    )
    is_reset = col("from_outside") == col("from_inside")
    base_state = last(
        when(is_reset, col("from_outside") != col("flipped")), ignorenulls=True
    ).over(window)
    return transitions.withColumn("flipped", has_odd_toggles).withColumns(
        {
            "from_outside": coalesce(base_state, lit(False)) != col("flipped"),
            "from_inside": coalesce(base_state, lit(True)) != col("flipped"),
        }
    )
