"""Order-preserving table lookups for arrays of words."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    exists,
    explode,
    from_json,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from starsift.functions.arrays import let, with_column_once
from starsift.operators.joins import find_hot_keys, salted_join
from starsift.sources import scratch

INLINE_ENTRIES_SETTING = "spark.starsift.maxInlineEntries"
DEFAULT_INLINE_ENTRIES = 200_000
MAX_INLINE_CHARACTERS = 8_000_000
# Control which words of a large table are inlined rather than joined. These affect performance, not results.
MAX_COMMON_WORDS = 10_000
MIN_COMMON_USES = 10
_ENTRIES_PER_BUCKET = 4


def get_max_inline_entries(spark: SparkSession) -> int:
    """Return the maximum number of lookup entries that can be inlined in the query plan."""
    return int(spark.conf.get(INLINE_ENTRIES_SETTING, str(DEFAULT_INLINE_ENTRIES)))


class TokenizedRows:
    """A DataFrame and its non-null ``words`` array, reusable across multiple lookup tables.

    The intermediate data needed to join a large table is computed on first use and cached for later lookups.
    """

    def __init__(self, df: DataFrame, words: Column, ignore_case: bool = False):
        self.rows = df
        self.words = words
        self._ignore_case = ignore_case

    def keys(self, words: Column) -> Column:
        """Return the lookup keys for ``words``, lowercased if ``ignore_case`` is set."""
        return (
            transform(words, lambda word: lower(word)) if self._ignore_case else words
        )

    def joined_to(self, entries: DataFrame) -> DataFrame:
        """Add ``_words`` and their ``_values`` from a materialised lookup table of any size."""
        return self._join.with_values(entries)

    @cached_property
    def _join(self) -> "_RareWordJoin":
        return _RareWordJoin(
            self.rows.withColumn("_words", self.words), self.keys(col("_words"))
        )


class WordLookup:
    """Looks up arrays of words in a two-column table of unique words and their values.

    A small table is inlined in the query plan, which avoids shuffling the reviews. For a larger table,
    only the most frequent words in the reviews are inlined and the rest are joined.
    """

    def __init__(self, table: DataFrame):
        entries = table.toDF("word", "value").filter(col("word").isNotNull())
        self._value_of = _build_inline_lookup(entries)
        self._entries = None if self._value_of else scratch.stage(entries)

    def apply(
        self,
        df: DataFrame,
        words: Column,
        into: str,
        combine: Callable[[Column, Column], Column],
        ignore_case: bool = False,
    ) -> DataFrame:
        """Add ``combine(words, values)`` as the column ``into``. Unmatched words have a null value.

        ``words`` must be a non-null array.
        """
        return self.apply_to(TokenizedRows(df, words, ignore_case), into, combine)

    def apply_to(
        self,
        tokenized: TokenizedRows,
        into: str,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Like ``apply``, but reuse the same rows across lookups, such as in each iteration of model training."""
        if self._value_of is None:
            result = combine(col("_words"), coalesce("_values", array()))
            return with_column_once(
                tokenized.joined_to(self._entries), into, result
            ).drop("_words", "_values")

        def lookup_and_combine(words: Column) -> Column:
            return let(
                transform(tokenized.keys(words), self._value_of),
                lambda values: combine(words, values),
            )

        return with_column_once(
            tokenized.rows, into, let(tokenized.words, lookup_and_combine)
        )


def _build_inline_lookup(entries: DataFrame) -> Callable[[Column], Column] | None:
    """Return a function that maps a word column to its value, or None if the table is too large to inline.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    max_entries = get_max_inline_entries(entries.sparkSession)
    rows = entries.select(F.hash("word"), to_json(create_map("word", "value"))).take(
        max_entries + 1
    )
    if (
        len(rows) > max_entries
        or sum(len(entry_json) for _, entry_json in rows) > MAX_INLINE_CHARACTERS
    ):
        return None
    bucket_count = len(rows) // _ENTRIES_PER_BUCKET + 1
    buckets: list[list[str]] = [[] for _ in range(bucket_count)]
    for word_hash, entry_json in rows:
        buckets[word_hash % bucket_count].append(entry_json[1:-1])
    buckets_json = (
        "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
    )
    maps = from_json(
        lit(buckets_json),
        ArrayType(MapType(StringType(), entries.schema["value"].dataType)),
    )
    return lambda word: maps[pmod(F.hash(word), lit(bucket_count))][word]


class _RareWordSplit(NamedTuple):
    """Staged rows without and with rare words, the positions of those words, and the hot keys to salt."""

    without_rare: DataFrame
    with_rare: DataFrame
    rare_uses: DataFrame
    hot: dict[int, int]


class _RareWordJoin:
    """Looks up each row's ``keys`` in tables that are too large to inline in full.

    A few common words account for most tokens, so their entries are inlined. Values are shuffled only for
    rare-word occurrences, and rows are shuffled only if they contain a rare word.
    """

    def __init__(self, df: DataFrame, keys: Column):
        self._numbered = scratch.stage(
            df.withColumn("_row", monotonically_increasing_id())
        )
        self._keys = keys
        self._choose_common(
            min(MAX_COMMON_WORDS, get_max_inline_entries(df.sparkSession))
        )

    def with_values(self, entries: DataFrame) -> DataFrame:
        """Add a ``_values`` array in the same order as the keys."""
        # Large values can exceed the inline size limit, so halve the common words until they fit.
        while (
            get_entry := _build_inline_lookup(self._common_entries(entries))
        ) is None:
            self._choose_common(self._common.count() // 2)
        self._split = split = self._split or self._split_rows(
            lambda word: get_entry(word).isNull()
        )

        joined = salted_join(split.rare_uses, entries, ["word"], hot=split.hot)
        rare_values = joined.groupBy("_row").agg(
            collect_list(struct("place", "value")).alias("_fetched")
        )
        df = split.with_rare.join(rare_values, "_row", "left").drop("_row")
        df = df.unionByName(split.without_rare, allowMissingColumns=True)
        values = let(
            transform(self._keys, get_entry),
            lambda inlined: _merge_lookup_values(inlined, col("_fetched")),
        )
        return with_column_once(df, "_values", values).drop("_fetched")

    def _choose_common(self, size: int) -> None:
        word_counts = (
            self._numbered.select(explode(self._keys).alias("word"))
            .dropna()
            .groupBy("word")
            .count()
        )
        top_words = (
            word_counts.filter(col("count") >= MIN_COMMON_USES)
            .orderBy(desc("count"), "word")
            .limit(size)
        )
        self._common = scratch.stage(top_words.select("word"))
        self._split: _RareWordSplit | None = None

    def _common_entries(self, entries: DataFrame) -> DataFrame:
        """Wrap each common word's value in a struct to distinguish unmatched common words from rare words."""
        matched = entries.join(broadcast(self._common), "word", "left_semi")
        return self._common.join(matched, "word", "left").select(
            "word", struct("value").alias("value")
        )

    def _split_rows(self, is_rare: Callable[[Column], Column]) -> _RareWordSplit:
        has_rare_word = exists(self._keys, is_rare).eqNullSafe(True)
        without_rare = scratch.stage(self._numbered.filter(~has_rare_word).drop("_row"))
        with_rare = scratch.stage(self._numbered.filter(has_rare_word))
        occurrences = with_rare.select(
            "_row", posexplode(self._keys).alias("place", "word")
        )
        rare_occurrences = scratch.stage(
            occurrences.join(broadcast(self._common), "word", "left_anti")
        )
        return _RareWordSplit(
            without_rare,
            with_rare,
            rare_occurrences,
            find_hot_keys(rare_occurrences, ["word"]),
        )


def _merge_lookup_values(inlined: Column, joined: Column) -> Column:
    """Return the ``inlined`` values, filling each null entry with the ``joined`` value for that position."""
    indexed = transform(
        inlined,
        lambda entry, i: struct(i.alias("place"), entry["value"].alias("value")),
    )
    resolved = F.filter(indexed, lambda _, i: inlined[i].isNotNull())
    merged = array_sort(
        concat(resolved, joined), lambda left, right: left["place"] - right["place"]
    )
    return when(joined.isNull(), inlined["value"]).otherwise(merged["value"])
