"""Assign business themes using keyword dictionaries.

Keywords match as literal substrings of the lower-cased text, so ``crash`` matches ``crashes``, but ``pin``
also matches ``shopping``. ``audit_keywords`` shows how often such partial-word matches occur.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import (
    nested_literal,
    let,
    value_counts,
    with_column_once,
)
from starsift.functions.text import contains_whole_word
from starsift.operators.lookup import WordLookup, get_max_inline_entries
from starsift.sources import scratch

GENERAL = "General"

# Core keywords for each built-in theme. Themes are listed in tie-breaking order.
CORE_KEYWORDS = {
    "Account Access Issues": "access authentication expired locked login logout otp password pin session sign",
    "Transaction Performance": (
        "crash delay error failed fast freeze loading money payment receive send slow stuck transaction transfer"
    ),
    "UI and Design": "button design easy friendly interface layout navigation screen simple ui update user",
    "Customer Support": "agent call complaint contact customer help response service solve staff support",
    "Feature Requests": "add better biometric fingerprint improve missing need please request want wish",
}
# Broader keywords included only in the full dictionary.
EXTRA_KEYWORDS = {
    "UI and Design": "app feature new old version",
    "Customer Support": "feedback fix issue problem",
    "Feature Requests": "balance functionality notification option statement",
}
BUILT_IN_THEMES = (*CORE_KEYWORDS, GENERAL)

# Above this size, looking up a text's substrings is cheaper than scanning the text for each keyword.
MAX_SCANNED_KEYWORDS = 2_000

_HITS_TYPE = "ARRAY<STRUCT<priority: INT, theme: STRING, keyword: STRING>>"


class ThemeDictionary(ABC):
    """Matches theme keywords in text. Create one with ``built_in_themes`` or ``themes_from_table``."""

    @abstractmethod
    def names(self) -> list[str]:
        """Return every theme name that ``assign`` can produce, in priority order."""

    @abstractmethod
    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``hits``, the distinct ``(priority, theme, keyword)`` entries whose keyword is in the text."""

    def assign(
        self, df: DataFrame, text_col: str = "review", into: str = "identified_theme"
    ) -> DataFrame:
        """Assign each row the theme with the most keyword matches, or ``General`` if none match."""
        return (
            self.with_hits(df, text_col)
            .withColumn(into, _theme_name(col("hits")))
            .drop("hits")
        )


class _ScanningThemeDictionary(ThemeDictionary):
    """Scans each text for every keyword. Suitable for small dictionaries."""

    def __init__(self, entries: list[dict]):
        self._entries = nested_literal(entries, _HITS_TYPE)
        self._themes = {(entry["priority"], entry["theme"]) for entry in entries}

    def names(self) -> list[str]:
        return _sort_theme_names(self._themes)

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        def find_hits(lower_text: Column) -> Column:
            return F.filter(
                self._entries, lambda entry: lower_text.contains(entry["keyword"])
            )

        return with_column_once(df, "hits", let(lower(text_col), find_hits))


class _IndexedThemeDictionary(ThemeDictionary):
    """Looks up every keyword-length substring in an index. Scales to dictionaries of any size."""

    def __init__(self, entries: DataFrame):
        entry = struct("priority", "theme", "keyword")
        self._lookup = WordLookup(entries.groupBy("keyword").agg(collect_list(entry)))
        lengths = entries.agg(collect_set(F.length("keyword"))).first()[0]
        self._patterns = nested_literal(
            [f"(?s)(?=(.{{{length}}}))" for length in lengths], "ARRAY<STRING>"
        )
        self._themes = entries.select("priority", "theme").distinct()

    def names(self) -> list[str]:
        return _sort_theme_names(self._themes.collect())

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        def extract_substrings(lower_text: Column) -> Column:
            by_length = transform(
                self._patterns,
                lambda pattern: regexp_extract_all(lower_text, pattern, 1),
            )
            return coalesce(array_distinct(flatten(by_length)), array())

        candidates = let(lower(text_col), extract_substrings)
        return self._lookup.apply(
            df, candidates, "hits", lambda _, matches: flatten(array_compact(matches))
        )


def _sort_theme_names(themes: Iterable[tuple[int, str]]) -> list[str]:
    return list(dict.fromkeys([*(theme for _, theme in sorted(themes)), GENERAL]))


def built_in_themes(core_only: bool = False) -> ThemeDictionary:
    """Return the built-in dictionary for banking apps, optionally restricted to its core keywords."""
    return _ScanningThemeDictionary(
        [
            {"priority": priority, "theme": theme, "keyword": keyword}
            for priority, (theme, core_keywords) in enumerate(
                CORE_KEYWORDS.items(), start=1
            )
            for keyword in core_keywords.split()
            + ([] if core_only else EXTRA_KEYWORDS.get(theme, "").split())
        ]
    )


def themes_from_table(themes: DataFrame) -> ThemeDictionary:
    """Build a custom dictionary from ``(priority, theme, keyword)`` rows, using each theme's minimum priority value."""
    priorities = themes.groupBy("theme").agg(F.min("priority").alias("priority"))
    entries = themes.select("theme", "keyword").distinct().join(priorities, "theme")
    limit = min(MAX_SCANNED_KEYWORDS, get_max_inline_entries(themes.sparkSession))
    collected_entries = entries.take(limit + 1)
    if len(collected_entries) > limit:
        return _IndexedThemeDictionary(entries)
    return _ScanningThemeDictionary([entry.asDict() for entry in collected_entries])


def rank_themes(votes: Column) -> Column:
    """Count an array of structs by ``priority`` and ``theme``, sorted by descending count (``hits``)."""
    counts = value_counts(
        transform(
            votes,
            lambda vote: struct(
                vote["priority"].alias("priority"), vote["theme"].alias("theme")
            ),
        )
    )
    return sort_array(
        transform(
            counts,
            lambda count: struct(
                (-count["times"]).alias("rank"),
                count["value"]["priority"].alias("priority"),
                count["value"]["theme"].alias("theme"),
                count["times"].alias("hits"),
            ),
        )
    )


def top_theme(votes: Column) -> Column:
    """Return the ``rank_themes`` entry with the most votes, or null if there are no votes.

    Ties are broken by lowest priority value, then by name.
    """
    return when(size(votes) > 0, get(rank_themes(votes), 0))


def _theme_name(hits: Column) -> Column:
    return coalesce(top_theme(hits)["theme"], lit(GENERAL))


def assign_built_in_themes(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Add ``identified_theme`` (full dictionary) and ``core_theme`` (core keywords only) in a single scan."""
    extra_keywords = " ".join(EXTRA_KEYWORDS.values()).split()
    core_hits = F.filter("hits", lambda hit: ~hit["keyword"].isin(extra_keywords))
    theme_cols = {
        "identified_theme": _theme_name(col("hits")),
        "core_theme": let(core_hits, _theme_name),
    }
    return (
        built_in_themes().with_hits(df, text_col).withColumns(theme_cols).drop("hits")
    )


def compute_theme_scores(
    df: DataFrame, dictionary: ThemeDictionary, text_col: str = "review"
) -> DataFrame:
    """Return one row per text and matched theme, replacing the text with ``theme``, ``hits`` and ``is_best``."""
    other_cols = [name for name in df.columns if name != text_col]
    ranked = posexplode_outer(rank_themes(col("hits"))).alias("place", "ranked")
    return (
        dictionary.with_hits(df, text_col)
        .select(*other_cols, ranked)
        .select(
            *other_cols,
            coalesce("ranked.theme", lit(GENERAL)).alias("theme"),
            coalesce("ranked.hits", lit(0)).alias("hits"),
            (coalesce("place", lit(0)) == 0).alias("is_best"),
        )
    )


def audit_keywords(
    df: DataFrame, themes: DataFrame, text_col: str = "review"
) -> DataFrame:
    """Count the texts where each keyword matches, matches as a whole word, and is its theme's only match."""
    hits = col("hits")

    def annotate_hits(lower_text: Column) -> Column:
        return transform(
            hits,
            lambda hit: struct(
                hit["theme"].alias("theme"),
                hit["keyword"].alias("keyword"),
                contains_whole_word(lower_text, hit["keyword"]).alias("is_whole"),
                (
                    size(F.filter(hits, lambda other: other["theme"] == hit["theme"]))
                    == 1
                ).alias("is_sole"),
            ),
        )

    matched = themes_from_table(themes).with_hits(df.select(text_col), text_col)
    annotated_hits = matched.select(inline(let(lower(text_col), annotate_hits)))
    with_all_keywords = annotated_hits.unionByName(
        themes.select("theme", "keyword"), allowMissingColumns=True
    )
    return with_all_keywords.groupBy("theme", "keyword").agg(
        F.count("is_whole").alias("matched_reviews"),
        count_if("is_whole").alias("whole_word_reviews"),
        count_if("is_sole").alias("sole_hit_reviews"),
    )


def theme_cooccurrence(
    reviews: DataFrame, dictionary: ThemeDictionary, text_col: str = "review"
) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of each theme pair per bank.

    Reviews are pre-aggregated by theme set, so pairs are generated per distinct set rather than per review.
    """
    theme_set = sort_array(array_distinct("hits.theme")).alias("themes")
    matched = dictionary.with_hits(reviews.select("bank", text_col), text_col)
    set_counts = scratch.checkpoint(
        matched.groupBy("bank", theme_set).agg(F.count("*").alias("reviews"))
    )

    mentions = set_counts.select("*", posexplode("themes").alias("place", "theme_a"))
    remaining_themes = F.slice("themes", col("place") + 2, size("themes"))
    pairs = mentions.withColumn("theme_b", explode(remaining_themes))
    pair_counts = pairs.groupBy("bank", "theme_a", "theme_b").agg(
        F.sum("reviews").alias("both_reviews")
    )
    per_theme = mentions.groupBy("bank", "theme_a").agg(F.sum("reviews"))
    per_bank = set_counts.groupBy("bank").agg(F.sum("reviews").alias("bank_reviews"))
    lift = (
        col("both_reviews") / col("a_reviews") * col("bank_reviews") / col("b_reviews")
    )
    return (
        pair_counts.join(
            per_theme.toDF("bank", "theme_a", "a_reviews"), ["bank", "theme_a"]
        )
        .join(per_theme.toDF("bank", "theme_b", "b_reviews"), ["bank", "theme_b"])
        .join(per_bank, "bank")
        .select("bank", "theme_a", "theme_b", "both_reviews", lift.alias("lift"))
    )
