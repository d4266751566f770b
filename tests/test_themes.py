"""Tests for keyword-based theme assignment and keyword expansion."""

from collections import Counter, defaultdict

import pytest
import regex

from starsift import schemas
from starsift.operators import themes
from starsift.plans.text.queries import theme_keyword_expansion
from starsift.sources.tables import read_table
from tests.building import make_df, texts
from tests.comparing import assert_rows_equal

ACCESS, TRANSACTIONS, DESIGN, SUPPORT, REQUESTS, GENERAL = themes.BUILT_IN_THEMES

FULL_AND_CORE_THEME_CASES = [
    ("transfer failed after login", TRANSACTIONS, TRANSACTIONS),
    ("slow slow slow login", ACCESS, ACCESS),
    ("nice design", ACCESS, ACCESS),
    ("happy shopping", ACCESS, ACCESS),
    ("QUICK", DESIGN, DESIGN),
    ("good app", DESIGN, GENERAL),
    ("fix this problem", SUPPORT, GENERAL),
    ("Please add fingerprint", REQUESTS, REQUESTS),
    ("excellent", GENERAL, GENERAL),
    (None, GENERAL, GENERAL),
]


def test_assignment_counts_distinct_substring_matches_and_breaks_ties_by_priority(
    spark,
):
    reviews = texts(spark, [case[0] for case in FULL_AND_CORE_THEME_CASES])
    assert_rows_equal(themes.assign_built_in_themes(reviews), FULL_AND_CORE_THEME_CASES)
    sequential_df = themes.built_in_themes(core_only=True).assign(
        themes.built_in_themes().assign(reviews), into="core"
    )
    assert_rows_equal(sequential_df, FULL_AND_CORE_THEME_CASES)


def test_assignment_matches_keywords_when_dictionary_exceeds_scan_limit(spark):
    entries = [
        (n % 3, f"theme {n % 3}", f"<{n}>")
        for n in range(themes.MAX_SCANNED_KEYWORDS + 1)
    ]
    dictionary = themes.themes_from_table(make_df(spark, entries, schemas.THEMES))
    expected = [
        ("<1><2000>x<5><5>", "theme 2"),
        ("<2> <1>", "theme 1"),
        ("<2001>", GENERAL),
        (None, GENERAL),
    ]
    assert_rows_equal(
        dictionary.assign(texts(spark, [text for text, _ in expected])), expected
    )


def expand_keywords_in_memory(contents: list[str], entries: list[tuple]) -> list[tuple]:
    keywords, priority = defaultdict(set), {}
    for rank, theme, keyword in sorted(entries, reverse=True):
        keywords[theme].add(keyword)
        priority[theme] = rank

    def select_top_theme(match_counts: Counter) -> str | None:
        return min(
            +match_counts,
            key=lambda theme: (-match_counts[theme], priority[theme], theme),
            default=None,
        )

    lowercase_texts = [content.lower() for content in contents if content is not None]
    word_sets = [set(regex.findall(r"\p{L}{3,}", text)) for text in lowercase_texts]
    assigned_themes = [
        select_top_theme(
            Counter(
                theme
                for theme in keywords
                for keyword in keywords[theme]
                if keyword in text
            )
        )
        for text in lowercase_texts
    ]
    learned_keywords = {}
    for iteration in range(1, 6):
        theme_counts_by_word = defaultdict(Counter)
        for words, theme in zip(word_sets, assigned_themes):
            for word in words - learned_keywords.keys() if theme else ():
                theme_counts_by_word[word][theme] += 1
        for word, counts in theme_counts_by_word.items():
            theme, support = counts.most_common(1)[0]
            if 5 <= counts.total() < 2 * support:
                learned_keywords[word] = (word, theme, iteration, support)
        assigned_themes = [
            theme
            or select_top_theme(
                Counter(
                    learned_keywords[word][1]
                    for word in words
                    if word in learned_keywords
                )
            )
            for words, theme in zip(word_sets, assigned_themes)
        ]
    return list(learned_keywords.values())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_keyword_expansion_matches_in_memory_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    contents = [
        row["content"]
        for row in read_table(spark, data_dir, "landed_reviews").collect()
    ]
    expected = expand_keywords_in_memory(
        contents, read_table(spark, data_dir, "themes").collect()
    )
    assert_rows_equal(theme_keyword_expansion(spark, data_dir), expected)
