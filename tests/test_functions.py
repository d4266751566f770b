"""Tests for column expressions against hand-computed values and Python equivalents."""

import math
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsift.functions import arrays, dates, numbers, text
from tests.building import make_df
from tests.comparing import assert_rows_equal


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "STRING"
) -> None:
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert_rows_equal(df.select("value", function(col("value"))), cases.items())


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    invalid_values = [
        "2025-02-29",
        "0000-01-01",
        "2025-003-07",
        "2025-03-07 ",
        "2025-03",
        "07/03/2025",
        "",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2025-3-7": date(2025, 3, 7),
        **dict.fromkeys(invalid_values),
    }
    assert_function_outputs(spark, dates.parse_date, cases)


def test_month_numbers_are_consecutive_across_year_boundary(spark):
    assert_function_outputs(
        spark, dates.month_number, {"2024-12": 2025 * 12, "2025-01": 2025 * 12 + 1}
    )


def test_parse_rating_accepts_plain_numbers_and_truncates_toward_zero(spark):
    invalid_values = ["five", "5.", ".5", "+5", " 5", "1e1", "1234567890", "", None]
    assert_function_outputs(
        spark,
        numbers.parse_rating,
        {"4": 4, "4.0": 4, "4.9": 4, "-1.9": -1, **dict.fromkeys(invalid_values)},
    )


def test_round_half_even_matches_pandas_on_ties(spark):
    values = pd.Series(range(-3000, 3000, 5)) / 1000
    assert_function_outputs(
        spark,
        lambda value: numbers.round_half_even(value, 2),
        dict(zip(values, values.round(2))),
        "DOUBLE",
    )


def test_is_finite_excludes_infinity_nan_and_null(spark):
    df = make_df(
        spark, [(0.5,), (math.inf,), (-math.inf,), (math.nan,), (None,)], "value DOUBLE"
    )
    assert_rows_equal(df.where(numbers.is_finite(col("value"))), [(0.5,)])


def test_exact_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        (801, 200),
        (-801, 200),
        (10, 3),
        (0, 7),
        (4_004_999_999_999, 10**12),
        (2**62, 2**40),
    ]
    expected = [
        (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in pairs
    ]
    sums_df = make_df(spark, [*pairs, (None, 0)], "total BIGINT, n BIGINT")
    means_df = sums_df.select(numbers.exact_mean(col("total"), col("n")))
    assert_rows_equal(means_df, [(mean,) for mean in [*expected, None]])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "é", ""]), max_size=8),
        min_size=20,
        max_size=40,
    )
)
def test_ngrams_and_value_counts_match_python_reference(spark, word_lists):
    words = col("words")
    df = make_df(spark, [(items,) for items in word_lists], "words ARRAY<STRING>")
    for items, trigrams, counts in df.select(
        words, arrays.ngrams(words, 3), arrays.value_counts(words)
    ).collect():
        assert trigrams == [" ".join(items[i : i + 3]) for i in range(len(items) - 2)]
        assert counts == sorted(Counter(items).items())


def test_normalising_deletes_characters_instead_of_splitting_on_them(spark):
    cases = {
        "Can't LOGIN, 2FA": ["cant", "login", "fa"],
        "good.bad très": ["goodbad", "trs"],
        "no\N{NO-BREAK SPACE}break": ["no", "break"],
        "cannot wanna cannots scannot": [
            "can",
            "not",
            "wan",
            "na",
            "cannots",
            "scannot",
        ],
        None: [],
    }
    assert_function_outputs(
        spark, lambda value: text.tokenize(text.normalize_text(value)), cases
    )


def test_keyword_words_preserves_digits_and_unicode_letters(spark):
    cases = {
        "A 2FA x_y ጥሩ Très": ["2fa", "x_y", "ጥሩ", "très"],
        "cafe\N{COMBINING ACUTE ACCENT}s": ["cafe"],
    }
    assert_function_outputs(spark, text.keyword_words, cases)


def test_clauses_split_on_but_only_as_whole_word(spark):
    assert_function_outputs(
        spark, text.clauses, {"Button BUT debut; 𐐨but": ["button ", " debut", " 𐐨but"]}
    )


def test_whole_words_are_matched_literally(spark):
    cases = [
        ("a pin.", "pin", True),
        ("shopping", "pin", False),
        ("pin2", "pin", False),
        ("𐐨pin", "pin", False),
    ]
    cases += [
        ("ba a a", "a a", True),
        ("c++!", "c++", True),
        ("axb", "a.b", False),
        ("a\\e", "a\\e", True),
    ]
    df = make_df(spark, [case[:2] for case in cases], "text STRING, word STRING")
    assert_rows_equal(
        df.withColumn("whole", text.contains_whole_word(col("text"), col("word"))),
        cases,
    )
