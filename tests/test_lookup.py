"""Tests that lookup tables too large to inline give the same results with little data movement."""

import random

import pytest
from pyspark.sql.functions import col

from starsift import schemas
from starsift.learning.lexicon import learn_lexicon
from starsift.learning.topics import topic_shares
from starsift.operators import lookup
from starsift.operators.lookup import INLINE_ENTRIES_SETTING, WordLookup
from starsift.sources import scratch
from tests.building import make_df, labelled
from tests.comparing import assert_rows_equal


@pytest.fixture
def joined_uses(monkeypatch) -> list[int]:
    """Record the number of word occurrences passed to each lookup join."""
    counts, original_join = [], lookup.salted_join

    def join_spy(occurrences_df, *args, **kwargs):
        counts.append(occurrences_df.count())
        return original_join(occurrences_df, *args, **kwargs)

    monkeypatch.setattr(lookup, "salted_join", join_spy)
    return counts


@pytest.fixture
def written_documents(monkeypatch) -> list[int]:
    """Record the row count of each staged table that has a `words` column."""
    counts, original_stage = [], scratch.stage

    def stage_spy(df):
        staged_df = original_stage(df)
        if "words" in staged_df.columns:
            counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(scratch, "stage", stage_spy)
    return counts


def test_large_vocabulary_gives_same_topics_and_joins_only_rare_words(
    spark, configure, joined_uses, written_documents
):
    words_by_bank = {
        "A": ["login", "otp", "password", "pin"],
        None: ["charge", "fee", "price", "tariff"],
    }
    rows = [
        (bank, random.Random(n).sample(words, 3))
        for bank, words in words_by_bank.items()
        for n in range(100)
    ]
    rows += [("A", ["pin", f"rare{n}", "fee"]) for n in range(12)] + [
        ("C", []),
        ("C", ["rare0"]),
    ]
    documents_df = make_df(spark, rows, "bank STRING, words ARRAY<STRING>")
    expected = topic_shares(documents_df, topics=2, passes=3).collect()

    configure(INLINE_ENTRIES_SETTING, 8)
    assert_rows_equal(topic_shares(documents_df, topics=2, passes=3), expected)
    assert joined_uses == [13, 13, 13]
    assert sum(written_documents) <= 2 * len(rows)


def test_large_lexicon_gives_same_weights_and_joins_only_rare_words(
    spark, configure, joined_uses, written_documents
):
    scored_texts = [("good app", 0.7), ("bad app", -0.5), ("good", 0.4)] * 10 + [
        ("slow app", -0.2)
    ] * 5
    rows = [
        labelled(n, review=text, sentiment_score=score)
        for n, (text, score) in enumerate(scored_texts)
    ]
    reviews_df = make_df(spark, rows, schemas.LABELLED_REVIEWS).coalesce(1)
    expected = learn_lexicon(reviews_df).collect()

    configure(INLINE_ENTRIES_SETTING, 3)
    assert_rows_equal(learn_lexicon(reviews_df), expected)
    assert len(joined_uses) > 1 and set(joined_uses) == {5}
    assert sum(written_documents) <= 2 * len(rows)


def test_inlined_and_joined_values_preserve_order_with_duplicates_unknown_words_and_nulls(
    spark, configure, joined_uses
):
    configure(INLINE_ENTRIES_SETTING, 3)
    entries = {
        "app": [0.1],
        "fee": [1 / 3, None],
        "odd": [-2.5],
        "rare": [],
        "void": None,
    }
    word_lists = [["App", "the", "fee", "app"]] * 10 + [
        ["odd", "app", None, "RARE", "the", "new", "odd", "fee"]
    ] * 2
    word_lists += [[], ["void"], [None]]
    word_lookup = WordLookup(
        make_df(spark, entries.items(), "word STRING, value ARRAY<DOUBLE>")
    )
    df = make_df(spark, [(words,) for words in word_lists], "words ARRAY<STRING>")

    result_df = word_lookup.apply(
        df, col("words"), "values", lambda _, values: values, ignore_case=True
    )

    assert_rows_equal(
        result_df,
        [
            (words, [entries.get(word and word.lower()) for word in words])
            for words in word_lists
        ],
    )
    assert joined_uses == [12]


def test_frequent_words_fall_back_to_join_when_values_are_too_large_to_inline(
    spark, monkeypatch, joined_uses
):
    monkeypatch.setattr(lookup, "MAX_INLINE_CHARACTERS", 150)
    entries = {word: word * 100 for word in "abc"}
    word_lists = [["b", "a", "a"]] * 10 + [["a"], ["c"]]
    word_lookup = WordLookup(
        make_df(spark, entries.items(), "word STRING, value STRING")
    )
    df = make_df(spark, [(words,) for words in word_lists], "words ARRAY<STRING>")

    result_df = word_lookup.apply(df, col("words"), "values", lambda _, values: values)

    assert_rows_equal(
        result_df, [(words, [entries[word] for word in words]) for words in word_lists]
    )
    assert joined_uses == [11]
