"""Tests for URL rules, both Markov models (against a Python reference) and classification of unmatched URLs."""

import math
import random
from collections import Counter, defaultdict

from starsift.llm import markov, queries, url_filter
from starsift.llm.calibration import calibrate_scores
from tests.building import make_df
from tests.comparing import assert_rows_equal


def mean_log_likelihood(examples: list[str], string: str) -> float:
    def get_transitions(text: str) -> list[tuple[str, str]]:
        padded = f"\2\2\2\2{text}\3"
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    transition_counts = defaultdict(Counter)
    for example in examples:
        for context, character in get_transitions(example):
            for offset in range(5):
                transition_counts[context[offset:]][character] += 1
    total = 0.0
    for context, character in get_transitions(string):
        probability = 1 / 256
        for counts in (
            transition_counts[context[offset:]] for offset in reversed(range(5))
        ):
            if counts.total() >= 2:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / len(get_transitions(string))


def test_applies_longest_rule_matching_host_and_path(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/1?x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, None),
        ("http://a.net:80/", "a.net:80", "/", None, None),
        ("x://É.org/fr/\n?u=http://b.net/", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, None),
        ("example.net/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = make_df(
        spark, [(case[0], "old") for case in cases], "url STRING, host STRING"
    )
    assert_rows_equal(url_filter.apply_rules(pages_df, queries.URL_RULES), cases)


def test_log_ratios_match_python_reference(spark):
    accepted = ["news.org/a", "news.org/ab", "wiki.org/😀", ""]
    rejected = ["win.biz/$$", "win.biz/now", "bet.biz\n"]
    strings = [*accepted, *rejected, "news.biz/now", "unseen中", "ab" * 20_000]
    examples = [(string, string in rejected) for string in accepted + rejected]
    model = markov.fit(make_df(spark, examples, "string STRING, is_rejected BOOLEAN"))
    ratios_df = markov.log_ratios(
        make_df(spark, enumerate(strings), "id BIGINT, string STRING"), model
    )
    assert_rows_equal(
        ratios_df,
        enumerate(
            mean_log_likelihood(rejected, s) - mean_log_likelihood(accepted, s)
            for s in strings
        ),
    )


def test_calibration_pools_adjacent_violators_and_sets_thresholds_at_midpoints(spark):
    labels_by_score = {
        0.0: [False] * 4,
        1.0: [True, True, True, False],
        2.0: [True, False, False, False],
        4.0: [True] * 2,
    }
    rows = [
        (score, label) for score, labels in labels_by_score.items() for label in labels
    ]
    probability = calibrate_scores(
        make_df(spark, rows, "score DOUBLE, label BOOLEAN"), "score", "label"
    )
    expected = [(-9.0, 0.0), (0.4, 0.0), (0.6, 0.5), (2.9, 0.5), (3.1, 1.0), (9.0, 1.0)]
    assert_rows_equal(
        make_df(spark, expected, "score DOUBLE, chance DOUBLE").select(
            "score", probability
        ),
        expected,
    )


def test_classifies_unmatched_urls_and_preserves_existing_verdicts(spark):
    rng = random.Random(0)
    words = {
        "allow": ["library", "science", "history", "garden"],
        "block": ["casino", "jackpot", "pills", "xxx"],
    }

    def make_url(verdict: str) -> str:
        return "http://{}-{}.example/{}/{}".format(
            *rng.choices(words[verdict], k=3), rng.randrange(999)
        )

    cases = [
        (make_url(verdict), verdict if n < 150 else None, verdict)
        for verdict in words
        for n in range(180)
    ]
    cases += [
        (make_url("block"), "allow", "allow"),
        (None, "block", "block"),
        cases[-1],
    ]
    classified_df = url_filter.classify_unmatched_urls(
        make_df(spark, cases, "url STRING, verdict STRING, _scores STRING")
    )
    assert_rows_equal(
        classified_df.select("url", "verdict", "_scores"),
        [(url, expected, expected) for url, _, expected in cases],
    )


def test_heuristic_labels_train_spam_detection_without_overblocking_partly_blocked_site(
    spark,
):
    rng = random.Random(0)
    # All hosts are synthetic.
    benign_words = ["library", "science", "history", "garden"]
    spam_words = ["casino", "jackpot", "poker", "viagra"]

    def make_urls(
        words: list[str], suffix: str, count: int, separator: str = "-"
    ) -> list[str]:
        return [
            f"http://{separator.join(rng.choices(words, k=2))}.example.{suffix}/{n}"
            for n in range(count)
        ]

    allowed = [
        *make_urls(benign_words, "net/en", 100),
        *make_urls(benign_words, "com/en", 300),
        *make_urls(spam_words, "net/en", 5),
    ]
    blocked = [
        *make_urls(benign_words, "com/de", 40),
        *make_urls(spam_words, "com/en", 60),
        *make_urls(spam_words, "com/en", 5, separator=""),
    ]
    pages_df = make_df(spark, [(url,) for url in allowed + blocked], "url STRING")
    rule_verdicts_df = url_filter.apply_rules(pages_df, queries.URL_RULES)
    classified_df = url_filter.classify_unmatched_urls(
        rule_verdicts_df, suspect=url_filter.host_has_word()
    )
    expected = [(url, "allow") for url in allowed] + [(url, "block") for url in blocked]
    assert_rows_equal(classified_df.select("url", "verdict"), expected)


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark, mixed_dir):
    verdicts_df = queries.url_verdicts(spark, mixed_dir).select(
        "page_id", "verdict", "block_probability"
    )
    assert_rows_equal(
        verdicts_df, [(0, "allow", None), (1, "allow", None), (2, "block", None)]
    )
