"""Rule-based sentiment scoring as column expressions, based on VADER (Hutto and Gilbert, ICWSM 2014).

The rules operate on two parallel arrays: a review's ``tokens`` and their ``entries`` in the sentiment
lexicon. An entry is null for an unknown token, and otherwise has these nullable fields:

* ``valence``: the token's sentiment score as an opinion word;
* ``boost``: how much it intensifies (or dampens, if negative) an opinion word shortly after it;
* ``negates``: whether it negates an opinion word shortly after it;
* ``idioms``: a map from each idiom that starts with the token to its valence;
* ``hedges``: the multi-word boosters that start with the token, such as ``kind of``.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    concat_ws,
    forall,
    get,
    isnan,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import indices, let
from starsift.functions.text import NOT_SPACE, SPACE

LABELS = ("positive", "neutral", "negative")
LABEL_THRESHOLD = 0.05

# Punctuation stripped from one end of a word that contains no other punctuation.
PUNCTUATION_MARKS = (
    ".",
    "!",
    "?",
    ",",
    ";",
    ":",
    "-",
    "'",
    '"',
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
)

# Constants from the published VADER model.
ALL_CAPS_INCREMENT = 0.733
DAMPENER_INCREMENT = -0.293
NEGATION_FACTOR = -0.74
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEVER_SO_BY_DISTANCE = {2: 1.5, 3: 1.25}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96
NORMALISATION_ALPHA = 15

# Valence sums within this tolerance of zero are treated as floating-point cancellation error.
EPSILON = 1e-9

_PUNCTUATION_PATTERN = (
    r"(?=\p{Punct})(?:" + "|".join(map(re.escape, PUNCTUATION_MARKS)) + ")"
)
_PLAIN_WORD_PATTERN = rf"[^\p{{Punct}}{SPACE}]{{2,}}+"
_TOKEN_END_PATTERN = f"(?!{NOT_SPACE})"
_TOKEN_PATTERN = (
    f"(?:{_PUNCTUATION_PATTERN}(?={_PLAIN_WORD_PATTERN}{_TOKEN_END_PATTERN}))?"
    f"({_PLAIN_WORD_PATTERN}(?=(?:{_PUNCTUATION_PATTERN})?{_TOKEN_END_PATTERN})|{NOT_SPACE}{{2,}}+)"
    f"{NOT_SPACE}*+"
)


def sentiment_tokens(text: Column) -> Column:
    """Extract tokens of two or more characters, stripping punctuation from one end but keeping case and emoticons."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 1)


def _is_all_caps(token: Column) -> Column:
    return token.rlike(r"\A[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+\z")


def count_all_caps_tokens(tokens: Column) -> Column:
    """Count the all-caps tokens, returning 0 if the entire text is in all caps."""
    return when(forall(tokens, _is_all_caps), 0).otherwise(
        size(F.filter(tokens, _is_all_caps))
    )


def emphasis(text: Column) -> Column:
    """Return the sentiment intensity added by exclamation and question marks."""

    def count_mark(mark: str) -> Column:
        return coalesce(
            octet_length(text) - octet_length(replace(text, lit(mark))), lit(0)
        )

    question_count = count_mark("?")
    question_boost = when(question_count < 2, 0.0).when(
        question_count <= 3, question_count * QUESTION_STEP
    )
    return least(
        count_mark("!"), lit(MAX_EXCLAMATIONS)
    ) * EXCLAMATION_STEP + question_boost.otherwise(MANY_QUESTIONS)


class _OpinionWordContext:
    """Context window around an opinion word. ``token`` and ``entry`` are keyed by offset from the word."""

    def __init__(
        self, tokens: Column, entries: Column, index: Column, all_capitals: Column
    ):
        self.token = {offset: get(tokens, index + offset) for offset in range(-3, 3)}
        self.entry = {offset: get(entries, index + offset) for offset in range(-3, 1)}
        self.all_capitals = all_capitals

    def valence(self) -> Column:
        """Return the word's valence adjusted for all caps, boosters, negation, idioms and ``least``."""
        base_valence = self.entry[0]["valence"]
        caps_boost = self._shout(0)
        adjusted_valence = aggregate(
            array(*(self._influence(distance) for distance in BOOST_BY_DISTANCE)),
            when(base_valence > 0, base_valence + caps_boost).otherwise(
                base_valence - caps_boost
            ),
            self._apply_influence,
        )
        phrase_rules_apply = self._can_modify(3)
        idiom_valence = when(phrase_rules_apply, self._idiom())
        hedge_increment = when(
            phrase_rules_apply & self._is_hedged(), DAMPENER_INCREMENT
        ).otherwise(0.0)
        return (
            coalesce(idiom_valence, adjusted_valence) + hedge_increment
        ) * self._least_factor()

    def _shout(self, offset: int) -> Column:
        return when(
            ~self.all_capitals & _is_all_caps(self.token[offset]), ALL_CAPS_INCREMENT
        ).otherwise(0.0)

    def _can_modify(self, distance: int) -> Column:
        return (
            self.token[-distance].isNotNull()
            & self.entry[-distance]["valence"].isNull()
        )

    def _influence(self, distance: int) -> Column:
        """Return the valence increment and multiplier of the token at ``-distance``, or null if not applicable."""
        entry = self.entry[-distance]
        token = self.token[-distance]
        increment = (entry["boost"] + self._shout(-distance)) * BOOST_BY_DISTANCE[
            distance
        ]
        factor = when(
            entry["negates"] | lower(token).contains("n't"), NEGATION_FACTOR
        ).otherwise(1.0)
        if distance in NEVER_SO_BY_DISTANCE:
            is_intensified = (token == "never") & self.token[1 - distance].isin(
                "so", "this"
            )
            if distance == 3:
                is_intensified |= self.token[-1].isin("so", "this")
            factor = when(is_intensified, NEVER_SO_BY_DISTANCE[distance]).otherwise(
                factor
            )
        modifier = struct(
            coalesce(increment, lit(0.0)).alias("step"), factor.alias("factor")
        )
        return when(self._can_modify(distance), modifier)

    @staticmethod
    def _apply_influence(valence: Column, modifier: Column) -> Column:
        increment = when(valence < 0, -modifier["step"]).otherwise(modifier["step"])
        return coalesce((valence + increment) * modifier["factor"], valence)

    def _phrase(self, first: int, last: int) -> Column:
        words = (self.token[offset] for offset in range(first, last + 1))
        return when(self.token[last].isNotNull(), concat_ws(" ", *words))

    def _idiom(self) -> Column:
        spans_by_precedence = (
            (0, 2),
            (0, 1),
            (-1, 0),
            (-2, 0),
            (-2, -1),
            (-3, -1),
            (-3, -2),
        )
        return coalesce(
            *(
                self.entry[first]["idioms"][self._phrase(first, last)]
                for first, last in spans_by_precedence
            )
        )

    def _is_hedged(self) -> Column:
        far_match, near_match = (
            array_contains(self.entry[i]["hedges"], self._phrase(i, i + 1))
            for i in (-3, -2)
        )
        return far_match | near_match

    def _least_factor(self) -> Column:
        follows_least = self._can_modify(1) & (lower(self.token[-1]) == "least")
        factor = when(lower(self.token[-2]).isin("at", "very"), 1.0).otherwise(
            NEGATION_FACTOR
        )
        return when(follows_least, factor).otherwise(1.0)


def _starts_kind_of(tokens: Column, index: Column) -> Column:
    return (lower(tokens[index]) == "kind") & lower(get(tokens, index + 1)).eqNullSafe(
        "of"
    )


def _lexicon_matches(tokens: Column, entries: Column) -> Column:
    """Like ``opinion_words``, but keep the ``kind`` in ``kind of``, as later occurrences may inherit its 0 valence."""

    def is_opinion_word(index: Column) -> Column:
        return entries[index]["valence"].isNotNull() & entries[index]["boost"].isNull()

    def score_matches(all_capitals: Column) -> Column:
        def score_word(index: Column) -> Column:
            context_valence = _OpinionWordContext(
                tokens, entries, index, all_capitals
            ).valence()
            valence = when(_starts_kind_of(tokens, index), 0.0).otherwise(
                context_valence
            )
            return struct(
                tokens[index].alias("token"),
                (index + 1).alias("position"),
                valence.alias("valence"),
            )

        return transform(F.filter(indices(tokens), is_opinion_word), score_word)

    return let(forall(tokens, _is_all_caps), score_matches)


def opinion_words(tokens: Column, entries: Column) -> Column:
    """Return a review's opinion words as ``(token, position, valence)`` structs with 1-based positions."""
    return F.filter(
        _lexicon_matches(tokens, entries),
        lambda word: ~_starts_kind_of(tokens, word["position"] - 1),
    )


def total_valence(tokens: Column, entries: Column) -> Column:
    """Sum a review's valences, down-weighting those before the first ``but`` and up-weighting those after it.

    Every occurrence of a token uses the valence of its first occurrence. Sorting by token and position
    puts that occurrence first in its group, so a single pass is enough for any text length.
    """

    def build_state(token: Column, valence: Column, total: Column) -> Column:
        return struct(
            token.alias("token"), valence.alias("valence"), total.alias("total")
        )

    def sum_valences(but_position: Column) -> Column:
        def accumulate(acc: Column, word: Column) -> Column:
            valence = when(word["token"] == acc["token"], acc["valence"]).otherwise(
                word["valence"]
            )
            weight = (
                when(word["position"] < but_position, BEFORE_BUT)
                .when(but_position.between(1, word["position"] - 1), AFTER_BUT)
                .otherwise(1.0)
            )
            return build_state(word["token"], valence, acc["total"] + valence * weight)

        sorted_matches = sort_array(_lexicon_matches(tokens, entries))
        return aggregate(
            sorted_matches, build_state(lit(""), lit(0.0), lit(0.0)), accumulate
        )["total"]

    return let(
        array_position(transform(tokens, lambda token: lower(token)), "but"),
        sum_valences,
    )


def compound_score(total: Column, text: Column) -> Column:
    """Add punctuation emphasis to a total valence, normalise to [-1, 1] and round to four decimal places."""

    def normalise(valence: Column) -> Column:
        score = let(
            valence + signum(valence) * emphasis(text),
            lambda s: s / sqrt(s * s + NORMALISATION_ALPHA),
        )
        return when(F.abs(valence) <= EPSILON, 0.0).otherwise(F.round(score, 4))

    return let(total, normalise)


def sentiment_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Label scores >= ``threshold`` positive, <= ``-threshold`` negative, and the rest (also null and NaN) neutral."""
    return (
        when(isnan(score), "neutral")
        .when(score >= threshold, "positive")
        .when(score <= -threshold, "negative")
        .otherwise("neutral")
    )
