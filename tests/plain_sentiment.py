"""Pure-Python, token-by-token reference implementation of the sentiment rules. Shares no code with the library."""

import math
import string
from collections.abc import Iterable, Mapping

import regex

PUNCTUATION = """. ! ? , ; : - ' " !! !!! ?? ??? ?!? !?! ?!?! !?!?""".split()


def tokenize(text: str) -> list[str]:
    def strip_punctuation(token: str) -> str:
        candidates = [
            *map(token.removeprefix, PUNCTUATION),
            *map(token.removesuffix, PUNCTUATION),
        ]
        return next(
            (
                word
                for word in candidates
                if len(word) > 1 and not set(word) & set(string.punctuation)
            ),
            token,
        )

    return [
        strip_punctuation(token)
        for token in regex.split(r"\p{White_Space}+", text)
        if len(token) > 1
    ]


class ReferenceScorer:
    def __init__(
        self, lexicon: Mapping[str, float], modifiers: Iterable[tuple[str, str, float]]
    ):
        self.lexicon = lexicon
        self.boosters, self.negators, self.idioms = (
            {
                phrase: weight
                for phrase, modifier_kind, weight in modifiers
                if modifier_kind == kind
            }
            for kind in ("booster", "negator", "idiom")
        )

    def score(self, text: str) -> float:
        """Return the unrounded sentiment score."""
        tokens = tokenize(text)
        lower_tokens = [token.lower() for token in tokens]
        caps_flags = [
            bool(regex.search(r"\p{Lu}", token)) and not regex.search(r"\p{Ll}", token)
            for token in tokens
        ]
        caps_boosts = (
            [0.0] * len(tokens)
            if all(caps_flags)
            else [0.733 * is_all_caps for is_all_caps in caps_flags]
        )
        valences = [
            self._valence(tokens, lower_tokens, caps_boosts, tokens.index(token))
            for token in tokens
        ]
        total = sum(valences)
        if "but" in lower_tokens:
            but_index = lower_tokens.index("but")
            total = (
                0.5 * sum(valences[:but_index])
                + valences[but_index]
                + 1.5 * sum(valences[but_index + 1 :])
            )
        if abs(total) <= 1e-9:
            return 0.0
        punctuation_boost = 0.292 * min(text.count("!"), 4) + {
            0: 0,
            1: 0,
            2: 0.36,
            3: 0.54,
        }.get(text.count("?"), 0.96)
        total += math.copysign(punctuation_boost, total)
        return total / math.sqrt(total * total + 15)

    def _valence(
        self,
        tokens: list[str],
        lower_tokens: list[str],
        caps_boosts: list[float],
        index: int,
    ) -> float:
        def has_preceding_non_lexicon_token(distance: int) -> bool:
            return (
                index >= distance and lower_tokens[index - distance] not in self.lexicon
            )

        def get_phrase(first: int, last: int) -> str | None:
            return (
                " ".join(tokens[index + first : index + last + 1])
                if index + last < len(tokens)
                else None
            )

        if (
            lower_tokens[index] not in self.lexicon
            or lower_tokens[index] in self.boosters
            or lower_tokens[index : index + 2] == ["kind", "of"]
        ):
            return 0.0
        valence = self.lexicon[lower_tokens[index]]
        valence += caps_boosts[index] if valence > 0 else -caps_boosts[index]
        for distance, decay in ((1, 1), (2, 0.95), (3, 0.9)):
            if not has_preceding_non_lexicon_token(distance):
                continue
            word = lower_tokens[index - distance]
            if word in self.boosters:
                valence += (
                    (self.boosters[word] + caps_boosts[index - distance])
                    * decay
                    * (-1 if valence < 0 else 1)
                )
            is_never_intensifier = get_phrase(-distance, 1 - distance) in (
                "never so",
                "never this",
            )
            if distance == 2 and is_never_intensifier:
                valence *= 1.5
            elif distance == 3 and (
                is_never_intensifier or tokens[index - 1] in ("so", "this")
            ):
                valence *= 1.25
            elif word in self.negators or "n't" in word:
                valence *= -0.74
        if has_preceding_non_lexicon_token(3):
            context_phrases = (
                get_phrase(*span)
                for span in (
                    (0, 2),
                    (0, 1),
                    (-1, 0),
                    (-2, 0),
                    (-2, -1),
                    (-3, -1),
                    (-3, -2),
                )
            )
            valence = next(
                (
                    self.idioms[phrase]
                    for phrase in context_phrases
                    if phrase in self.idioms
                ),
                valence,
            )
            if (
                get_phrase(-3, -2) in self.boosters
                or get_phrase(-2, -1) in self.boosters
            ):
                valence -= 0.293
        if (
            has_preceding_non_lexicon_token(1)
            and lower_tokens[index - 1] == "least"
            and not (index >= 2 and lower_tokens[index - 2] in ("at", "very"))
        ):
            valence *= -0.74
        return valence
