"""Fast, corpus-scale tokenization from a ``tokenizers`` definition.

Any definition is supported. A plain byte-level BPE whose ids follow merge order is equivalent to a rank table, so
it takes a fast path that encodes only the distinct words with tiktoken, at about a tenth of the cost.
"""

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from starsift.llm.token_ids import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    EncodeFn,
    encode_by_words,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# No word can contain this separator, because text is always split between a letter and a space.
_WORD_SEPARATOR = "\x01a \x02"
# tiktoken's regex engine can overflow its stack on words much longer than this.
_MAX_WORD_BYTES = 1_000


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file.

    No special tokens are added, and truncation and padding are disabled. A special token's string within a text
    is encoded as that token, as in ``tokenizers``, unless ``special_as_text`` is set.
    """

    definition: str
    special_as_text: bool = False

    @classmethod
    def read(cls, path: str, special_as_text: bool = False) -> "TokenizerFile":
        """Read a local file. Its contents are shipped to executors, so they do not need their own copy."""
        return cls(Path(path).read_text(encoding="utf-8"), special_as_text)


class Encoder:
    """A loaded tokenizer."""

    def __init__(self, file: TokenizerFile) -> None:
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = file.special_as_text
        self._separator_id = self._tokenizer.get_vocab_size()
        ranks = _to_mergeable_ranks(json.loads(self._tokenizer.to_str()))
        self._ranked = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_SEPARATOR: self._separator_id},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text. The batch must not contain nulls."""
        if not self._ranked:
            return self._by_tokenizer(texts)
        has_added_token = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_added_token |= pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
        return self._except(
            has_added_token,
            texts,
            lambda batch: encode_by_words(batch, self._encode_words),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return self._except(
            pc.binary_length(words).to_numpy() > _MAX_WORD_BYTES, words, self._by_ranks
        )

    def _except(
        self, use_fallback: np.ndarray, strings: pa.Array, encode: EncodeFn
    ) -> pa.ListArray:
        """Apply ``encode`` to ``strings``, falling back to the original tokenizer where ``use_fallback`` is set."""
        if not use_fallback.any():
            return encode(strings)
        combined = pa.concat_arrays(
            [
                encode(strings.filter(~use_fallback)),
                self._by_tokenizer(strings.filter(use_fallback)),
            ]
        )
        return combined.take(np.argsort(np.argsort(use_fallback, kind="stable")))

    def _by_tokenizer(self, strings: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(string, add_special_tokens=False).ids
            for string in strings.to_pylist()
        ]
        return pa.array(ids, ID_LIST_TYPE)

    def _by_ranks(self, words: pa.Array) -> pa.ListArray:
        joined_words = _WORD_SEPARATOR.join(
            ["", *words.to_numpy(zero_copy_only=False), ""]
        )
        ids = self._ranked.encode_to_numpy(joined_words, allowed_special="all").astype(
            np.int32
        )
        separators = np.flatnonzero(ids == self._separator_id)
        offsets = pa.array(separators - np.arange(len(separators)), pa.int32())
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separators))


@lru_cache(maxsize=1)
def load_encoder(file: TokenizerFile) -> Encoder:
    """Load the encoder, caching it per Python worker."""
    return Encoder(file)


def _to_mergeable_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return tiktoken ranks for a plain byte-level BPE whose merges have consecutive ids from 256, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_bpe:
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    code_point_to_byte = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    tokens = [*map(chr, code_point_to_byte), *map("".join, model["merges"])]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != list(range(256, len(ids))):
        return None
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
