"""Shared tokenizer utilities: batch encoding with word deduplication, and binary packing of token ids."""

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())

EncodeFn = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_by_words(texts: pa.Array, encode: EncodeFn) -> pa.ListArray:
    """Compute ``encode(texts)`` by encoding each distinct word once. The encoder must split on ``SPLIT_PATTERN``.

    A few frequent words make up most of a batch, so this saves most of the work. The texts must not be null.
    """
    large_texts = texts.cast(pa.large_string())
    _, offsets, content = large_texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    is_boundary = _safe_split_mask(
        np.frombuffer(content, np.uint8)[text_offsets[0] : text_offsets[-1]]
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    ).dictionary_encode()
    return concat_lists(
        encode(words.dictionary).take(words.indices),
        np.searchsorted(word_offsets, text_offsets),
    )


def concat_lists(lists: pa.ListArray, boundaries: Sequence[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def pack_lists(lists: pa.ListArray) -> pa.Array:
    """Serialize each list as little-endian unsigned 32-bit integers. The batch must not contain nulls."""
    return pa.array(
        [ids.values.to_numpy().astype(ID_TYPE).tobytes() for ids in lists], pa.binary()
    )


def unpack_lists(values: Sequence[bytes]) -> pa.ListArray:
    """Deserialize the output of ``pack_lists`` into lists of token ids."""
    offsets = np.cumsum([0, *map(len, values)]) // ID_TYPE.itemsize
    ids = np.frombuffer(b"".join(values), ID_TYPE).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


def _safe_split_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including both ends, of where the pattern splits regardless of context.

    It always splits between an ASCII letter and a following ASCII non-letter, and before a space that is adjacent to
    a visible ASCII character. Neither rule depends on the Unicode version.
    """
    is_letter = (utf8 | 0x20) - ord("a") < 26
    is_visible = utf8 - ord("!") <= ord("~") - ord("!")
    is_space = utf8 == ord(" ")
    splits = np.zeros(len(utf8) + 1, bool)
    splits[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
        | is_visible[:-1] & is_space[1:]
    )
    splits[:-2] |= is_space[:-1] & is_visible[1:]
    return splits
