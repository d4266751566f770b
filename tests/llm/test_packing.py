"""Tests that sum-of-squares sequence packing places every token exactly once with little padding."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import packing, queries
from starsift.llm.packing import PackingConfig, Piece
from starsift.llm.token_ids import resolve_tokenizer_path
from starsift.llm.tokenizing import Encoder, TokenizerFile
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text


def make_pieces(sizes: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
@settings(database=None, deadline=None)
def test_select_fill_level_minimises_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def sum_of_squares_after(level: int) -> int:
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return np.square(updated_counts[1:-1]).sum()

    candidates = [level for level in range(11 - size) if level == 0 or counts[level]]
    assert packing.select_fill_level(counts, size) == min(
        candidates, key=lambda level: (sum_of_squares_after(level), -level)
    )


@given(
    st.lists(st.integers(1, 32), max_size=80), st.integers(1, 20), st.integers(1, 32)
)
@settings(database=None, deadline=None)
def test_fill_windows_places_each_token_once_within_capacity(sizes, max_open, min_cut):
    windows = list(
        packing.fill_windows(make_pieces(sizes), PackingConfig(32, max_open, min_cut))
    )
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 32 for window in windows)
    assert all(
        piece.ids[0] == piece.start and len(piece.ids) >= min(min_cut, piece.doc_tokens)
        for piece in pieces
    )
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]


def test_packing_is_efficient_without_splitting_documents():
    sizes = random.Random(0).choices(range(1, 60), k=5_000)
    windows = list(
        packing.fill_windows(
            make_pieces(sizes), PackingConfig(capacity=100, min_cut=100)
        )
    )
    assert sum(map(len, windows)) == len(sizes)
    assert sum(sizes) >= 0.99 * 100 * len(windows)


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_ids_match_tokenizers_library(name, special_as_text):
    rng = random.Random(0)
    parts = [*"  \n\t\r\xa0\x85\x01\x02ab'stl1é.!😀中", "<|endoftext|>", "\x01a \x02"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)] + [
        generate_text(1),
        "a" + " " * 3_000,
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    actual = Encoder(
        TokenizerFile.read(resolve_tokenizer_path(name), special_as_text)
    ).encode(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pieces_cover_each_document_and_fill_their_sequences(
    spark, mixed_dir, mixed_rows
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in mixed_rows
    ]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}

    position_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, mixed_dir).collect(),
        key=lambda piece: piece.offset,
    ):
        ids = ids_by_doc[piece.doc_id, piece.doc_tokens][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids))
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        position_counts.update(
            (piece.doc_id, piece.start + i) for i in range(piece.length)
        )

    assert position_counts == Counter(
        (doc_id, position) for doc_id, ids in encoded for position in range(len(ids))
    )
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * len(sequence_lengths)


def test_pads_sequences_unless_length_is_power_of_two_regardless_of_row_order(spark):
    tokenizer = TokenizerFile.read(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    config = PackingConfig(capacity=6, min_cut=6)
    rows = [(1, " a a a"), (2, " a a a a")]
    for ordered_rows in (rows, rows[::-1]):
        pieces_df = packing.pack(
            documents(spark, ordered_rows, "stream", "offset").coalesce(1),
            tokenizer,
            1,
            config,
        )
        expected = [
            (0, 5, [0], [257, 257, 257, 257, 1, 0]),
            (1, 4, [0], [257, 257, 257, 1]),
        ]
        assert_rows_equal(
            packing.assemble_sequences(pieces_df, pad_id=0, capacity=6), expected
        )
