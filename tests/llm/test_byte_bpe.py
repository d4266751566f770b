"""Tests that the sentencepiece-based encoder matches tiktoken and that decoding restores the original text."""

import base64
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import byte_bpe, queries
from starsift.llm.byte_bpe import ByteBpe
from starsift.llm.token_ids import SPLIT_PATTERN, resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def ranked() -> tiktoken.Encoding:
    lines = (
        Path(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_digests_match_tiktoken_ids_and_original_text(
    spark, mixed_dir, mixed_rows, ranked
):
    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = ranked.encode_ordinary(text)
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(id_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, mixed_dir),
        [build_expected_row(doc_id, text or "") for doc_id, text in mixed_rows],
    )


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text("  \n\t\r\xa0\x1c\x00ab'stl1é.!▁😀中", max_size=10),
        min_size=150,
        max_size=200,
    )
)
def test_encode_matches_tiktoken_for_mixed_whitespace_and_scripts(spark, ranked, texts):
    texts = [*texts, "<unk>", "<|endoftext|>"]
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    encoded_df = byte_bpe.encode(documents(spark, enumerate(texts), "token_ids"), bpe)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, text, ranked.encode_ordinary(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_encode_matches_tiktoken_across_unicode_versions(spark, ranked):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # The contraction is a single pre-token only after a letter or number, so it reveals each character's class.
    texts = [
        "'s ".join(characters[start : start + 1_000])
        for start in range(0, len(characters), 1_000)
    ]
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    encoded_rows = byte_bpe.encode(documents(spark, enumerate(texts)), bpe).collect()
    assert len(encoded_rows) == len(texts)
    assert [
        row.doc_id
        for row in encoded_rows
        if row.token_ids != ranked.encode_ordinary(row.text)
    ] == []


def test_lower_ranks_merge_first_and_in_vocabulary_pre_tokens_skip_merging(spark):
    bpe = ByteBpe.from_tokens(
        [*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"], split_pattern=r"[a-z]+|."
    )
    encoded_df = byte_bpe.encode(
        documents(spark, enumerate(["abc", "aaa", "xyz xyzx"])), bpe
    )
    assert_rows_equal(
        encoded_df.drop("text"),
        [(0, [97, 256]), (1, [258, 97]), (2, [259, 32, 120, 121, 122, 120])],
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    cases = [
        ([0xC3], b"\xc3"),
        ([], b""),
        (None, None),
        ([97, None], None),
        ([256], None),
        ([-1], None),
    ]
    df = make_df(spark, [(ids,) for ids, _ in cases], "token_ids ARRAY<INT>").coalesce(
        1
    )
    assert_rows_equal(byte_bpe.decode(df, ByteBpe.from_tokens(SINGLE_BYTES)), cases)


def test_rejects_vocabulary_missing_a_single_byte_token():
    with pytest.raises(ValueError, match="256"):
        ByteBpe.from_tokens(SINGLE_BYTES[1:])
