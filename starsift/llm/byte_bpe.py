"""Byte-level BPE encoding and decoding using a SentencePiece model built directly from a rank file.

Byte-level BPE merges the adjacent pair with the lowest rank, leftmost first. SentencePiece merges the pair
with the highest score, leftmost first, but operates on characters. Each byte is therefore mapped to a unique
character, each token becomes a piece scored by its negated rank, and normalization is disabled.
No training or shuffle is required. Tasks receive only the model, whose size depends only on the vocabulary.
"""

import base64
import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starsift.functions.arrays import with_column_once
from starsift.llm import workers
from starsift.llm.corpus import text_or_empty
from starsift.llm.pre_tokens import PreTokenizer
from starsift.llm.token_ids import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    encode_by_words,
    concat_lists,
)

# Map byte b to U+0100 + b, a range with no characters that SentencePiece treats as special.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_ALPHABET)
# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_RANKS = 1 << 24


@dataclass(frozen=True)
class ByteBpe:
    """A serialized SentencePiece model whose token IDs are the BPE ranks, plus its pre-tokenization pattern."""

    model: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build a model from distinct tokens in rank order. All 256 single-byte tokens must be present."""
        if (
            len({token for token in tokens if len(token) == 1}) < 256
            or len(tokens) > _MAX_RANKS
        ):
            raise ValueError(
                f"A byte-level vocabulary needs all 256 single bytes and at most {_MAX_RANKS} tokens"
            )
        model = ModelProto()
        for rank, token in enumerate(tokens):
            model.pieces.add(piece=_to_piece(token), score=-rank)
        # SentencePiece requires an unknown piece. It is never emitted, and goes last to avoid shifting token IDs.
        model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
        model.trainer_spec.MergeFrom(
            TrainerSpec(
                model_type=TrainerSpec.BPE, unk_id=len(tokens), bos_id=-1, eos_id=-1
            )
        )
        normalizer = model.normalizer_spec
        normalizer.name = "identity"
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = (
            normalizer.escape_whitespaces
        ) = False
        return cls(model.SerializeToString(), split_pattern)

    @classmethod
    def from_rank_file(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a local file with a base64 token and its rank on each line. Ranks must be contiguous from 0."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in entries)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
        return cls.from_tokens([token for _, token in ranked], split_pattern)


def encode(docs: DataFrame, bpe: ByteBpe, output_col: str = "token_ids") -> DataFrame:
    """Add tiktoken-compatible token IDs, without special-token handling. Null or empty text yields no tokens."""
    encode_udf = workers.per_batch(
        docs.sparkSession, lambda texts: _load_codec(bpe).encode(texts), "ARRAY<INT>"
    )
    return with_column_once(docs, output_col, encode_udf(text_or_empty()))


def decode(
    df: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids", output_col: str = "decoded"
) -> DataFrame:
    """Add the decoded bytes, or null if the ID array is null or contains a null or unknown ID.

    The output is binary because a slice of a document's token IDs may end in the middle of a character.
    """
    decode_udf = workers.per_batch(
        df.sparkSession, lambda id_lists: _load_codec(bpe).decode(id_lists), "BINARY"
    )
    return df.withColumn(output_col, decode_udf(ids_col))


def _to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _from_piece(piece: str) -> bytes:
    return codecs.charmap_encode(piece, "strict", _CHAR_TO_BYTE)[0]


class _Codec:
    """Encoder and decoder backed by a deserialized model."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._processor = SentencePieceProcessor(model_proto=bpe.model)
        self._splitter = PreTokenizer(bpe.split_pattern)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(map(_from_piece, pieces), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splitter.pattern == SPLIT_PATTERN:
            return encode_by_words(texts, self._encode_pre_tokens)
        return self._encode_pre_tokens(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        in_vocab = pc.and_(
            pc.greater_equal(id_lists.values, 0),
            pc.less(id_lists.values, len(self._tokens)),
        )
        tokens = pa.ListArray.from_arrays(
            id_lists.offsets,
            self._tokens.take(pc.if_else(in_vocab, id_lists.values, None)),
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_pre_tokens(self, strings: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = [], [0]
        for string in strings.to_numpy(zero_copy_only=False):
            pre_tokens += self._splitter.split(string)
            offsets.append(len(pre_tokens))
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encoded = self._processor.encode(pieces, num_threads=1) if pieces else []
        # An in-vocabulary pre-token encodes as a single token, even if no merge sequence produces it.
        ids = [
            [self._ranks[piece]] if piece in self._ranks else piece_ids
            for piece, piece_ids in zip(pieces, encoded)
        ]
        return concat_lists(pa.array(ids, ID_LIST_TYPE), offsets)


@lru_cache(maxsize=1)
def _load_codec(bpe: ByteBpe) -> _Codec:
    """Load the codec, caching it per Python worker."""
    return _Codec(bpe)
