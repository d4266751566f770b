"""Tests for scoring with a pretrained language model, using a stub model that sums one weight per token."""

import math

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from starsift.jobs.learn import score_with_pretrained
from starsift.learning.pretrained import PretrainedModel
from tests.awkward import write_rows
from tests.building import fetch, texts
from tests.comparing import assert_rows_equal

WEIGHTS = {"[UNK]": 0.0, "[CLS]": 0.25, "good": 1.0, "bad": -2.0}


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Integers and lengths must be under 2**14."""

    def encode_varint(value: int) -> bytes:
        return bytes([value] if value < 128 else [value % 128 + 128, value // 128])

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number * 8 + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


@pytest.fixture
def model_dir(tmp_path) -> str:
    """Write a stub ONNX model and tokenizer. For a token weight sum s, logits are (-s, s), so the score is tanh(s)."""
    token_logits = np.array([[-weight, weight] for weight in WEIGHTS.values()], "<f4")
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, "rows"),
                (2, "logits"),
                (4, "Einsum"),
                (5, encode_protobuf_message((1, "equation"), (4, "btc->bc"), (20, 3))),
            ),
        ),
        (2, "sum"),
        (
            5,
            encode_protobuf_message(
                (1, len(token_logits)),
                (1, 2),
                (2, 1),
                (8, "table"),
                (9, token_logits.tobytes()),
            ),
        ),
        (
            11,
            encode_protobuf_message(
                (1, "input_ids"),
                (2, encode_protobuf_message((1, encode_protobuf_message((1, 7))))),
            ),
        ),
        (
            12,
            encode_protobuf_message(
                (1, "logits"),
                (2, encode_protobuf_message((1, encode_protobuf_message((1, 1))))),
            ),
        ),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(WEIGHTS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_long_text_is_scored_across_all_windows_and_empty_text_is_neutral(
    spark, model_dir
):
    three_window_score = (
        4 * math.tanh(1.25) + 4 * math.tanh(0.25) + 2 * math.tanh(-1.75)
    ) / 10
    expected = [
        *[("bad", round(math.tanh(-1.75), 4), "negative")] * 3,
        ("good x x x x x bad", round(three_window_score, 4), "positive"),
        *((f"good w{n}", round(math.tanh(1.25), 4), "positive") for n in range(700)),
        (" ", 0.0, "neutral"),
        (None, 0.0, "neutral"),
    ]
    assert_rows_equal(
        PretrainedModel(model_dir, window=4).score(
            texts(spark, [row[0] for row in expected])
        ),
        expected,
    )


def test_job_compares_model_and_lexicon_labels(spark, model_dir, awkward_dir, tmp_path):
    landed_path = tmp_path / "landed.parquet"
    write_rows(
        landed_path,
        "landed_reviews",
        [fetch(1, content="good"), fetch(2, content="not good")],
    )

    result = score_with_pretrained(
        spark, str(landed_path), model_dir, awkward_dir, str(tmp_path / "out")
    )

    assert_rows_equal(
        result.rows.select("ingest_seq", "labels_agree"), [(1, True), (2, False)]
    )
    assert_rows_equal(
        result.reports["label_pairs"],
        [("positive", "positive", 1), ("negative", "positive", 1)],
    )
