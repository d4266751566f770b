"""Sentiment scoring with a user-supplied pretrained language model, such as an ONNX export of DistilBERT.

This is the only part of the library that runs Python on the executors. They need ``onnxruntime`` and ``tokenizers``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from starsift.functions.sentiment import sentiment_label
from starsift.operators.joins import salted_join
from starsift.sources import files, scratch

INFERENCE_BATCH_SIZE = 64


@dataclass(frozen=True)
class PretrainedModel:
    """A text classifier in a shared ``folder``, as ``model.onnx`` and ``tokenizer.json``.

    The model takes ``input_ids``, and perhaps ``attention_mask`` and ``token_type_ids``, of up to ``window``
    tokens. It returns logits for two or more classes, ordered from most negative to most positive.
    """

    folder: str
    window: int = 512

    def score(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Add ``model_score``, the expected class on a scale from -1 to 1, and ``model_label``.

        Inference costs far more than a shuffle, so each distinct text is scored once and joined back.
        Texts longer than ``window`` are split into windows and given the length-weighted average score.
        """
        spark = df.sparkSession
        artifact_uris = [
            files.qualify_path(
                spark, files.find_first_existing(spark, f"{self.folder}/{name}")
            )
            for name in ("model.onnx", "tokenizer.json")
        ]
        predict_udf = pandas_udf(
            _make_predict_fn(*artifact_uris, self.window), "double"
        )
        # Set the partition count explicitly, or Spark would size partitions by bytes rather than inference cost.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_texts = (
            df.select(text_col)
            .dropna()
            .distinct()
            .repartition(num_partitions, text_col)
        )
        scores = scratch.stage(
            distinct_texts.withColumn("model_score", predict_udf(text_col))
        )
        scored = salted_join(df, scores, [text_col]).select(*df.columns, "model_score")
        return scored.fillna({"model_score": 0.0}).withColumn(
            "model_label", sentiment_label(col("model_score"))
        )


def _make_predict_fn(model_uri: str, tokenizer_uri: str, window_size: int) -> Callable:
    """Build the UDF body, which loads the model once per task. It is nested so that it is pickled by value."""

    def read_bytes(uri: str) -> bytes:
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path) as stream:
            return stream.read()

    def score_windows(session, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded = np.zeros(mask.shape, np.int64)
        padded[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": padded * 0,
        }
        logits = session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits
            @ np.linspace(-1, 1, exp_logits.shape[1])
            / exp_logits.sum(axis=1)
        )

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(read_bytes(model_uri), options)
        tokenizer = Tokenizer.from_buffer(read_bytes(tokenizer_uri))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = window_size - tokenizer.num_special_tokens_to_add(False)

        for texts in batches:
            windows = []
            for row_index, text in enumerate(texts):
                encoding = tokenizer.encode(text, add_special_tokens=False)
                if encoding.ids:
                    # Truncated tokens are preserved as additional windows in ``overflowing``.
                    encoding.truncate(max_text_tokens)
                    processed = tokenizer.post_process(encoding)
                    windows += [
                        (row_index, window.ids)
                        for window in (processed, *processed.overflowing)
                    ]
            windows.sort(key=lambda window: len(window[1]))
            weighted_sums = np.zeros(len(texts))
            token_counts = np.zeros(len(texts))
            for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
                row_indices, input_ids = map(
                    list, zip(*windows[start : start + INFERENCE_BATCH_SIZE])
                )
                lengths = [len(ids) for ids in input_ids]
                np.add.at(
                    weighted_sums,
                    row_indices,
                    score_windows(session, input_ids) * lengths,
                )
                np.add.at(token_counts, row_indices, lengths)
            yield pd.Series(
                np.round(weighted_sums / np.maximum(token_counts, 1), 4) + 0.0
            )

    return predict
