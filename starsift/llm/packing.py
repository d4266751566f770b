"""Pack documents into fixed-length training sequences using sum-of-squares online bin packing.

The algorithm (Csirik et al., 2006) counts the open windows (bins) at each fill level and places each item to
minimize the sum of squared counts. This keeps many gap sizes available, so most windows are filled exactly.

Each partition is tokenized and packed as an independent stream, so neither text nor token ids are shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm import workers
from starsift.llm.corpus import text_or_empty
from starsift.llm.token_ids import ID_TYPE, unpack_lists
from starsift.llm.tokenizing import TokenizerFile, load_encoder

PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"

_SEQUENCES_PER_STREAM = 1 << 32
_TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``capacity`` is the maximum number of tokens per sequence. ``max_open`` bounds task memory: open windows are
    flushed at that limit and at the end of the stream. A flush fills gaps from the emptiest windows, splitting
    documents into pieces of at least ``min_cut`` tokens. Set ``min_cut`` to ``capacity`` to disable these splits.
    """

    capacity: int = 2048
    max_open: int = 4096
    min_cut: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_open, self.min_cut) < 1:
            raise ValueError("capacity, max_open and min_cut must be positive")


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one ``PIECE_SCHEMA`` row per document piece, with its sequence position and packed ``ids``.

    ``end_id`` is appended to every document, so null or empty text yields only that id. A document longer than a
    sequence fills whole sequences, and its remainder is packed like a short document. Every token belongs to exactly
    one piece, and pieces in a sequence are contiguous from offset 0. Duplicate rows are each packed. Sequence ids
    are unique but not consecutive. Rows are sorted within partitions first so that task retries are deterministic.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    streams = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "stream", spark_partition_id()
    )
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))
    pack_stream = partial(
        _pack_stream, tokenizer=tokenizer, end_id=end_id, layout=layout, schema=schema
    )
    return workers.per_partition(streams, pack_stream, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``n_tokens``, piece start ``offsets`` and ``input_ids``.

    Sequences are padded to ``capacity``, except those with a power-of-two length, which can be batched as is.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concat_ids = workers.per_batch(
        pieces.sparkSession,
        lambda batch: unpack_lists([b"".join(ids) for ids in batch.to_pylist()]),
        "ARRAY<INT>",
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    input_ids = concat(concat_ids("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return grouped.withColumns(
        {"offsets": col("pieces.offset"), "input_ids": input_ids}
    ).drop("pieces")


def select_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level of the best window for ``size`` tokens, or 0 for a new one. Ties go to the fullest.

    ``counts`` holds the number of open windows at each level from 0 to capacity. Its first and last entries are 0.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    source_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
    target_delta = 1.0 + 2 * target_counts
    source_delta[0] = target_delta[-1] = 0
    return len(source_counts) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))


def fill_windows(
    pieces: Iterable[Piece], layout: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack pieces of at most ``layout.capacity`` ids in input order, yielding each window when full or flushed."""
    counts = np.zeros(layout.capacity + 1, np.int64)
    windows_by_level: dict[int, list[list[Piece]]] = defaultdict(list)
    for piece in pieces:
        level = select_fill_level(counts, len(piece.ids))
        window = []
        if level:
            window = windows_by_level[level].pop()
            counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == layout.capacity:
            yield window
            continue
        windows_by_level[level].append(window)
        counts[level] += 1
        if counts.sum() >= layout.max_open:
            yield from _flush_windows(windows_by_level, layout)
            windows_by_level.clear()
            counts[:] = 0
    yield from _flush_windows(windows_by_level, layout)


def _flush_windows(
    windows_by_level: dict[int, list[list[Piece]]], layout: PackingConfig
) -> Iterator[list[Piece]]:
    """Flush open windows, fullest first, filling their gaps with pieces from the emptiest."""
    pending = deque(
        window
        for level in sorted(windows_by_level, reverse=True)
        for window in windows_by_level[level]
    )
    while pending:
        window = pending.popleft()
        free_space = layout.capacity - sum(len(piece.ids) for piece in window)
        while pending and free_space:
            source = pending[-1]
            if len(source[-1].ids) <= free_space:
                moved_piece = source.pop()
            elif (
                length := min(free_space, len(source[-1].ids) - layout.min_cut)
            ) >= layout.min_cut:
                moved_piece, source[-1] = source[-1].cut(length)
            else:
                break
            window.append(moved_piece)
            free_space -= len(moved_piece.ids)
            if not source:
                pending.pop()
        yield window


def _iter_pieces(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
) -> Iterator[Piece]:
    encoder = load_encoder(tokenizer)
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.append(tokens.values.to_numpy(), end_id)
            for start in range(0, len(ids), capacity):
                # Copy the slice so that a buffered remainder does not keep the whole document in memory.
                yield Piece(
                    doc_id,
                    len(ids),
                    start,
                    ids[start : start + capacity].astype(ID_TYPE),
                )


def _iter_rows(
    windows: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)


def _pack_stream(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    layout: PackingConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    first_batch = next((batch for batch in batches if batch.num_rows), None)
    if first_batch is None:
        return
    windows = fill_windows(
        _iter_pieces(chain([first_batch], batches), tokenizer, end_id, layout.capacity),
        layout,
    )
    rows = _iter_rows(windows, first_batch["stream"][0].as_py() * _SEQUENCES_PER_STREAM)
    while chunk := list(islice(rows, max(1, _TOKENS_PER_BATCH // layout.capacity))):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
