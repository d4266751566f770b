"""Shared helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

_SYLLABLES = (
    "ba",
    "den",
    "ki",
    "lo",
    "mur",
    "na",
    "pé",
    "ros",
    "ti",
    "vu",
    "wel",
    "zo",
)


def generate_text(seed: int, words: int = 120) -> str:
    """Generate synthetic text with sentence and line breaks. Deterministic for a given seed."""
    rng = random.Random(seed)
    parts = []
    for _ in range(words):
        parts += [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))),
            rng.choice([" "] * 16 + [". ", ".\n"]),
        ]
    return "".join(parts).rstrip()


# Covers nulls, empty and blank texts, a duplicate row, a duplicate id, special characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, "the same id with another text"),
    (-6, "İstanbul ß 😀 中文\x00\uffff\xa0e\u0301 it's\r\n\n  x\x1c\x85y "),
    (2**62, generate_text(7, words=40_000)),
    (8, "z" * 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with up to two partitions. Each extra column has its name as its value."""
    schema = ", ".join(
        [
            "doc_id BIGINT",
            "text STRING",
            *(f"`{name}` STRING" for name in extra_columns),
        ]
    )
    return make_df(spark, [(*row, *extra_columns) for row in rows], schema).coalesce(2)


def write_corpus(
    data_dir: Path,
    rows: Sequence[Sequence],
    labels: Sequence[Sequence],
    urls: Sequence[str | None],
) -> str:
    """Write ``(doc_id, text)`` rows, ``(doc_id, quality, toxic)`` labels and page URLs as Parquet tables."""
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (
                    doc_id,
                    body,
                    None,
                    f"s{doc_id % 3}" if doc_id else None,
                    len(body or ""),
                )
                for doc_id, body in rows
            ],
        ),
        "labels": (
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
        "pages": ({"page_id": long_type, "url": string_type}, list(enumerate(urls))),
    }
    for name, (columns, values) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in values], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
