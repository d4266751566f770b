"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns. Null and empty texts are treated
as equal, so at most one of them reaches packing. Exact deduplication also reduces identical rows to one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starsift.llm import exact_dedup, quality_classifier, queries, secret_scan, simhash
from starsift.session import build_session
from starsift.sources import scratch
from starsift.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the quality labels in ``sf_dir``."""
    return quality_classifier.drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHash matches (4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets and recompute ``n_chars`` if the column exists."""
    redacted_df = secret_scan.redact(docs, **queries.OWNERSHIP_COLUMNS)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 2,048-token sequences, returning one row per segment with its ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialised as Parquet in the shared directory, so losing an executor never recomputes
    an earlier stage. A stage's scratch tables are released as soon as its output is written.
    """
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_path = scratch.new_temp_folder(spark, name)
        with scratch.short_lived(spark):
            docs = write_table(stage(spark, docs, sf_dir), result_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
