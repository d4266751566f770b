"""Corpus operators applied to the tables in a data directory, exposed as functions of ``(spark, data_dir)``.

The directory contains ``documents(doc_id, text, source, ...)``, ``labels(doc_id, quality, toxic)`` and
``pages(page_id, url, ...)``. Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starsift.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
    workers,
)
from starsift.llm.corpus import DOC_KEY
from starsift.llm.discriminant import Discriminant
from starsift.llm.secret_patterns import BASE_DETECTORS
from starsift.llm.token_ids import pack_lists, resolve_tokenizer_path
from starsift.llm.tokenizing import TokenizerFile
from starsift.llm.url_filter import ALLOW, BLOCK, UrlRule
from starsift.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Documents have no repository column, so each is treated as its own repository, owned by its source.
OWNERSHIP_COLUMNS = {"repository": "doc_id", "owner": "source"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> Discriminant:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = _training_labels(spark, data_dir, "quality", _is_quality_holdout())
    return quality_classifier.train(read_documents(spark, data_dir), labels)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack(
        docs,
        TokenizerFile.read(resolve_tokenizer_path(PACKING_TOKENIZER)),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    bpe = byte_bpe.ByteBpe.from_rank_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), bpe), bpe
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(workers.per_batch(spark, pack_lists, "BINARY")("token_ids"), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and return each text with its removed line ranges."""
    cleaned = line_dedup.remove_repeated_lines(read_documents(spark, data_dir))
    ranges = _format_structs(col("removed_lines"), "start", "end")
    return cleaned.select(
        "doc_id", "text", "n_removed_lines", ranges.alias("removed_lines")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    is_holdout = _in_fold(0, of=5)
    scored = toxicity.score(
        docs,
        toxicity.train(docs, _training_labels(spark, data_dir, "toxic", is_holdout)),
    )
    return _select_predictions(
        scored,
        is_holdout,
        _format_structs(col("offending"), "start", "end").alias("offending_sentences"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rules."""
    return quality_rules.audit_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    return exact_dedup.duplicate_groups(read_documents(spark, data_dir)).drop(DOC_KEY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to models trained on those rules and on spam words."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    rule_results = url_filter.apply_rules(pages, URL_RULES)
    return url_filter.classify_unmatched_urls(
        rule_results, suspect=url_filter.host_has_word()
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels."""
    scored = quality_classifier.score(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_quality_holdout())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret findings, with counts by kind and status."""

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_findings = F.filter("findings", lambda finding: finding.is_base)
    return secret_scan.scan(
        read_documents(spark, data_dir), **OWNERSHIP_COLUMNS
    ).select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in BASE_DETECTORS),
        sha2(_format_structs(base_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("findings"), "kind", "start", "end").alias("spans"),
        *(
            count_findings("status", status)
            for status in (secret_scan.LIVE, secret_scan.SHARED, secret_scan.EXAMPLE)
        ),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``, out of ``of`` folds. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str, is_holdout: Column
) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_holdout).select("doc_id", col(label_column).alias("label"))


def _select_predictions(
    scored: DataFrame, is_holdout: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )
