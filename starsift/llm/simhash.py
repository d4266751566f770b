"""Near-duplicate detection using SimHash fingerprints.

Texts are read once, to compute fingerprints. All documents with the same fingerprint collapse into one graph node.
``pigeonring`` finds the edges between nodes and ``components`` computes the connected components.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_digest

from starsift.llm import workers
from starsift.llm.components import connected_components
from starsift.llm.corpus import DOC_KEY, document_key, filter_by_keys, text_or_empty
from starsift.llm.pigeonring import FINGERPRINT_BITS, spanning_links
from starsift.operators.joins import salted_join
from starsift.sources import scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Repeated shingles count every time they occur. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        digests = b"".join(
            [xxh64_digest(shingle, HASH_SEED) for shingle in map(b" ".join, shingles)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``is_leader`` and ``doc_key`` join key.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the minimum id in the connected component. Null, empty and blank texts have fingerprint zero and are linked like
    any other. A row with a null id still links others; its ``component_id`` is null only if all ids in its group are.
    Each group's leader is one document with that minimum id; all duplicate rows of it have ``is_leader`` set.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = workers.per_value(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "BIGINT"
    )
    keyed = docs.select(
        document_key().alias(DOC_KEY),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = scratch.stage(keyed)
    distinct_fingerprints = scratch.stage(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        spanning_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )

    members = scratch.stage(with_roots)
    sort_key = struct(
        col(DOC_KEY).doc_id.isNull().alias("lacks_id"), col(DOC_KEY).alias("key")
    )
    leaders = members.groupBy("root").agg(F.min(sort_key).key.alias("leader"))
    return salted_join(members, leaders, ["root"]).select(
        col(DOC_KEY).doc_id.alias("doc_id"),
        "fingerprint",
        col("leader").doc_id.alias("component_id"),
        (col(DOC_KEY) == col("leader")).alias("is_leader"),
        DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the minimum id and preserving all columns."""
    return filter_by_keys(
        docs,
        near_duplicate_groups(docs, shingle_words, max_distance).filter("is_leader"),
    )
