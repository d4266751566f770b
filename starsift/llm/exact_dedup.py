"""Exact deduplication using content-defined chunking. Uses no UDFs.

Texts are split at content-defined boundaries, each distinct chunk gets an ID, and texts are compared by their
recipes (ordered lists of chunk IDs). IDs are verified against chunk content to detect hash collisions. Only this
verification shuffles content, as small chunks and after map-side deduplication. All later
steps shuffle about eight bytes per chunk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starsift.functions.arrays import slice_by_index, let
from starsift.llm.corpus import DOC_KEY, document_key, filter_by_keys, text_or_empty
from starsift.operators.joins import salted_join
from starsift.sources import scratch

MEAN_CHUNK_BYTES = 1024
ID_BITS = 63

# A chunk boundary can follow a full stop or newline, or 256 characters without either.
_PHRASE_PATTERN = r"(?s)[^.\n]{0,255}+.|.+"


def split_into_chunks(text: Column, mean_bytes: int = MEAN_CHUNK_BYTES) -> Column:
    """Split the text into an array of content-defined chunks. Empty text yields an empty array.

    Each phrase's hash determines whether it ends a chunk, with probability proportional to its length. Boundaries
    are therefore independent of position, and an edit changes only nearby chunks.
    """

    def chunk_phrases(phrases: Column) -> Column:
        def find_boundary(phrase: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(phrase), lit(mean_bytes)) < octet_length(phrase)
            return when(is_boundary | (index + 1 == size(phrases)), index + 1)

        def split_at(boundaries: Column) -> Column:
            def build_chunk(end: Column, index: Column) -> Column:
                start = coalesce(get(boundaries, index - 1), lit(0))
                return array_join(slice_by_index(phrases, start, end), "")

            return transform(boundaries, build_chunk)

        return let(array_compact(transform(phrases, find_boundary)), split_at)

    return let(regexp_extract_all(text, lit(_PHRASE_PATTERN), 0), chunk_phrases)


def chunk_recipes(
    docs: DataFrame, mean_chunk_bytes: int = MEAN_CHUNK_BYTES, id_bits: int = ID_BITS
) -> DataFrame:
    """Return ``doc_key``, ``text_sha256`` and ``recipe`` per row. Recipes are equal if and only if texts are.

    A chunk's ID is its hash truncated to ``id_bits`` bits. Chunks with colliding hashes get unique negative IDs
    instead, so ``id_bits`` affects performance but never the duplicate groups.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - id_bits)

    if not 1 <= id_bits <= ID_BITS or mean_chunk_bytes < 1:
        raise ValueError(
            f"id_bits must be between 1 and {ID_BITS}, and mean_chunk_bytes positive"
        )
    chunks = split_into_chunks(text_or_empty(), mean_chunk_bytes)
    keyed_docs = docs.select(document_key().alias(DOC_KEY), "text")
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    recipes = keyed_docs.select(
        DOC_KEY, digest, transform(chunks, hash_chunk).alias("recipe")
    )

    doc_chunks = keyed_docs.select(
        DOC_KEY, posexplode(chunks).alias("position", "chunk")
    ).withColumn("hash", hash_chunk(col("chunk")))
    chunks_per_hash = (
        doc_chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    )
    collisions = scratch.stage(chunks_per_hash.filter(col("count") > 1).select("hash"))
    if collisions.isEmpty():
        return recipes
    with_overrides = recipes.join(
        _resolve_hash_collisions(doc_chunks.join(collisions, "hash", "left_semi")),
        DOC_KEY,
        "left",
    )
    resolved_recipe = transform(
        "recipe", lambda chunk_id, i: coalesce(try_element_at("numbers", i), chunk_id)
    )
    return with_overrides.select(
        DOC_KEY, "text_sha256", resolved_recipe.alias("recipe")
    )


def _resolve_hash_collisions(colliding_chunks: DataFrame) -> DataFrame:
    """Build a map from chunk position to negative replacement ID for each document with colliding chunks."""
    staged = scratch.stage(
        colliding_chunks.select(DOC_KEY, "position", "chunk").distinct()
    )
    chunk_ids = scratch.stage(
        staged.select("chunk")
        .distinct()
        .withColumn("id", -1 - monotonically_increasing_id())
    )
    entries = collect_list(struct("position", "id"))
    return (
        salted_join(staged, chunk_ids, ["chunk"])
        .groupBy(DOC_KEY)
        .agg(map_from_entries(entries).alias("numbers"))
    )


def duplicate_groups(
    docs: DataFrame, mean_chunk_bytes: int = MEAN_CHUNK_BYTES, id_bits: int = ID_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the ``doc_key`` join key per row.

    Only identical texts are grouped, with null treated as empty. Exactly one row with the largest ID is ``kept`` per
    group, even if rows are repeated. A row with a null ID is kept only if every ID in its group is null.
    """
    recipes = chunk_recipes(docs, mean_chunk_bytes, id_bits)
    indexed = scratch.stage(
        recipes.withColumns(
            {"doc_id": col(DOC_KEY).doc_id, "row": monotonically_increasing_id()}
        )
    )
    row_to_keep = F.max(struct("doc_id", "row")).alias("last")
    groups = indexed.groupBy("recipe").agg(row_to_keep, count("*").alias("group_size"))
    return salted_join(indexed, groups, ["recipe"]).select(
        "doc_id",
        col("last.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("last.row")).alias("kept"),
        "text_sha256",
        DOC_KEY,
    )


def drop_exact_duplicates(
    docs: DataFrame, mean_chunk_bytes: int = MEAN_CHUNK_BYTES
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` marks as ``kept``, with all their columns."""
    return filter_by_keys(docs, duplicate_groups(docs, mean_chunk_bytes).filter("kept"))
