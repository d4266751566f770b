"""Find synonyms and misspellings of theme keywords using distributional similarity.

Each word is represented by a sparse vector of its adjacent words, weighted by positive pointwise mutual
information (PPMI; Levy, Goldberg and Dagan, 2015). Vectors are stored in a DataFrame, so vocabulary size is
unbounded. Only keyword-to-word similarities are computed, so the cost is linear in the size of that DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    left,
    levenshtein,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import nested_literal, drop_first, indices
from starsift.operators.groups import first_per_key, top_per_group
from starsift.operators.joins import find_hot_keys, salted_join
from starsift.operators.lookup import WordLookup
from starsift.sources import scratch

MIN_SIMILARITY = 0.05
# Synonyms need stricter thresholds because, unlike variants and misspellings, they are matched on context alone.
MIN_SYNONYM_SIMILARITY = 0.4
MIN_SYNONYM_CONTEXTS = 4
MIN_SYNONYM_OCCURRENCES = 5
_EVIDENCE_COLUMNS = ("similarity", "shared_contexts", "occurrences")
_CONTEXT_SMOOTHING = 0.75
_MIN_TYPO_WORD_LENGTH = 4
_OCCURRENCES_TYPE = "ARRAY<STRUCT<before: STRING, unit: STRING, after: STRING>>"


def _words(text: Column) -> Column:
    return regexp_extract_all(
        lower(text), lit(r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*+"), 0
    )


def keyword_neighbours(
    df: DataFrame, themes: DataFrame, text_col: str = "review", top_n: int = 5
) -> DataFrame:
    """Return the most similar words for each theme keyword, ranked within each ``relation``.

    A ``variant`` contains the keyword, so the dictionary already matches it. A ``misspelling`` is a less frequent
    word that differs by one typo or by repeated letters. A ``synonym`` is another word used in similar contexts.
    A keyword that is only a stem uses the vector of the most frequent word with that prefix.
    """
    keywords = (
        themes.select("keyword").distinct().withColumn("words", _words(col("keyword")))
    )
    keywords = scratch.checkpoint(
        keywords.filter(size("words") > 0).withColumn("unit", array_join("words", " "))
    )
    counts = scratch.stage(
        _context_counts(df.select(text_col).dropna(), text_col, keywords)
    )
    similarities = _cosine_similarities(keywords, scratch.stage(_ppmi_vectors(counts)))
    candidates = (
        similarities.filter(col("similarity") >= MIN_SIMILARITY)
        .withColumn("relation", _classify_relation())
        .dropna()
    )
    top_candidates = top_per_group(
        candidates, ["keyword", "relation"], [desc("similarity"), "unit"], top_n
    )
    return top_candidates.join(
        themes.select("theme", "keyword").distinct(), "keyword"
    ).select(
        "theme",
        "keyword",
        "relation",
        "position",
        col("unit").alias("suggestion"),
        *_EVIDENCE_COLUMNS
    )


def _context_counts(texts: DataFrame, text_col: str, keywords: DataFrame) -> DataFrame:
    """Count co-occurrences of each unit (a word or multi-word keyword) with its preceding and following words."""
    phrases = (
        keywords.filter(size("words") > 1)
        .groupBy(col("words")[0])
        .agg(collect_set("words"))
    )

    def find_phrase_occurrences(words: Column, phrases_at: Column) -> Column:
        def match_at(start: Column) -> Column:
            matches = F.filter(
                phrases_at[start],
                lambda phrase: F.slice(words, start + 1, size(phrase)) == phrase,
            )
            return transform(
                matches,
                lambda phrase: struct(
                    get(words, start - 1),
                    array_join(phrase, " "),
                    get(words, start + size(phrase)),
                ),
            )

        return flatten(
            transform(
                F.filter(indices(words), lambda i: phrases_at[i].isNotNull()), match_at
            )
        )

    def find_occurrences(words: Column, phrases_at: Column) -> Column:
        word_occurrences = arrays_zip(
            array_prepend(words, lit(None).cast("string")), words, drop_first(words)
        )
        return concat(
            word_occurrences.cast(_OCCURRENCES_TYPE),
            find_phrase_occurrences(words, phrases_at).cast(_OCCURRENCES_TYPE),
        )

    occurrences = (
        WordLookup(phrases)
        .apply(texts, _words(col(text_col)), "uses", find_occurrences)
        .select(inline("uses"))
    )
    before = concat_ws("", "before", lit("<"))
    after = concat_ws("", lit(">"), "after")
    pairs = occurrences.dropna(subset="unit").select(
        "unit", explode(array(before, after)).alias("context")
    )
    return pairs.groupBy("unit", "context").count()


def _ppmi_vectors(counts: DataFrame) -> DataFrame:
    """Compute pointwise mutual information for each (unit, context) pair, keeping only positive weights."""
    unit_totals = scratch.stage(
        counts.groupBy("unit").agg(F.sum("count").alias("unit_count"))
    )
    context_totals = scratch.stage(
        counts.groupBy("context").agg(
            (F.sum("count") ** _CONTEXT_SMOOTHING).alias("mass")
        )
    )
    total_mass = context_totals.agg(F.sum("mass")).scalar()
    pmi = log(col("count") / col("unit_count") / col("mass") * total_mass)
    with_unit_totals = salted_join(counts, unit_totals, ["unit"])
    weighted = salted_join(
        with_unit_totals,
        context_totals,
        ["context"],
        hot=find_hot_keys(counts, ["context"]),
    )
    weighted = weighted.withColumn("weight", pmi)
    # Every occurrence has two contexts.
    occurrences = (col("unit_count") / 2).cast("bigint").alias("occurrences")
    return weighted.filter(col("weight") > 0).select(
        "unit", "context", "weight", occurrences
    )


def _cosine_similarities(keywords: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of each keyword to every other unit with which it shares a context."""
    norm = sqrt(F.sum(col("weight") ** 2)).alias("norm")
    units = scratch.stage(
        vectors.groupBy("unit").agg(norm, F.max("occurrences").alias("occurrences"))
    )
    anchor_vectors = _select_anchor_terms(keywords, units).join(vectors, "unit")
    keyword_weight = (col("weight") / col("norm")).alias("keyword_weight")
    keyword_vectors = scratch.stage(
        anchor_vectors.select(
            "keyword", "anchor_occurrences", "context", keyword_weight
        )
    )
    dot_products = (
        salted_join(vectors, keyword_vectors, ["context"], "inner")
        .groupBy("keyword", "anchor_occurrences", "unit")
        .agg(
            F.sum(col("weight") * col("keyword_weight")).alias("product"),
            count("*").alias("shared_contexts"),
        )
    )
    pairs = dot_products.filter(col("unit") != col("keyword")).join(units, "unit")
    return pairs.withColumn("similarity", F.round(col("product") / col("norm"), 6))


def _select_anchor_terms(keywords: DataFrame, units: DataFrame) -> DataFrame:
    """Select the unit that represents each keyword: an exact match, or else the most frequent prefix match."""
    lengths = nested_literal(
        keywords.agg(collect_set(F.length("unit"))).first()[0], "ARRAY<INT>"
    )
    prefixes = array_distinct(transform(lengths, lambda length: left("unit", length)))
    unit_prefixes = units.withColumn("start", explode(prefixes))
    candidates = unit_prefixes.join(
        keywords.select("keyword", col("unit").alias("start")), "start"
    )
    ranked = candidates.withColumns(
        {"is_longer": col("unit") != col("start"), "rarity": -col("occurrences")}
    )
    anchors = first_per_key(ranked, ["keyword"], ["is_longer", "rarity", "unit"])
    return anchors.select(
        "keyword", "unit", "norm", col("occurrences").alias("anchor_occurrences")
    )


def _classify_relation() -> Column:
    """Classify ``unit`` as a variant, misspelling or synonym of ``keyword``, or null if none applies."""
    keyword, word = col("keyword"), col("unit")

    def sort_chars(text: Column) -> Column:
        return sort_array(split(text, ""))

    def collapse_repeats(text: Column) -> Column:
        return regexp_replace(text, r"(.)\1++", "$1")

    edit_distance = levenshtein(keyword, word, 2)
    is_typo = (edit_distance == 1) | (
        (edit_distance == 2) & (sort_chars(keyword) == sort_chars(word))
    )
    has_similar_spelling = when(F.length(keyword) >= _MIN_TYPO_WORD_LENGTH, is_typo) | (
        word.startswith(left(keyword, lit(1)))
        & (collapse_repeats(keyword) == collapse_repeats(word))
    )
    is_keyword_token = array_contains(split(keyword, " "), word)
    meets_synonym_thresholds = (
        (col("similarity") >= MIN_SYNONYM_SIMILARITY)
        & (col("shared_contexts") >= MIN_SYNONYM_CONTEXTS)
        & (col("occurrences") >= MIN_SYNONYM_OCCURRENCES)
    )
    return (
        when(word.contains(keyword), "variant")
        .when(
            has_similar_spelling & (col("occurrences") < col("anchor_occurrences")),
            "misspelling",
        )
        .when(~is_keyword_token & meets_synonym_thresholds, "synonym")
    )
