"""Readers for language resources in their common plain-text formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
)

from starsift import schemas
from starsift.functions.arrays import nested_literal
from starsift.functions.sentiment import DAMPENER_INCREMENT, NEGATION_FACTOR

# English modifiers from the published scoring model. Words containing "n't" are implicit negators.
BOOSTERS = (
    "absolutely, amazingly, awfully, completely, considerably, decidedly, deeply, effing, enormously, entirely, "
    "especially, exceptionally, extremely, fabulously, flippin, flipping, frickin, fricking, friggin, frigging, "
    "fucking, fully, greatly, hella, highly, hugely, incredibly, intensely, majorly, more, most, particularly, "
    "purely, quite, really, remarkably, so, substantially, thoroughly, totally, tremendously, uber, "
    "unbelievably, unusually, utterly, very"
)
DAMPENERS = (
    "almost, barely, hardly, just enough, kind of, kind-of, kinda, kindof, less, little, marginally, "
    "occasionally, partly, scarcely, slightly, somewhat, sort of, sort-of, sorta, sortof"
)
NEGATORS = (
    "aint, arent, cannot, cant, couldnt, darent, despite, didnt, doesnt, dont, hadnt, hasnt, havent, isnt, "
    "mightnt, mustnt, neednt, neither, never, none, nope, nor, not, nothing, nowhere, oughtnt, rarely, seldom, "
    "shant, shouldnt, uh-uh, uhuh, wasnt, werent, without, wont, wouldnt"
)
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}


def english_modifiers(spark: SparkSession) -> DataFrame:
    """Build the ``modifiers`` table for English."""
    groups = (
        (BOOSTERS, "booster", -DAMPENER_INCREMENT),
        (DAMPENERS, "booster", DAMPENER_INCREMENT),
        (NEGATORS, "negator", NEGATION_FACTOR),
        *((idiom, "idiom", valence) for idiom, valence in IDIOMS.items()),
    )
    rows = [
        {"phrase": phrase, "kind": kind, "weight": weight}
        for phrases, kind, weight in groups
        for phrase in phrases.split(", ")
    ]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"ARRAY<STRUCT<{schemas.MODIFIERS}>>"))
    )


def _read_fields(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split each line of a file into fields, skipping blank lines and indented licence header lines."""
    return (
        spark.read.text(path)
        .filter(col("value").rlike(r"^\S"))
        .select(split("value", separator).alias("fields"))
    )


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``lexicon`` table from tab-separated token and valence pairs, keeping the last entry per token."""
    entries = _read_fields(spark, path, "\t").select(
        col("fields")[0].alias("token"),
        col("fields")[1].cast("double").alias("valence"),
        monotonically_increasing_id().alias("line"),
    )
    return entries.groupBy("token").agg(max_by("valence", "line").alias("valence"))


def read_stop_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read ``stopwords`` rows from a file with one word per line."""
    word = lower(col("fields")[0]).alias("word")
    return _read_fields(spark, path, r"\s").select(
        lit(list_name).alias("list_name"), word
    )


def read_noun_index(
    spark: SparkSession, index_path: str, exceptions_path: str
) -> DataFrame:
    """Read the ``nouns`` table from files in WordNet's ``index.noun`` and ``noun.exc`` formats.

    Each index line starts with a lemma. Each exceptions line has an irregular form followed by its lemmas.
    """
    first = col("fields")[0]
    rest = F.slice("fields", 2, size("fields"))
    lemmas = (
        _read_fields(spark, index_path, " ").select(first.alias("lemma")).distinct()
    )
    irregular = _read_fields(spark, exceptions_path, " ").select(
        first.alias("form"), explode(rest).alias("lemma")
    )
    forms_by_lemma = irregular.groupBy("lemma").agg(
        sort_array(collect_set("form")).alias("irregular_forms")
    )
    return lemmas.join(forms_by_lemma, "lemma", "left")
