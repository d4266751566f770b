"""Keyword extraction by weighted PageRank on a word co-occurrence graph (TextRank; Mihalcea and Tarau, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from starsift.functions.arrays import drop_first
from starsift.operators.keywords import TOP_KEYWORDS, select_top_keywords
from starsift.sources import scratch

DAMPING = 0.85
MAX_LINKS_PER_TASK = 500_000
_ITERATIONS_PER_CHECKPOINT = 5


def extract_textrank_keywords(
    documents: DataFrame,
    iterations: int = 20,
    k: int = TOP_KEYWORDS,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return each bank's top ``k`` keywords by TextRank score.

    The graphs of all banks are processed together. Edges are partitioned once and cached, so each iteration
    shuffles only the scores. Edges of high-degree nodes are sharded to limit skew.
    """
    links = scratch.checkpoint(_count_cooccurrences(documents))
    per_word = links.groupBy("bank", "word").agg(
        F.sum("weight").alias("strength"),
        ceil(count("*") / max_links_per_task).alias("shards"),
    )
    nodes = scratch.stage(per_word.withColumn("node", monotonically_increasing_id()))
    is_sharded = not nodes.filter(col("shards") > 1).isEmpty()
    join_keys = ["node", "shard"] if is_sharded else ["node"]

    edges = _build_weighted_edges(links, nodes).repartition(*join_keys).persist()
    try:
        scores = nodes.select("node", "shards", lit(1.0).alias("score"))
        for iteration in range(1, iterations + 1):
            if is_sharded:
                scores = scores.withColumn(
                    "shard", explode(sequence(lit(0), col("shards") - 1))
                )
            scores = _propagate_scores(
                edges.join(scores.hint("shuffle_hash"), join_keys)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = scratch.checkpoint(scores)
    finally:
        edges.unpersist()
    return select_top_keywords(
        scores.join(nodes, "node").select(
            "bank", col("word").alias("keyword"), "score"
        ),
        k,
    )


def _count_cooccurrences(documents: DataFrame) -> DataFrame:
    """Count adjacent pairs of distinct words per bank, emitting each pair in both directions."""
    words = col("words")
    left = col("one")
    right = col("other")
    adjacent = inline(arrays_zip(words, drop_first(words))).alias("one", "other")
    pairs = documents.select("bank", adjacent).filter(left != right)
    counts = pairs.groupBy(
        "bank", least(left, right).alias("one"), greatest(left, right).alias("other")
    ).count()
    directed_pairs = stack(lit(2), left, right, right, left).alias("word", "neighbour")
    return counts.select("bank", directed_pairs, col("count").alias("weight"))


def _build_weighted_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges between node IDs, normalising each weight by the source node's total weight."""
    targets = nodes.selectExpr(
        "bank", "word AS neighbour", "node AS target", "shards AS target_shards"
    )
    return (
        links.join(nodes, ["bank", "word"])
        .join(targets, ["bank", "neighbour"])
        .select(
            "node",
            pmod(xxhash64("target"), col("shards")).alias("shard"),
            "target",
            "target_shards",
            (col("weight") / col("strength")).alias("share"),
        )
    )


def _propagate_scores(scored_edges: DataFrame) -> DataFrame:
    incoming_score = F.sum(col("score") * col("share"))
    return scored_edges.groupBy(col("target").alias("node")).agg(
        F.max("target_shards").alias("shards"),
        (1 - DAMPING + DAMPING * incoming_score).alias("score"),
    )
