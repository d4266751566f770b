"""Bag-of-words clustering of reviews to discover themes missing from the theme dictionary."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from starsift.functions.arrays import nested_literal
from starsift.learning.vocabulary import (
    common_words,
    filter_to_vocabulary,
    build_count_vectorizer,
)
from starsift.operators.groups import top_per_group
from starsift.sources import scratch

_MAX_FIT_ATTEMPTS = 10


def cluster_documents(
    documents: DataFrame, num_clusters: int = 8, vocabulary_size: int = 200
) -> DataFrame:
    """Assign a k-means ``cluster`` to each document containing any of the ``vocabulary_size`` most frequent words.

    Each document's ``words`` are filtered to that vocabulary and encoded as a unit vector. Identical vectors are
    deduplicated into one weighted point, so repeated short reviews add no training cost.
    """
    documents = scratch.checkpoint(
        documents.withColumn("words", sort_array(array_distinct("words")))
    )
    vocab = common_words(documents, vocabulary_size)
    filtered = filter_to_vocabulary(documents, vocab)
    points = scratch.checkpoint(filtered.groupBy("words").count())

    sample_points = sorted(point["words"] for point in points.take(num_clusters + 1))
    if len(sample_points) <= num_clusters:
        cluster_id = (
            array_position(
                nested_literal(sample_points, "ARRAY<ARRAY<STRING>>"), col("words")
            )
            - 1
        )
        return filtered.withColumn("cluster", cluster_id.cast("int"))

    vectorizer = PipelineModel(
        [
            build_count_vectorizer(vocab),
            Normalizer(inputCol="features", outputCol="vector"),
        ]
    )
    model = _fit_k_means(vectorizer.transform(points), num_clusters)
    return model.transform(vectorizer.transform(filtered)).select(
        *documents.columns, "cluster"
    )


def _fit_k_means(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        featuresCol="vector",
        weightCol="count",
        predictionCol="cluster",
        tol=5e-3,
    )
    kmeans.setMaxIter(50)
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model


def describe_clusters(clustered: DataFrame, top_n: int = 8) -> DataFrame:
    """Return each cluster's review count and its ``top_n`` words by document frequency."""
    doc_freqs = (
        clustered.select("cluster", explode("words").alias("word"))
        .groupBy("cluster", "word")
        .count()
    )
    top_words = top_per_group(doc_freqs, ["cluster"], [desc("count"), "word"], top_n)
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    sizes = clustered.groupBy("cluster").agg(count("*").alias("reviews"))
    return sizes.join(
        top_words.groupBy("cluster").agg(ranked_words.alias("leading_words")), "cluster"
    )
