"""Supervised text classification for sentiment labels, themes and star ratings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    unwrap_udt,
)

from starsift.functions.arrays import with_column_once
from starsift.functions.text import unigrams_and_bigrams

NUM_FEATURES = 2**18
SMOOTHING = 0.02

_TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’]t)?|\p{So}|[:;]-?[()]"


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    tokens = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(_TOKEN_PATTERN), 0
    )
    return df.withColumn("terms", unigrams_and_bigrams(tokens))


def _class_means(examples: DataFrame, num_classes: int) -> DataFrame:
    """Return each class's ``size`` and mean ``features``, the sufficient statistics for naive Bayes.

    The sparse aggregation runs at the input's parallelism and yields at most ``NUM_FEATURES`` feature sums per class.
    Each class also gets one empty pseudo-example, which smooths the priors and preserves the indices of empty classes.
    """
    vectors = with_column_once(examples, "vector", unwrap_udt("features"))
    # Append a constant feature so the same aggregation also counts the examples.
    entries = arrays_zip(
        array_append("vector.indices", NUM_FEATURES), array_append("vector.values", 1.0)
    )
    sums = (
        vectors.select("label", inline(entries).alias("index", "value"))
        .groupBy("label", "index")
        .sum("value")
    )
    labels, indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.zeros((num_classes, NUM_FEATURES + 1))
    totals[labels, indices] = values
    sizes = totals[:, -1] + 1
    means = pa.table(
        {
            "label": np.arange(num_classes),
            "size": sizes,
            "mean": list(totals[:, :-1] / sizes[:, None]),
        }
    )
    return examples.sparkSession.createDataFrame(means).withColumn(
        "features", array_to_vector("mean")
    )


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier over unigrams and bigrams of words and emoji. Bigrams capture negation.

    Training is a single aggregation pass, and feature hashing keeps the model size independent of the vocabulary.
    Feature vectors are L2-normalised to avoid overconfident predictions on long texts (Rennie et al., 2003).
    """

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        classes: Sequence[str],
        text_col: str = "review",
    ) -> "TextClassifier":
        """Train on the rows whose ``label_col``, cast to string, is in ``classes``."""
        label_index = (
            array_position(lit(list(classes)), col(label_col).cast("string")) - 1
        )
        examples = _with_terms(
            df.select(text_col, label_index.alias("label")), text_col
        ).filter(col("label") >= 0)
        encoders = [
            HashingTF(
                inputCol="terms",
                outputCol="held",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="held", outputCol="features"),
        ]
        means = _class_means(PipelineModel(encoders).transform(examples), len(classes))
        nb_model = NaiveBayes(smoothing=SMOOTHING, weightCol="size").fit(means)
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(classes)
        )
        return cls(PipelineModel([*encoders, nb_model, decoder]))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a saved classifier from ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.model.write().overwrite().save(path)

    def predict(
        self, df: DataFrame, output_col: str, text_col: str = "review"
    ) -> DataFrame:
        """Add the most probable class as ``output_col``. Texts with no tokens get the majority class."""
        predicted = self.model.transform(_with_terms(df, text_col))
        return predicted.select(*df.columns, col("predicted").alias(output_col))

    def predict_mean(
        self, df: DataFrame, output_col: str, text_col: str = "review"
    ) -> DataFrame:
        """Add the probability-weighted mean of numeric classes, such as star ratings, as ``output_col``."""
        class_values = [float(label) for label in self.model.stages[-1].getLabels()]
        probabilities = vector_to_array(col("probability"))
        mean = sum(col("chances")[i] * value for i, value in enumerate(class_values))
        clamped_mean = greatest(
            least(mean, lit(max(class_values))), lit(min(class_values))
        )
        predicted = self.model.transform(_with_terms(df, text_col)).withColumn(
            "chances", probabilities
        )
        return predicted.select(*df.columns, clamped_mean.alias(output_col))
