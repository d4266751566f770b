"""Learn a domain-specific sentiment lexicon by fitting one weight per word to review sentiment scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
)

from starsift.functions.numbers import is_finite
from starsift.functions.text import extract_words
from starsift.operators.lookup import TokenizedRows, WordLookup
from starsift.sources import scratch

MAX_ITERATIONS = 200
# Stop iterating once the relative decrease in loss is at or below this threshold.
_CONVERGENCE_TOLERANCE = 5e-4


def learn_lexicon(
    reviews: DataFrame, min_reviews: int = 5, l2_penalty: float = 10.0
) -> DataFrame:
    """Fit word weights whose sum over a review's distinct words approximates its ``sentiment_score``.

    This is ridge regression with strength ``l2_penalty``, over all words that appear in at least ``min_reviews``
    reviews. The solver is conjugate gradient with a Jacobi preconditioner based on document frequency. Its vectors
    are stored as columns of a table with one row per word, so it scales to any vocabulary size. Each iteration scans
    the reviews once and writes only that table.
    """
    scored = reviews.filter(
        col("review").isNotNull() & is_finite(col("sentiment_score"))
    )
    words = array_distinct(extract_words(col("review"), min_length=2))
    examples = scratch.checkpoint(
        scored.select(words.alias("words"), col("sentiment_score").alias("score"))
    )
    loss = examples.agg(F.sum(col("score") ** 2)).first()[0]

    occurrences = examples.select(explode("words").alias("word"), "score")
    vocab = occurrences.groupBy("word").agg(
        count("*").alias("reviews"), F.sum("score").alias("residual")
    )
    residual = col("residual")
    direction = col("direction")
    matvec = col("effect")
    diag = col("reviews") + l2_penalty
    state = scratch.stage(vocab.filter(col("reviews") >= min_reviews))
    state = state.withColumns({"weight": lit(0.0), "direction": residual / diag})

    tokenized = TokenizedRows(examples, col("words"))
    for _ in range(MAX_ITERATIONS):
        state = scratch.stage(_with_residual_reduction(state, tokenized, l2_penalty))
        products = (
            direction * matvec,
            residual * residual / diag,
            residual * matvec / diag,
            matvec * matvec / diag,
        )
        curvature, residual_sq_norm, cross_term, matvec_sq_norm = state.agg(
            *map(F.sum, products)
        ).first()
        if not curvature:
            break
        alpha = residual_sq_norm / curvature
        beta = (
            residual_sq_norm - 2 * alpha * cross_term + alpha**2 * matvec_sq_norm
        ) / residual_sq_norm
        state = state.withColumns(
            {
                "weight": col("weight") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = state.withColumn("direction", residual / diag + beta * direction)
        loss -= alpha * residual_sq_norm
        if alpha * residual_sq_norm <= _CONVERGENCE_TOLERANCE * loss:
            break
    return state.select("word", "reviews", "weight")


def _with_residual_reduction(
    state: DataFrame, examples: TokenizedRows, l2_penalty: float
) -> DataFrame:
    """Add ``effect``, the residual reduction per unit step: ``(X.T @ X + l2_penalty * I) @ direction``."""

    def sum_directions(_: Column, directions: Column) -> Column:
        return aggregate(
            directions, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0))
        )

    review_deltas = WordLookup(state.select("word", "direction")).apply_to(
        examples, "change", sum_directions
    )
    occurrences = review_deltas.select(explode("words").alias("word"), "change")
    word_deltas = occurrences.groupBy("word").agg(F.sum("change").alias("change"))
    matvec = col("change") + l2_penalty * col("direction")
    return state.join(word_deltas, "word").withColumn("effect", matvec).drop("change")
