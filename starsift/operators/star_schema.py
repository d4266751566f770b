"""Build the bank dimension and review fact table from the app registry and analysed reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    substring,
    when,
)

from starsift import schemas
from starsift.functions.dates import parse_date
from starsift.functions.numbers import nan_to_null
from starsift.operators.constraints import length_rules
from starsift.operators.groups import first_per_key, last_per_key
from starsift.operators.joins import salted_join
from starsift.operators.ordering import number_rows
from starsift.sources import scratch

UNKNOWN_BANK = "unknown_bank"

# The fact table does not keep the app store's review ID, so bank and text form the natural key.
_REVIEW_KEY = ["bank_id", "review_text"]


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum ID plus one, or 1 if the table is empty."""
    return df.agg(coalesce(F.max(id_col), lit(0))).first()[0] + 1


def build_new_bank_rows(apps: DataFrame, banks: DataFrame) -> DataFrame:
    """Build dimension rows for registry banks missing from ``banks``, using each bank's first app as ``app_name``."""
    order = ["app_order", "app_name"]
    registry = apps.select(
        col("bank").alias("bank_name"), col("app_id").alias("app_name"), "app_order"
    )
    new_banks = first_per_key(registry, ["bank_name"], order).join(
        banks, "bank_name", "left_anti"
    )
    return number_rows(
        new_banks, order, "bank_id", get_next_id(banks, "bank_id")
    ).select(*schemas.BANK_COLUMNS)


def to_staging_rows(reviews: DataFrame, order: str = "review_id") -> DataFrame:
    """Convert clean or analysed reviews with a typed ``date`` to the nine-column staging schema."""
    optional = {
        "sentiment_label": "string",
        "sentiment_score": "double",
        "identified_theme": "string",
    }
    return reviews.select(
        col(order).alias("review_id"),
        "review",
        "rating",
        col("date").cast("string").alias("review_date"),
        "bank",
        "source",
        *(
            name if name in reviews.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in optional.items()
        ),
    )


def with_bank_id(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id`` by exact match on bank name. Unmatched rows get null."""
    bank_ids = banks.groupBy(col("bank_name").alias("bank")).agg(
        F.min("bank_id").alias("bank_id")
    )
    return df.join(bank_ids, "bank", "left").select(*df.columns, "bank_id")


def get_unknown_bank_rows(df: DataFrame) -> DataFrame:
    """Return the unmatched rows from ``with_bank_id``, tagged with a rejection ``reason``."""
    return (
        df.filter(col("bank_id").isNull())
        .drop("bank_id")
        .withColumn("reason", lit(UNKNOWN_BANK))
    )


def load_rejection_reason() -> Column:
    """Return the first fact table constraint that a ``with_bank_id`` row violates, or null if it is valid."""
    is_invalid_date = (
        col("review_date").isNotNull() & parse_date(col("review_date")).isNull()
    )
    rejection_rules = {
        UNKNOWN_BANK: col("bank_id").isNull(),
        "review_date_format": is_invalid_date,
        **length_rules(schemas.FACT_WIDTHS),
    }
    return coalesce(
        *(when(condition, reason) for reason, condition in rejection_rules.items())
    )


def to_fact_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert rows with a known bank to the fact schema, keeping their incoming IDs and any ``extra_cols``."""
    conversions = {
        "review_text": substring("review", 1, schemas.REVIEW_TEXT_WIDTH),
        "review_date": parse_date(col("review_date")),
        "sentiment_score": nan_to_null(col("sentiment_score")),
    }
    return (
        df.dropna(subset="bank_id")
        .withColumns(conversions)
        .select(*schemas.FACT_COLUMNS, *extra_cols)
    )


def assign_surrogate_keys(facts: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys in incoming ID order, keeping the original ID as ``input_review_id``."""
    return number_rows(
        facts.withColumnRenamed("review_id", "input_review_id"),
        ["input_review_id"],
        start=start,
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Drop facts with null text and deduplicate by bank and text, keeping the lowest ID."""
    return first_per_key(facts.dropna(subset="review_text"), _REVIEW_KEY, ["review_id"])


def exclude_stored_facts(facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return facts whose bank and text are not yet stored, with IDs continuing from the stored maximum.

    ``facts`` must already be deduplicated.
    """
    new_facts = facts.join(
        stored_facts.select(*_REVIEW_KEY).distinct(), _REVIEW_KEY, "left_anti"
    )
    return assign_surrogate_keys(
        new_facts, get_next_id(stored_facts, "review_id")
    ).select(*facts.columns)


def get_new_reviews(facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Deduplicate incoming reviews and return those not yet stored, with IDs continuing from the stored maximum."""
    return exclude_stored_facts(deduplicate_facts(facts), stored_facts)


def merge_labels(facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Upsert the latest labelled record of each incoming review and return all facts with their ``action``.

    Changes are first deduplicated to one per review. The join is salted because frequently repeated texts
    can skew the fact table.
    """
    labelled = facts.dropna(subset=["review_text", "sentiment_label"])
    changes = scratch.stage(last_per_key(labelled, _REVIEW_KEY, ["review_id"]))
    analysis = struct(*schemas.ANALYSIS_COLUMNS)
    joined = salted_join(
        stored_facts,
        changes.select(*_REVIEW_KEY, analysis.alias("change")),
        _REVIEW_KEY,
    )
    updated = (
        joined.withColumns(
            {
                name: coalesce("change", analysis)[name]
                for name in schemas.ANALYSIS_COLUMNS
            }
        )
        .withColumn("sentiment_score", nan_to_null(col("sentiment_score")))
        .withColumn("action", when(col("change").isNull(), "kept").otherwise("updated"))
    )
    inserted = exclude_stored_facts(changes, stored_facts).withColumn(
        "action", lit("inserted")
    )
    return updated.select(*inserted.columns).union(inserted)


def reconcile(
    incoming: DataFrame, stored_facts: DataFrame, banks: DataFrame
) -> DataFrame:
    """Count reviews per bank name that are in both the incoming dataset and the fact table, or in only one.

    Reviews are compared as multisets on bank, truncated text and rating. The two sides are unioned and
    aggregated instead of joined, so duplicate reviews cause no join fan-out.
    """
    text = substring("review", 1, schemas.REVIEW_TEXT_WIDTH).alias("text")
    file_rows = incoming.select("bank", text, "rating", lit(True).alias("in_file"))
    table_rows = stored_facts.join(banks, "bank_id", "left").select(
        "bank_name", "review_text", "rating", lit(False)
    )
    per_review = (
        file_rows.union(table_rows)
        .groupBy("bank", "text", "rating")
        .agg(
            count_if("in_file").alias("file_rows"),
            count_if(~col("in_file")).alias("table_rows"),
        )
    )
    per_bank = per_review.groupBy("bank").agg(
        F.sum("file_rows").alias("file_rows"),
        F.sum("table_rows").alias("table_rows"),
        F.sum(least("file_rows", "table_rows")).alias("matched"),
    )
    return with_bank_id(per_bank, banks).select(
        "bank",
        col("bank_id").isNotNull().alias("known_bank"),
        "file_rows",
        "table_rows",
        "matched",
        (col("file_rows") - col("matched")).alias("only_in_file"),
        (col("table_rows") - col("matched")).alias("only_in_table"),
    )
