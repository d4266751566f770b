"""Queries that load or validate a warehouse. They work on a copy and never modify the data directory."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs import load
from starsift.jobs.update import update_warehouse
from starsift.operators.star_schema import reconcile
from starsift.sources.scratch import new_temp_folder
from starsift.sources.tables import read_parquet, read_table, table_path, write_table


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the analysed dataset with the fact table, reporting matched and unmatched reviews per bank."""
    return reconcile(
        *(
            read_table(spark, data_dir, name)
            for name in ("labelled_reviews", "stored_reviews", "banks")
        )
    )
