"""Readers and writers for unpartitioned and month-partitioned Parquet tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, last_day, lit, xxhash64
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.functions.dates import format_year_month
from starsift.sources import files

UNDATED = "undated"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema. Raise if the path or a column is missing."""
    df = spark.read.schema(schema).parquet(files.find_first_existing(spark, path))
    file_columns = files.read_parquet_columns(spark, path)
    if file_columns is not None and (
        missing := [name for name in df.columns if name.lower() not in file_columns]
    ):
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")
    return df


def file_fingerprint() -> Column:
    """Hash the path, size and modification time of each row's source file."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file_id")


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``file_fingerprint`` of every data file in ``paths`` without opening the files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .select(file_fingerprint())
    )


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Return a hash that changes when any file at or under ``paths`` is added, modified or deleted."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    return (
        list_files(spark, *existing_paths).agg(bit_xor("file_id")).first()[0]
        if existing_paths
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLES`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed reviews, with one row per fetch of each review."""
    return read_parquet(spark, path, schemas.LANDED_REVIEWS)


def read_reference_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained table, such as a theme dictionary, from Parquet or CSV with a matching header."""
    if files.is_parquet(spark, path):
        return read_parquet(spark, path, schema)
    return spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def read_apps(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry of apps to collect reviews for, from Parquet or CSV."""
    return read_reference_table(spark, path, schemas.APPS)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from any query plan."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores before expensive text processing.

    Inputs with at least one partition per core are returned unchanged, so large inputs avoid the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_partition(day: Column) -> Column:
    """Return the month partition value for a date, or ``UNDATED`` if it is null."""
    return coalesce(format_year_month(day), lit(UNDATED))


def write_by_month(
    df: DataFrame, path: str, date_column: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table partitioned by ``month`` and read it back, including the partition column.

    Rebalancing splits large months across tasks and coalesces small ones. Sorting within files lets
    filters on ``sort_by`` columns skip most of a partition using Parquet statistics.
    """
    with_month_df = df.withColumn("month", month_partition(col(date_column)))
    writer = (
        with_month_df.hint("rebalance", "month")
        .sortWithinPartitions("month", *sort_by)
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="month"
    )
    return read_parquet(df.sparkSession, path, with_month_df.schema)


def overwrite_month_partition(
    df: DataFrame, path: str, month: str, date_column: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite one partition of a ``write_by_month`` table with the rows of ``df`` for that month."""
    day = col(date_column)
    if month == UNDATED:
        in_month = day.isNull()
    else:
        first_day = lit(date.fromisoformat(f"{month}-01"))
        in_month = day.between(first_day, last_day(first_day))
    partition_df = (
        df.filter(in_month)
        .hint("rebalance")
        .sortWithinPartitions(*sort_by, date_column)
    )
    partition_df.write.parquet(f"{path}/month={month}", mode="overwrite")
    return read_parquet(
        df.sparkSession, path, df.withColumn("month", lit(month)).schema
    )
