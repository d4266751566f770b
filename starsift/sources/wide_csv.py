"""Wide-format CSV with one row per month and one column per bank, for charting in spreadsheets.

The header is treated as data rather than column names, so any number of banks with arbitrary names is supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from starsift.operators.ordering import number_rows
from starsift.sources.csv_syntax import quote, read_records, split_fields, unquote


def write_trend(cells: DataFrame, path: str) -> None:
    """Pivot the dense grid ``cells(month, bank, avg_sentiment)`` and overwrite ``path``. Nulls become empty fields.

    Months are sorted ascending and banks by code point. With only one record per month, a single file is enough.
    """

    def build_record(first_field: Column, field: Column) -> Column:
        by_bank = sort_array(collect_list(struct("bank", field.alias("field"))))
        return concat_ws(",", first_field, by_bank["field"]).alias("record")

    header = (
        cells.select("bank")
        .distinct()
        .agg(lit("").alias("month"), build_record(lit("month"), quote(col("bank"))))
    )
    value = coalesce(col("avg_sentiment").cast("string"), lit(""))
    records = header.union(
        cells.groupBy("month").agg(build_record(col("month"), value))
    )
    records.repartition(1).sortWithinPartitions("month").select("record").write.mode(
        "overwrite"
    ).text(path)


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read a trend CSV and unpivot it to one row per month and bank, with 1-based row and column positions."""
    records = number_rows(
        read_records(spark, path), ["record_seq"], into="row", start=0
    )
    fields = records.select(
        "row", transform(split_fields(col("record_text")), unquote).alias("fields")
    )
    header = fields.filter(col("row") == 0).select("fields").scalar()
    data_rows = fields.filter(col("row") > 0).withColumn("header", header)
    cells = data_rows.select(
        "row",
        col("fields")[0].alias("month"),
        posexplode(arrays_zip("header", "fields")),
    )
    return cells.filter(col("pos") > 0).select(
        col("row").cast("int").alias("row_position"),
        col("pos").alias("column_position"),
        "month",
        col("col.header").alias("bank"),
        col("col.fields").try_cast("double").alias("avg_sentiment"),
    )
