"""Tests that row numbering, running totals, top-k selection and joins stay exact under key skew."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from starsift.operators.groups import first_per_key, last_per_key, top_per_group
from starsift.operators.joins import MIN_ROWS_PER_SALT, find_hot_keys, salted_join
from starsift.operators.ordering import (
    SLICE,
    KeyRanges,
    number_rows,
    range_partition,
    with_preceding_sum,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_with_skewed_keys(spark, partitions):
    keys = [-(2**63), *range(300), *(2**power for power in range(10, 63)), 2**63 - 1]
    df = make_df(
        spark,
        [(key,) for key in random.Random(0).sample(keys, len(keys))],
        "key BIGINT",
    )
    assert_rows_equal(
        number_rows(df.repartition(partitions), ["key"], start=10),
        enumerate(keys, start=10),
    )
    numbered_df = KeyRanges(df, "key").number(
        df.repartition(partitions), into="id", start=10
    )
    assert_rows_equal(numbered_df.select("id", "key"), enumerate(keys, start=10))


def test_range_partition_spreads_hot_key_across_partitions(spark):
    df = spark.range(8_000).withColumn(
        "key", when(col("id") < 7_000, 0).otherwise(col("id"))
    )
    assert (
        range_partition(df, ["key", "id"])
        .groupBy(SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )


def test_running_totals_carry_across_partitions(spark):
    rows = [
        (key, pos, pos + 1)
        for key, size in (("a", 3), ("hot", 200), ("z", 30))
        for pos in range(size)
    ]
    totals_df = with_preceding_sum(
        make_df(spark, rows, "key STRING, place INT, amount INT"),
        "key",
        "place",
        "amount",
        "before",
    )
    assert_rows_equal(
        totals_df, [(key, pos, amount, pos * amount // 2) for key, pos, amount in rows]
    )


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_per_group_is_exact_for_small_and_large_k(spark, k):
    df = spark.range(4_000).withColumn("is_few", col("id") < 2)
    expected = [(3_999 - n, False, n + 1) for n in range(k)] + [
        (1, True, 1),
        (0, True, 2),
    ]
    assert_rows_equal(top_per_group(df, ["is_few"], [desc("id")], k), expected)


def test_first_and_last_per_key_group_null_keys_and_preserve_null_values(spark):
    df = make_df(
        spark,
        [(None, 2, "late"), (None, 1, None), ("k", 3, "only")],
        "key STRING, seq INT, value STRING",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["seq"], n=count("*")),
        [(None, 1, None, 2), ("k", 3, "only", 1)],
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["seq"]), [(None, 2, "late"), ("k", 3, "only")]
    )


def test_last_per_key_selects_same_row_with_and_without_aggregates(spark):
    latest = [
        ("late null", 1, 1, "x"),
        ("all null", None, None, ""),
        ("twice", 1, 1, None),
        (None, 2, 1, "y"),
    ]
    earlier = [
        ("late null", None, 9, "a"),
        ("late null", 1, None, "b"),
        ("twice", 1, 1, None),
        (None, 1, 2, "c"),
    ]
    df = make_df(spark, earlier + latest, "key STRING, day INT, seq INT, value STRING")
    assert_rows_equal(last_per_key(df, ["key"], ["day", "seq"]), latest)
    assert_rows_equal(
        last_per_key(df, ["key"], ["day", "seq"], n=count("*")).drop("n"), latest
    )
    assert_rows_equal(last_per_key(df.limit(0), ["key"], ["day", "seq"]), [])


def test_salted_join_spreads_hot_key_without_changing_results(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(6_000, numPartitions=24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 1 THEN id END AS id"
    )
    joined_df = salted_join(
        skewed_df, spark.range(3_000).withColumn("value", -col("id")), ["id"]
    )

    keys = [0] * 3_000 + list(range(3, 6_000, 2))
    assert_rows_equal(
        joined_df,
        [(None, None), *((key, -key if key < 3_000 else None) for key in keys)],
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1_500
    )


def test_equal_sized_hot_keys_get_minimum_required_salts(spark):
    df = spark.range(8 * 2 * MIN_ROWS_PER_SALT, numPartitions=24).selectExpr(
        "id % 8 AS id"
    )
    assert list(find_hot_keys(df, ["id"]).values()) == [2] * 8
