"""Tests for atomic multi-table transactions and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.concurrency import run_concurrently
from starsift.sources import scratch
from starsift.sources.store import UpsertTable, TableStore
from tests.building import make_df
from tests.comparing import assert_rows_equal

ID_SCHEMA = "id BIGINT"


def test_changes_are_invisible_until_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        store.replace("one", spark.range(1))
        store.append("other", spark.range(2))
        assert not TableStore(spark, str(tmp_path)).has("one")
    reopened = TableStore(spark, str(tmp_path))
    assert (
        reopened.read("one", ID_SCHEMA).count(),
        reopened.read("other", ID_SCHEMA).count(),
    ) == (1, 2)


def test_failed_transaction_rolls_back_tables_and_notes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        store.replace("table", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.replace("table", spark.range(5))
        store.notes["done"] = True
        raise KeyboardInterrupt
    assert_rows_equal(store.read("table", ID_SCHEMA), [(0,)])
    assert store.notes == {}
    assert len(store.unused_paths()) == 1


def test_write_outside_transaction_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="outside a transaction"):
        TableStore(spark, str(tmp_path)).create("table")


def test_conflicting_commit_fails_instead_of_losing_update(spark, tmp_path):
    slow_writer = TableStore(spark, str(tmp_path))
    fast_writer = TableStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), slow_writer.transaction(), fast_writer.transaction():
        slow_writer.notes["by"], fast_writer.notes["by"] = "slow", "fast"
    assert slow_writer.notes == {"by": "fast"}


def test_store_loads_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for version in range(20):
        with store.transaction():
            store.notes["version"] = version
        assert TableStore(spark, str(tmp_path)).notes == {"version": version}


def test_upsert_table_compacts_deltas_without_rewriting_base(spark, tmp_path):
    table = UpsertTable(
        "counts",
        "id BIGINT, n BIGINT",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        table.upsert(store, spark.range(100_000).withColumn("n", lit(1)))
    (base_path,) = store.paths("counts")
    for _ in range(9):
        with store.transaction():
            table.upsert(store, make_df(spark, [(0, 1), (-1, 2)], table.schema))
    assert_rows_equal(table.read(store).filter("id < 2"), [(-1, 18), (0, 10), (1, 1)])
    assert store.paths("counts")[0] == base_path
    assert len(store.paths("counts")) <= 5


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_short_lived_deletes_only_data_staged_in_its_scope(spark):
    def exists_on_disk(staged_df) -> bool:
        return Path(urlparse(staged_df.inputFiles()[0]).path).exists()

    outer_df = scratch.stage(spark.range(3))
    with scratch.short_lived(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: scratch.stage(spark.range(3))])
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)
    assert exists_on_disk(scratch.stage(spark.range(3)))


def test_cluster_without_shared_checkpoint_dir_raises():
    class FakeClusterContext:
        master = "yarn"

        def getCheckpointDir(self) -> None:
            return None

    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_temp_folder(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={}), "anything"
        )
