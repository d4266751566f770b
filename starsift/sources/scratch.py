"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are on reliable storage, so losing an executor loses none of them.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files
from starsift.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[SparkContext, str | None], str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    _get_run_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics. In a join, Spark broadcasts
    it if it is below the broadcast threshold, and otherwise shuffles it and splits skewed partitions.
    """
    return write_table(rows, new_temp_folder(rows.sparkSession, "stage"))


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temp path, cleaned up when the enclosing ``short_lived`` block or the application exits."""
    return (
        f"{_scoped_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def new_app_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temp path that lasts until the application exits, even inside a ``short_lived`` block."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Stage the block's tables in a folder deleted on exit, so long-running streams do not accumulate temp files."""
    folder = new_temp_folder(spark, "short-lived")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, hadoop_path = files.locate(spark, folder)
        fs.delete(hadoop_path, True)


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this run's unique temp folder. Only this folder is deleted when the application exits."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _lock:
        if (sc, configured_dir) not in _run_folders:
            checkpoint_dir = sc.getCheckpointDir()
            shared_root = files.qualify_path(
                spark, configured_dir or checkpoint_dir or _local_temp_root(sc.master)
            )
            folder = f"{shared_root}/starsift-{uuid.uuid4().hex}"
            fs, hadoop_path = files.locate(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            if not (checkpoint_dir or "").startswith(shared_root):
                sc.setCheckpointDir(folder)
            _run_folders[sc, configured_dir] = folder
        return _run_folders[sc, configured_dir]


def _local_temp_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
