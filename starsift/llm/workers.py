"""Helpers for running this package's Python code on executors, using size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.sources import files, scratch

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_initialised_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def per_batch(
    spark: SparkSession, convert: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``convert``, which takes one array per argument and returns one of the same length."""
    _prepare_executors(spark)
    return arrow_udf(lambda *arrays: convert(*arrays), returns)


def per_value(
    spark: SparkSession, convert: Callable[..., object], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF like ``per_batch``, but call ``convert`` once per row with plain Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def convert_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(convert, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return per_batch(spark, convert_batch, returns)


def per_partition(
    df: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``convert``."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(convert, schema)


def _prepare_executors(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to the executors once per SparkContext."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _lock:
        # A package imported from an archive was shipped with --py-files, so the executors already have it.
        if spark.sparkContext not in _initialised_contexts and _PACKAGE_DIR.is_dir():
            path = f"{scratch.new_app_temp_folder(spark, _PACKAGE_DIR.name)}.zip"
            files.create_file_atomically(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _initialised_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
