"""File utilities that use the Hadoop FileSystem API to support any location Spark can read."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_existing(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Return the first path that exists, or raise ``FileNotFoundError`` if none does."""
    candidates = [paths] if isinstance(paths, str) else list(paths)
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"No input found at {' or '.join(candidates)}")


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file found at or under ``path``, or None if there is none."""
    fs, hadoop_path = locate(spark, path)
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        child = children.next()
        if child.getPath().getName().startswith(("_", ".")):
            continue
        child_path = child.getPath().toString()
        if data_file := (
            child_path if child.isFile() else find_first_data_file(spark, child_path)
        ):
            return data_file
    return None


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or its first data file has a ``.parquet`` extension.

    Raise ``FileNotFoundError`` if the path does not exist.
    """
    has_parquet_extension = (
        find_first_existing(spark, path).rstrip("/").endswith(".parquet")
    )
    return has_parquet_extension or (find_first_data_file(spark, path) or "").endswith(
        ".parquet"
    )


def read_parquet_columns(spark: SparkSession, path: str) -> set[str] | None:
    """Return the lowercase data and partition column names of a table's first file, or None if it has no files.

    Only that file's footer is read, so no Spark job is triggered.
    """
    data_file = find_first_data_file(spark, path)
    if data_file is None:
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), locate(spark, data_file)[1])
        .getFileMetaData()
        .getSchema()
    )
    data_columns = [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ]
    return {
        name.lower() for name in data_columns + re.findall(r"/([^/=]+)=", data_file)
    }


def read_head(spark: SparkSession, path: str, size: int = 1 << 16) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_head(spark, path, size=2**31 - 1).decode()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")
