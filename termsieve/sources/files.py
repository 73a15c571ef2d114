"""Hadoop file system helpers for marker files and listings. All data I/O goes through Spark."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(directory: str, name: str) -> str:
    """Return the path of ``name`` under ``directory``."""
    return f"{directory.rstrip('/')}/{name}"


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the immediate, non-hidden subdirectories of ``directory``."""
    fs, path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    names = (status.getPath().getName() for status in statuses if status.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text_file(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return a Parquet file's row group count (its max read parallelism); 1 for other formats."""
    if not file_uri.endswith(".parquet"):
        return 1
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = _resolve_hadoop_path(spark, unquote(file_uri))[1]
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
