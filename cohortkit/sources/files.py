"""Utilities for folders, small files and intermediate tables on any Hadoop file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime import shared_folder

PARQUET_TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}


def child(folder: str, *parts: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path, or 0 if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """Check for committed Parquet files at or under the path, stopping at the first match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    prefix_len = len(fs.makeQualified(hadoop_path).toString())
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        file_path = files.next().getPath().toString()
        is_hidden = any(
            part.startswith(("_", ".")) for part in file_path[prefix_len:].split("/")
        )
        if file_path.endswith(".parquet") and not is_hidden:
            return True
    return False


def read_parquet_tree(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Recursively read all Parquet files under a folder, ignoring other files.

    If no schema is given, the schemas of all files are merged.
    """
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(folder, **PARQUET_TREE_OPTIONS)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the entry names matching a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [entry.getPath().getName() for entry in matches]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder``, keeping its name. Raise if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, child(folder, source_path.getName()))
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} into {folder}")


def _create_folder(spark: SparkSession, purpose: str):
    path = child(shared_folder(spark), f"{purpose}-{uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path, fs, hadoop_path = _create_folder(spark, purpose)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def recovery_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared folder that is deleted on success and kept for a rerun on failure."""
    path, fs, hadoop_path = _create_folder(spark, purpose)
    yield path
    fs.delete(hadoop_path, True)


def _write_and_reload(folder: str, df: DataFrame) -> DataFrame:
    path = child(folder, uuid4().hex)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, it is compressed, supports column pruning and has accurate size statistics.
    """
    return _write_and_reload(create_scratch_folder(df.sparkSession, purpose), df)


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on context exit."""
    path, fs, hadoop_path = _create_folder(spark, purpose)
    try:
        yield lambda df: _write_and_reload(path, df)
    finally:
        fs.delete(hadoop_path, True)
