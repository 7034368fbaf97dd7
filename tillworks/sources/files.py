"""File metadata and small marker files, on any file system that Spark can read."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data file's ``path``, ``modificationTime`` and ``length`` without reading it.

    Marker and checksum files (names that start with ``_`` or ``.``) are excluded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def compute_fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash file metadata to detect added or replaced data files, even under the same name."""
    files_df = list_data_files(spark, *paths)
    return files_df.agg(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def ensure_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` does not look like Spark output, since an overwrite would delete it."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_directory(spark, path):
        if not (name.startswith(("_", ".", "part-")) or "=" in name):
            raise FileExistsError(
                f"Not replacing {path}: {name} is not part of a dataset."
            )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write ``metadata`` to a small JSON file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(metadata).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file. Return ``{}`` if it is missing or was truncated by a crash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no file API of its own."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
