"""Read and write binary files directly from tasks on a shared mount, HDFS, S3, GCS or Azure."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from tillworks.sources.files import qualify_path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Fail if it exists and is not empty."""
    dir_uri = qualify_path(spark, path)
    file_system, fs_path = _resolve_filesystem(dir_uri)
    if file_system.get_file_info(FileSelector(fs_path, allow_not_found=True)):
        raise FileExistsError(f"Not writing to {path}: the folder is not empty.")
    file_system.create_dir(fs_path)
    return dir_uri


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, and a retry commits the same file again.
    """
    file_system, fs_path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, fs_path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(uri)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI.

    The URI is normalized first because Hadoop leaves paths unescaped and uses its own S3 schemes.
    """
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
