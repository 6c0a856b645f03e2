"""Streaming binary file I/O between tasks and shared storage, on any file system that PyArrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from basketloom.sources.storage import Folder, resolve_filesystem


def prepare_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output directory. Raises `FileExistsError` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.address()


def task_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06}{suffix}"


@contextmanager
def whole_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed attempt leaves a hidden temporary file that readers ignore."""
    filesystem, path = resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(address)
    return filesystem.open_input_file(path)
