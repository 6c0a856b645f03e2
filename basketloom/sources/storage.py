"""Cluster file system utilities, and scratch tables that survive executor loss."""

from __future__ import annotations

import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from basketloom.session import is_local_mode

# Thread-local property holding the path of the innermost `short_lived_scratch` block's folder.
_SCRATCH_SCOPE_KEY = "basketloom.scratch.scope"


class Folder:
    """A folder on any file system that Spark can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def exists(self) -> bool:
        return self.holds(".")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._new_path(self.path))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the names of the non-hidden entries in this folder or a subfolder."""
        if not self.holds(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._child(name)).getLength()
            if self.holds(name)
            else 0
        )

    def read_tail(self, num_bytes: int) -> tuple[int, bytes]:
        """Return the file's length and its last `num_bytes` bytes. The path must be a file."""
        length = self._files.getFileStatus(self._new_path(self.path)).getLen()
        stream = self._files.open(self._new_path(self.path))
        try:
            stream.seek(max(length - num_bytes, 0))
            return length, bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Write a small file atomically."""
        stream = self._files.create(self._child(f"{name}.part"))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(f"{name}.part", name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make_subfolder(self, prefix: str, until_exit: bool = False) -> str:
        """Create a unique subfolder and return its path. With `until_exit`, it is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        if until_exit:
            self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the block exits."""
        path = self.make_subfolder(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._new_path(path), True)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.address` URI to a PyArrow file system and path for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def scratch_root(spark: SparkSession) -> Folder:
    """The shared folder in `spark.checkpoint.dir`. Only a session on a single machine may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketloom-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root.rstrip("/"))


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder scoped to the enclosing `short_lived_scratch` block, or else to the application."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return Folder(spark, scope_path).make_subfolder(prefix)
    return scratch_root(spark).make_subfolder(prefix, until_exit=True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, including those created within `run_concurrently`."""
    sc = spark.sparkContext
    outer_scope_path = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with scratch_root(spark).passing_subfolder("scope") as scope_path:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_path)


@dataclass(frozen=True)
class StagedTable:
    """A scratch table and its exact row count."""

    rows: DataFrame
    count: int


def stage(df: DataFrame, prefix: str) -> StagedTable:
    """Materialize a DataFrame as a scratch table.

    Later steps read the files, so lost executors cause no recomputation, and the planner knows the real size
    when it decides whether to broadcast the table.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, prefix)
    observed_df, observation = with_row_count(df)
    observed_df.write.mode("append").parquet(path)
    return StagedTable(
        spark.read.schema(df.schema).parquet(path), observation.get["rows"]
    )


def store(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table `name` in `output_dir`, or in a scratch folder if none is given, and read it back."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_folder(spark, 'tables')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    Writes to the same path share a staging directory by default, so an append would also commit files left
    there by a killed job. A random attempt ID gives this write its own staging directory.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**30) + 1
    )


def with_row_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Observation]:
    """Return `df` with an observation whose `rows` metric counts rows matching `condition` as they are written."""
    observation = Observation()
    return (
        df.observe(observation, F.expr(f"count_if({condition}) AS rows")),
        observation,
    )
