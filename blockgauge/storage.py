"""Utilities for storing intermediate results in the cluster's shared storage.

Results are never stored on executor-local disk, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from blockgauge.session import is_local


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Return this path if it exists, otherwise expand it as a glob pattern."""
        return [self.qualified()] if self.exists() else self._expand(self._path)

    def glob(self, pattern: str) -> list[str]:
        return self._expand(self._new_path(self._path, pattern))

    def _expand(self, pattern) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(pattern) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write_file(self, name: str, content: bytes) -> None:
        """Create a small file in this directory. Fails if the file already exists."""
        with closing(
            self._files.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(content)

    def rename(self, target: str) -> None:
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not rename {self.qualified()} to {target}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        temp_dir = self._new_path(self.qualified(), f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blockgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir.rstrip("/") if output_dir else new_folder_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, so plans that reuse it do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return SharedPath(spark, get_shared_folder(spark)).temporary_child(prefix)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` as a temporary Parquet table, so downstream reads benefit from column pruning."""
    spark = df.sparkSession
    with scratch_folder(spark, "staged") as staging_dir:
        df.write.parquet(f"{staging_dir}/table")
        yield spark.read.schema(df.schema).parquet(f"{staging_dir}/table")
