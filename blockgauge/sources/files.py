"""Read and write raw files on shared storage from Python tasks.

Spark has no binary file writer and cannot read byte ranges, so tasks use Arrow filesystems
(local, HDFS, S3, GCS, Azure). Paths always include their URI scheme. S3 access uses the session's
``spark.hadoop.fs.s3a`` settings, falling back to the environment for any that are unset.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from blockgauge.operators.batches import flat_map_rows
from blockgauge.storage import SharedPath, materialize

S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Arrow S3 option names to their Hadoop S3A config key suffixes.
S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}

NamedBytes = Iterable[tuple[str, bytes]]


def list_files(spark: SparkSession, path: str, suffix: str) -> dict[str, int]:
    """Return file sizes by path for a file or directory; empty if ``path`` does not exist."""
    root = SharedPath(spark, path).qualified()
    filesystem, fs_path = _resolve_filesystem(root)
    file_info = filesystem.get_file_info(fs_path)
    if file_info.is_file:
        return {root: file_info.size}
    return {
        f"{root}/{entry.base_name}": entry.size
        for entry in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        if entry.is_file and entry.base_name.endswith(suffix)
    }


def find_files(
    spark: SparkSession, patterns: Sequence[str], suffix: str
) -> dict[str, int]:
    """Return file sizes by path for the files or directories matching paths or glob patterns.

    Raises ``FileNotFoundError`` if nothing matches. ``folder/*<suffix>`` needs only one listing
    per directory, and an empty directory is not an error.
    """
    sizes, has_match = {}, False
    for pattern in patterns:
        base_pattern = pattern.removesuffix(f"/*{suffix}")
        for match in SharedPath(spark, base_pattern).matches():
            listing = list_files(spark, match, suffix)
            has_match = True
            if base_pattern == pattern or match not in listing:
                sizes |= listing
    if not has_match:
        raise FileNotFoundError(f"there is no {' or '.join(patterns)}")
    return sizes


def read_range(path: str, start: int, stop: int) -> bytes:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read_at(stop - start, start)


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file, then rename it to ``path`` once complete."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent = posixpath.dirname(fs_path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, fs_path)


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write the binary ``content`` of each row to the file ``output_dir/name``."""
    root = _create_folder(files_df.sparkSession, output_dir)
    content_df = files_df.select("name", "content")
    _foreach_row(
        content_df,
        lambda row: write_file(f"{root}/{row['name']}", [row["content"] or b""]),
    )


def write_partitions(
    df: DataFrame,
    output_dir: str,
    encode: Callable[[Iterator[pa.RecordBatch]], NamedBytes],
) -> None:
    """Serialize each partition with ``encode`` and write the chunks, concatenated by file name.

    A failed task's worker can outlive the retry and mistake its lost input for end of stream.
    Files are therefore staged under hidden names and committed only after Spark accepts the task
    attempt that wrote them.
    """
    root = _create_folder(df.sparkSession, output_dir)

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in groupby(encode(batches), key=itemgetter(0)):
            temp_name = f".{uuid.uuid4().hex}.unaccepted"
            write_file(f"{root}/{temp_name}", (chunk for _, chunk in chunks))
            yield pa.record_batch({"name": [name], "hidden": [temp_name]})

    def commit_file(row: dict) -> None:
        filesystem, fs_path = _resolve_filesystem(root)
        target_path = f"{fs_path}/{row['name']}"
        if not filesystem.get_file_info(target_path).is_file:
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(f"{fs_path}/{row['hidden']}", target_path)

    _foreach_row(
        materialize(df.mapInArrow(stage_files, "name string, hidden string")),
        commit_file,
    )


def s3_options(bucket: str) -> dict[str, str]:
    """Convert the session's S3 settings to Arrow options. Per-bucket settings take precedence."""

    def get_setting(name: str) -> str | None:
        keys = (
            f"spark.hadoop.fs.s3a.{scope}{name}" for scope in (f"bucket.{bucket}.", "")
        )
        return next(filter(None, map(_get_session_setting, keys)), None)

    options = {
        option: value
        for option, name in S3_SETTINGS.items()
        if (value := get_setting(name))
    }
    return options | (
        {"scheme": "http"} if get_setting("connection.ssl.enabled") == "false" else {}
    )


def _get_session_setting(key: str) -> str | None:
    """Return a session config value. Tasks receive session config as local properties."""
    context = TaskContext.get()
    return (
        context.getLocalProperty(key)
        if context
        else SparkSession.active().conf.get(key, None)
    )


def _create_folder(spark: SparkSession, folder: str) -> str:
    path = SharedPath(spark, folder)
    path.make_folder()
    return path.qualified()


def _foreach_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    side_effect_df = flat_map_rows(df, lambda row: action(row) or (), df.schema)
    side_effect_df.write.format("noop").mode("append").save()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    if scheme in S3_SCHEMES:
        scheme, fs_path = "s3", rest.removeprefix("//")
        bucket = fs_path.partition("/")[0]
        if options := s3_options(bucket):
            if options.keys().isdisjoint(["region", "endpoint_override"]):
                options["region"] = fs.resolve_s3_region(bucket)
            return fs.S3FileSystem(**options), fs_path
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
