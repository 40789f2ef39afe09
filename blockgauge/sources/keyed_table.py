"""A merge-on-read Parquet table that supports upserts.

Each upsert is written to a new versioned directory and becomes visible once Spark commits it.
Write cost therefore scales with the changed rows rather than the table size, an interrupted write
has no effect, and retrying a version is idempotent. Readers merge the changes into the latest
snapshot. Cleanup of superseded directories is left to the storage retention policy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from blockgauge.operators.joins import upsert_rows
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.storage import SharedPath

SNAPSHOTS, CHANGES = "snapshots", "changes"

# Snapshots are hash-partitioned by key into 2^n buckets of about BUCKET_ROWS rows, numbered from 2^n.
BUCKET_ROWS, MOST_BUCKET_BITS = 1_000_000, 14


def compute_bucket_bits(row_count: int) -> int:
    return min((row_count // BUCKET_ROWS).bit_length(), MOST_BUCKET_BITS)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Concurrent writers are not supported.

    After ``compact_after`` change sets, the next upsert compacts the table into a new snapshot,
    partitioned into ``2 ** bucket_bits`` buckets for ``look_up``. An ``append_only`` table assumes
    keys never repeat and is never compacted. If ``schema`` is omitted, the file schemas are merged.
    ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None
    compact_after: int = 50
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_bits: int = 0
    append_only: bool = False

    def last_version(self) -> int | None:
        return max(self._versions(SNAPSHOTS) + self._versions(CHANGES), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the given version."""
        return self._read(before)

    def look_up(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table, pruning the snapshot to the buckets that hold the keys in ``wanted``."""
        return self._read(before, wanted)

    def _read(self, before: int | None, wanted: DataFrame | None = None) -> DataFrame:
        snapshot_version, change_versions = self._current(before)
        if snapshot_version is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.spark.createDataFrame([], self.schema)
        df = self._load(SNAPSHOTS, [snapshot_version])
        if wanted is not None and "_bucket" in df.columns:
            hashes = wanted.select(self._hash(MOST_BUCKET_BITS)).distinct().collect()
            buckets = {
                2**n + h % 2**n for (h,) in hashes for n in range(MOST_BUCKET_BITS + 1)
            }
            df = df.filter(f"_bucket IN ({', '.join(map(str, [0, *buckets]))})")
        if change_versions and self.append_only:
            df = df.unionByName(
                self._load(CHANGES, change_versions), allowMissingColumns=True
            )
        elif change_versions:
            changes_df = self._load(CHANGES, change_versions)
            if len(change_versions) > 1:
                changes_df = get_latest_per_key(changes_df, self.keys, ["_version"])
            df = upsert_rows(df, changes_df, self.keys)
        return df.drop("_version", "_bucket")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows, which must be unique by key. A no-op unless the version is increasing."""
        snapshot_version, change_versions = self._current()
        latest_version = max(
            change_versions,
            default=-1 if snapshot_version is None else snapshot_version,
        )
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if snapshot_version is None:
            self._save(df, SNAPSHOTS, version)
        elif self.append_only or len(change_versions) < self.compact_after:
            self._save(df, CHANGES, version)
        else:
            self._save(upsert_rows(self.read(), df, self.keys), SNAPSHOTS, version)

    def _current(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and the versions of all subsequent change sets."""
        upper_bound = float("inf") if before is None else before
        snapshot_version = max(
            (v for v in self._versions(SNAPSHOTS) if v < upper_bound), default=None
        )
        if snapshot_version is None:
            return None, []
        return snapshot_version, [
            v for v in self._versions(CHANGES) if snapshot_version < v < upper_bound
        ]

    def _versions(self, kind: str) -> list[int]:
        markers = SharedPath(self.spark, f"{self.path}/{kind}").glob(
            "_version=*/_SUCCESS"
        )
        return [
            int(marker.split("/")[-2].removeprefix("_version=")) for marker in markers
        ]

    def _load(self, kind: str, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.options(
            basePath=f"{self.path}/{kind}", mergeSchema=True
        )
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*(f"{self.path}/{kind}/_version={v}" for v in versions))

    def _save(self, df: DataFrame, kind: str, version: int) -> None:
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer = df.write
        if kind == SNAPSHOTS and self.bucket_bits:
            bucket = self._hash(self.bucket_bits) + 2**self.bucket_bits
            bucketed_df = df.withColumn("_bucket", bucket).repartition("_bucket")
            writer = bucketed_df.write.partitionBy("_bucket")
        writer.options(**options).parquet(
            f"{self.path}/{kind}/_version={version}", "overwrite"
        )

    def _hash(self, bits: int) -> Column:
        return pmod(xxhash64(*self.keys), 2**bits)
