"""Ingestion step shared by JSON exports and BSON dumps: split and deduplicate decoded records."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockgauge.functions.names import quote_name
from blockgauge.operators.selection import get_latest_per_key
from blockgauge.storage import staged


@dataclass(frozen=True)
class Intake:
    """The decoded records of an export, both valid and rejected.

    ``records`` contains the ordering columns listed in ``position``, the ``collection`` name, one
    document struct column per collection, and a rejection ``reason`` (null for valid records).
    """

    records: DataFrame
    position: tuple[str, ...]
    collections: tuple[str, ...]

    @contextmanager
    def staged(self) -> Iterator["Intake"]:
        """Stage the records so they are decoded once for all tables derived within the context."""
        with staged(self.records) as records:
            yield replace(self, records=records)

    def rejected(self) -> DataFrame:
        """Return the invalid records to quarantine."""
        return self.records.filter("reason IS NOT NULL").drop(*self.collections)

    def usable(self, collection: str) -> DataFrame:
        """Return the position columns and ``document`` of each valid record in a collection."""
        condition = (col("collection") == collection) & col("reason").isNull()
        document = col(quote_name(collection)).alias("document")
        return self.records.filter(condition).select(*self.position, document)

    def latest(self, collection: str) -> DataFrame:
        """Return the position columns and fields of each document's latest valid version."""
        versions_df = self.usable(collection).select(*self.position, "document.*")
        return get_latest_per_key(versions_df, ["_id"], self.position)

    def latest_collections(self) -> dict[str, DataFrame]:
        """Return one table per collection with the latest valid version of each document."""
        return {
            name: self.latest(name).drop(*self.position) for name in self.collections
        }
