import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from blockgauge.plans import database
from blockgauge.sources.database import (
    Address,
    MissingCollectionError,
    append_documents,
    read_collection,
    read_collection_pairs,
    upsert_documents,
)
from tests.support import assert_same_rows, read_rows


@pytest.fixture
def address(tmp_path):
    return Address(str(tmp_path), "db", "notes")


def test_reading_missing_collection_raises(spark, address):
    with pytest.raises(MissingCollectionError, match="notes"):
        read_collection(spark, address)


def test_append_preserves_existing_documents(spark, address):
    notes_df = spark.createDataFrame([("a",), ("a",), (None,)], ["text"])
    append_documents(notes_df, address)
    initial_rows = read_collection(spark, address).collect()
    append_documents(notes_df.where("false"), address)
    append_documents(notes_df, address)
    final_rows = read_collection(spark, address).collect()
    assert set(initial_rows) < set(final_rows)
    assert len({row["_id"] for row in final_rows}) == len(final_rows) == 6


def test_upserted_pairs_replace_whole_documents(spark, address):
    append_documents(
        spark.createDataFrame([("a", 1), ("b", 2)], ["text", "stars"]), address
    )
    pairs_df = read_collection_pairs(spark, address).where("value.text = 'a'")
    upsert_documents(
        pairs_df.selectExpr("key", "struct('c' AS text) AS value"), address, "key"
    )
    upsert_documents(
        spark.createDataFrame([("new", 3)], ["name", "stars"]), address, "name"
    )
    documents_df = read_collection(spark, address).select("text", "stars")
    assert_same_rows(documents_df, [("c", None), ("b", 2), (None, 3)])


@pytest.mark.parametrize("key", [-4, "a"])
def test_upserted_ids_are_unique_and_non_null(spark, address, key):
    df = spark.createDataFrame(
        [(key, 1), (key, 2), (None, 3), (None, 3)], ["name", "stars"]
    )
    with pytest.raises(ValueError, match="repeated"):
        upsert_documents(df, address, "name")
    for _ in range(2):
        upsert_documents(df, address, "name", order=["stars"])
    stars_by_id = dict(read_collection(spark, address).collect())
    assert stars_by_id.pop(key) == 2
    assert None not in stars_by_id and list(stars_by_id.values()) == [3] * 4


def test_options_override_address(spark, address, tmp_path):
    options = {
        "connection.uri": f"{tmp_path}/other",
        "collection": "log",
        "compression": "gzip",
    }
    append_documents(spark.range(3), address, options)
    assert list((tmp_path / "other" / "db" / "log.parquet").glob("*.gz.parquet"))
    assert not (tmp_path / "db").exists()
    assert read_collection(spark, address, options=options).count() == 3


def test_keyed_sink_is_idempotent(spark, odd_dir, tmp_path):
    first_run = database.collection_sink_keyed(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(
        database.collection_sink_keyed(spark, odd_dir, str(tmp_path)), first_run
    )
    writes = read_rows(odd_dir, "report_writes")
    null_key_ids = {
        write["write_id"] for write in writes if write["project_id"] is None
    }
    assert sorted(pd.read_parquet(tmp_path / "quarantine").write_id) == sorted(
        null_key_ids
    )


def test_mongodb_uri_uses_connector(spark, tmp_path):
    class EchoReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.text = json.dumps(dict(options))

        def read(self, partition):
            yield (self.text,)

        def write(self, rows):
            for row in rows:
                Path(tmp_path, f"{row['_id']}.json").write_text(self.text)
            return WriterCommitMessage()

    class EchoConnector(DataSource):
        """Stub data source that registers as `mongodb` and echoes the options it receives."""

        @classmethod
        def name(cls):
            return "mongodb"

        def schema(self):
            return "_id string"

        def reader(self, schema):
            return EchoReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return EchoReaderWriter(self.options)

    spark.dataSource.register(EchoConnector)
    # The host is a placeholder; no connection is opened.
    address = Address("mongodb://db.invalid:27017", "analysis", "reports")
    expected = {
        "connection.uri": address.host,
        "database": "analysis",
        "collection": "metrics",
    }
    pair = read_collection_pairs(
        spark, address, options={"collection": "metrics"}
    ).first()
    assert json.loads(pair.key) == expected

    upsert_documents(spark.range(7, 8), address, "id", {"collection": "metrics"})
    upsert_options = {
        "operationtype": "replace",
        "idfieldlist": "_id",
        "upsertdocument": "true",
    }
    assert json.loads((tmp_path / "7.json").read_text()) == expected | upsert_options
    append_documents(spark.range(3), address)
    assert len(list(tmp_path.iterdir())) == 4
