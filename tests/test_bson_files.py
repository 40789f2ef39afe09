"""Test the BSON jobs against a reference reader. All corrupt data is synthetic."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from blockgauge.plans import bson_dumps
from blockgauge.schemas import COLLECTION_TABLES, LONG, struct
from blockgauge.sources import bson_chunks
from blockgauge.sources.bson_chunks import plan_file_chunks, split_table_into_chunks
from blockgauge.sources.bson_files import (
    decode_chunks,
    read_bson,
    read_bson_pairs,
    read_dump,
    write_bson,
)
from blockgauge.sources.pairs import to_key_value_pairs
from blockgauge.sources.tables import read_table
from tests.plain_bson import Int32, Millis, ObjectId, dump, records
from tests.support import assert_same_rows, read_rows, write_tables


def iter_well_formed_documents(data_dir, collection):
    for file in read_rows(data_dir, "bson_dumps"):
        for offset, _, document in records(file["content"]):
            if document is not None and file["collection"] == collection:
                yield file["file_id"], offset, document


def get_nested_value(document, path, *allowed_types):
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document if not allowed_types or type(document) in allowed_types else None


def integer(value):
    return int(value) if type(value) in (int, Int32) else None


def number(value):
    return (
        float(value)
        if type(value) in (int, Int32, float) and math.isfinite(value)
        else None
    )


def map_if_list(convert, values):
    return list(map(convert, values)) if isinstance(values, list) else None


def as_written(row: dict) -> dict:
    def convert(value):
        is_time = isinstance(value, datetime)
        return (
            Millis((value - datetime(1970, 1, 1)) // timedelta(0, 0, 1000))
            if is_time
            else value
        )

    return {name: convert(value) for name, value in row.items()}


def read_encoded_documents(directory) -> list[bytes]:
    files = [path.read_bytes() for path in directory.iterdir()]
    documents = [
        data[start : start + size] for data in files for start, size, _ in records(data)
    ]
    assert sum(map(len, documents)) == sum(map(len, files))
    return sorted(documents)


def expected_audit(content: bytes | None) -> tuple:
    frames = list(records(content))
    size = len(content or b"")
    malformed_count = sum(document is None for _, _, document in frames)
    unread_bytes = size - sum(length for _, length, _ in frames)
    status = (
        "empty" if not size else "damaged" if malformed_count or unread_bytes else "ok"
    )
    return size, len(frames) - malformed_count, malformed_count, unread_bytes, status


def test_audit(spark, data_dir):
    files = read_rows(data_dir, "bson_dumps")
    expected = [
        (file["file_id"], file["collection"], *expected_audit(file["content"]))
        for file in files
    ]
    assert_same_rows(bson_dumps.bson_dump_audit(spark, data_dir), expected)
    small_chunks_df = split_table_into_chunks(
        read_table(spark, data_dir, "bson_dumps"), chunk_bytes=700
    )
    assert_same_rows(bson_dumps.build_corruption_report(small_chunks_df), expected)


def test_field_profile(spark, data_dir):
    type_names = {
        int: "integer",
        Int32: "integer",
        float: "double",
        str: "string",
        bool: "boolean",
    }
    type_names |= {
        dict: "document",
        list: "array",
        bytes: "binary",
        ObjectId: "object_id",
    }
    type_names |= {Millis: "datetime", type(None): "null"}

    def iter_field_types(path, value):
        children = (
            [(f"{path}.{k}", v) for k, v in value.items()]
            if isinstance(value, dict)
            else []
        )
        children += (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
        for child_path, child in children:
            yield child_path[1:], type_names[type(child)]
            yield from iter_field_types(child_path, child)

    counts = Counter(
        (file["collection"], *path_and_type)
        for file in read_rows(data_dir, "bson_dumps")
        for _, _, document in records(file["content"])
        for path_and_type in iter_field_types("", document)
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(bson_dumps.bson_field_profile(spark, data_dir), expected)


def test_scan(spark, data_dir, tmp_path):
    expected = [
        (
            file_id,
            offset,
            integer(get_nested_value(document, "_id")),
            integer(get_nested_value(document, "PS.script")),
            number(get_nested_value(document, "PS.bloc")),
            map_if_list(integer, get_nested_value(document, "PS.blocPerScript")),
            integer(get_nested_value(document, "PE.varCount")),
            number(get_nested_value(document, "SO.avg")),
            map_if_list(number, get_nested_value(document, "SO.purity_vals")),
        )
        for file_id, offset, document in iter_well_formed_documents(data_dir, "metrics")
    ]
    assert_same_rows(bson_dumps.bson_scan(spark, data_dir, str(tmp_path)), expected)

    files = [
        f for f in read_rows(data_dir, "bson_dumps") if f["collection"] == "metrics"
    ]
    audits = [expected_audit(f["content"]) for f in files]
    quarantine_path = tmp_path / "metrics_quarantine"
    quarantine = pd.read_parquet(quarantine_path)
    assert (quarantine.reason == "malformed").sum() == sum(a[2] for a in audits)
    assert quarantine.byte_length[quarantine.reason == "unread"].sum() == sum(
        a[3] for a in audits
    )


def test_keyed_scan(spark, data_dir):
    def to_hex(value):
        return None if value is None else value.hex()

    expected = [
        (
            file_id,
            offset,
            integer(get_nested_value(document, "_id")),
            get_nested_value(document, "creator", str),
            get_nested_value(document, "title", str),
            integer(get_nested_value(document, "original")),
            get_nested_value(document, "shared_at", Millis),
            to_hex(get_nested_value(document, "fetch", ObjectId)),
            to_hex(get_nested_value(document, "icon", bytes)),
        )
        for file_id, offset, document in iter_well_formed_documents(
            data_dir, "metadata"
        )
    ]
    assert_same_rows(bson_dumps.bson_scan_keyed(spark, data_dir), expected)


def test_export_matches_reference_writer_byte_for_byte(spark, data_dir, tmp_path):
    manifest_df = bson_dumps.bson_sink(spark, data_dir, str(tmp_path))
    expected = []
    for collection, table in COLLECTION_TABLES.items():
        documents = {
            row["_id"]: dump(as_written(row)) for row in read_rows(data_dir, table)
        }
        assert read_encoded_documents(tmp_path / "dump" / collection) == sorted(
            documents.values()
        )
        expected += [
            (collection, str(key), len(data)) for key, data in documents.items()
        ]
    assert_same_rows(manifest_df, expected)


def test_keyed_export(spark, data_dir, tmp_path):
    documents, expected = [], []
    for row in map(as_written, read_rows(data_dir, "report_writes")):
        key = row.pop("project_id")
        documents.append(dump(row if key is None else {"_id": key, **row}))
        details = get_nested_value(row, "DC.count"), get_nested_value(
            row, "DC.groupSize"
        )
        expected.append(
            (key is not None, key, row["write_id"], row["analyzed_at"], *details)
        )
    assert_same_rows(
        bson_dumps.bson_sink_keyed(spark, data_dir, str(tmp_path)), expected
    )
    assert read_encoded_documents(tmp_path / "report_writes") == sorted(documents)


def test_export_is_atomic_and_never_overwrites(spark, tmp_path):
    output_dir = str(tmp_path / "dump")
    with pytest.raises(PySparkException):
        write_bson(
            spark.range(8).selectExpr("1 / (id - 7) AS value").coalesce(1), output_dir
        )
    assert not list(tmp_path.iterdir())
    write_bson(spark.range(8), output_dir, key="id")
    with pytest.raises(FileExistsError):
        write_bson(spark.range(1), output_dir)
    assert read_bson(spark, output_dir).count() == 8


def test_export_is_correct_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    df = spark.range(60_000, numPartitions=2)
    write_bson(
        df.mapInArrow(fail_first_attempt, df.schema), str(tmp_path / "out"), key="id"
    )
    assert_same_rows(read_bson(spark, str(tmp_path / "out")), df.collect())


def test_round_trip_with_inferred_schema_and_pairs_preserves_bytes(spark, tmp_path):
    document = {
        "_id": ObjectId(range(12)),
        "a": {"at": Millis(-5), "ids": [ObjectId(bytes(12))]},
        "A": True,
        "parts": [{"raw": b"\0", "size": 1.5}],
    }
    (tmp_path / "in.bson").write_bytes(dump(document))
    documents_df = read_bson(spark, str(tmp_path / "in.bson"))
    write_bson(to_key_value_pairs(documents_df), str(tmp_path / "out"), key="key")
    (written,) = read_encoded_documents(tmp_path / "out")
    assert written == dump(document)


def test_extreme_datetimes_preserve_epoch_millis(spark, tmp_path):
    epoch_millis = [10**16, 2**63 - 1, -(2**63), -1]
    content = b"".join(dump({"shared_at": Millis(ms)}) for ms in epoch_millis) + dump(
        {"shared_at": 5}
    )
    files = [{"file_id": 1, "collection": "metadata", "content": content}]
    result_df = bson_dumps.bson_scan_keyed(
        spark, write_tables(tmp_path, bson_dumps=files)
    )
    assert [row.shared_ms for row in sorted(result_df.collect())] == [
        *epoch_millis,
        None,
    ]


def test_documents_over_width_or_depth_limit_stay_raw_bson(spark, tmp_path):
    wide = {f"user{n}": n for n in range(1_001)}
    deep = {"end": 1}
    for _ in range(45):
        deep = {"down": deep}
    for name, document in {
        "inner": {"deep": deep, "wide": wide},
        "outer": wide,
    }.items():
        (tmp_path / f"{name}.bson").write_bytes(dump(document))
    write_bson(read_bson(spark, str(tmp_path / "inner.bson")), str(tmp_path / "out"))
    assert read_encoded_documents(tmp_path / "out") == [
        (tmp_path / "inner.bson").read_bytes()
    ]
    assert read_bson(spark, str(tmp_path / "outer.bson")).first().document == dump(wide)


def test_pairs_preserve_fields_missing_from_schema(spark, tmp_path):
    documents = [
        dump({"_id": 1, "_ID": 2, "n": 3}),
        dump({"_id": 4, "n": 4.5, "tags": [{}]}),
    ]
    (tmp_path / "in.bson").write_bytes(b"".join(documents))
    raw_df = read_bson_pairs(spark, str(tmp_path), struct(_id=LONG), whole=True)
    assert_same_rows(raw_df.select("key", "bson"), zip([1, 4], documents))
    inferred_df = read_bson_pairs(spark, str(tmp_path)).select("key", "value.*")
    assert inferred_df.columns == ["key", "_id", "_ID_", "n", "tags"]
    assert_same_rows(inferred_df, [(1, 1, 2, 3.0, None), (4, 4, None, 4.5, [None])])


def test_read_dump_supports_single_file_collections(spark, tmp_path):
    versions = [{"_id": 1, "v": 1}, {"_id": 1, "v": 2}, {}]
    (tmp_path / "c.bson").write_bytes(b"".join(map(dump, versions)))
    ingested = read_dump(spark, str(tmp_path), {"c": struct(_id=LONG, v=LONG)})
    assert ingested.latest_collections()["c"].collect() == [(1, 2)]
    assert [row.reason for row in ingested.rejected().collect()] == ["bad_id"]
    with pytest.raises(FileNotFoundError, match="other.bson"):
        read_dump(spark, str(tmp_path), {"other": struct(_id=LONG)})


def test_splitting_large_files_does_not_change_results(spark, tmp_path):
    rng, chunk_bytes = random.Random(1), 1000

    def make_bson(count):
        return b"".join(
            dump({"_id": n, "text": "x" * rng.randrange(60)}) for n in range(count)
        )

    files = {
        "plain": make_bson(900),
        "on boundaries": dump({"_id": 1, "text": "x" * 71}) * 50,
        "documents inside documents": b"".join(
            dump({"raw": make_bson(9)}) for _ in range(5)
        ),
        "longer than a range": make_bson(5)
        + dump({"raw": make_bson(80)})
        + make_bson(40),
        "cut off": make_bson(100)[:-3],
        "sound after a bad length": make_bson(30) + bytes(4) + make_bson(100),
        "some malformed": make_bson(30)
        + (dump({"text": "x" * 99})[:-1] + b"\1") * 25
        + make_bson(30),
        "no documents": b"\xff" * 2500,
        "small": make_bson(2),
        "empty": b"",
    }
    expected = []
    for file_id, content in enumerate(files.values()):
        (tmp_path / f"{file_id}.bson").write_bytes(content)
        expected += [
            (file_id, *record[:2])
            for record in records(content)
            if record[2] is not None
        ]

    chunks_df = plan_file_chunks(spark, str(tmp_path), chunk_bytes=chunk_bytes)
    assert chunks_df.where("file_id = 0").count() >= len(files["plain"]) // chunk_bytes
    valid_df = decode_chunks(chunks_df).where("reason IS NULL")
    assert_same_rows(valid_df.select("file_id", "byte_offset", "byte_length"), expected)
    audits = [
        (file_id, *expected_audit(content))
        for file_id, content in enumerate(files.values())
    ]
    assert_same_rows(bson_dumps.build_corruption_report(chunks_df).drop("path"), audits)


def test_splits_find_large_document_boundaries_without_repair(
    spark, tmp_path, monkeypatch
):
    rng, chunk_bytes = random.Random(2), 3 * 2**20
    documents = [
        dump({"_id": n, "raw": rng.randbytes(2_000_000 + n)}) for n in range(33)
    ]
    (tmp_path / "large.bson").write_bytes(b"".join(documents))
    # With repair disabled, the chunks are contiguous from byte 0 only if the first pass guessed
    # the correct start offset for every split.
    monkeypatch.setattr(bson_chunks, "_repair", lambda *_: ())
    chunks_df = plan_file_chunks(spark, str(tmp_path), chunk_bytes=chunk_bytes)
    assert chunks_df.count() >= 20
    result_df = decode_chunks(chunks_df, struct(_id=LONG)).select(
        "document._id", "byte_length"
    )
    assert_same_rows(result_df, enumerate(map(len, documents)))


def test_size_options_and_glob_patterns_are_applied(spark, tmp_path):
    for n, name in enumerate(["day-1", "day-2", "other"]):
        df = spark.range(25_000 * n, 25_000 * (n + 1), numPartitions=1)
        write_bson(df, str(tmp_path / name), "id", {"file_bytes": 100_000})
    assert len(list((tmp_path / "day-1").iterdir())) == 3
    result_df = read_bson(
        spark, f"{tmp_path}/day-*/*.bson", struct(_id=LONG), {"split_bytes": "40000"}
    )
    assert_same_rows(result_df, spark.range(50_000).collect())
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 6
    with pytest.raises(ValueError, match="split_bytes"):
        read_bson(spark, str(tmp_path / "other"), options={"splitBytes": 1})
