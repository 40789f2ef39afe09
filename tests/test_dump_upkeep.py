"""Test BSON dump repair and merge against a reference reader. All corrupt data is synthetic."""

import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from blockgauge.cli import main
from blockgauge.plans.bson_dumps import build_corruption_report
from blockgauge.plans.dump_merge import merge_dump, merge_dump_into_database
from blockgauge.plans.dump_repair import (
    COLLECTION_FILES_GLOB,
    repair_bson_dump,
    repair_dump,
)
from blockgauge.schemas import COLLECTION_TABLES, METADATA_SCHEMA
from blockgauge.sources.bson_chunks import plan_file_chunks
from blockgauge.sources.bson_files import copy_to_dump
from blockgauge.sources.database import Address, read_collection, upsert_documents
from blockgauge.sources.files import find_files
from tests.plain_bson import Int32, ObjectId, dump, records
from tests.support import assert_same_rows, read_rows, write_tables

OLD_DOCUMENT = dump({"_id": 1, "creator": "old", "title": "gone"})
NEW_DOCUMENT = dump({"unknown": [1.5], "_id": Int32(1), "creator": "new"})
OTHER_DOCUMENT = dump({"_id": 2, "fetch": ObjectId(range(12))})
INVALID_KEY_DOCUMENT = dump({"_id": "1", "creator": "nobody"})
MALFORMED_DOCUMENT = dump({"_id": 1})[:-1] + b"\1"


@pytest.fixture
def damaged_dump(tmp_path) -> Path:
    files = {
        "metadata/9.bson": OLD_DOCUMENT + INVALID_KEY_DOCUMENT + OTHER_DOCUMENT,
        "metadata/10.bson": NEW_DOCUMENT
        + MALFORMED_DOCUMENT
        + INVALID_KEY_DOCUMENT
        + OLD_DOCUMENT[:7],
        "creators/11.bson": dump({"_id": "Ann"}) + dump({"_id": "ann"}),
        "log/12.bson": OLD_DOCUMENT,
    }
    for name, content in files.items():
        (path := tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "source"


def read_keyed_bytes(data_dir: str, collection: str) -> list[tuple]:
    """Return the key and raw bytes of each well-formed document in a collection, in dump order."""
    key_types = (str,) if collection == "creators" else (int, Int32)
    keyed_bytes = []
    for file in sorted(
        read_rows(data_dir, "bson_dumps"), key=lambda file: file["file_id"]
    ):
        for offset, size, document in records(file["content"]):
            if document is not None and file["collection"] == collection:
                key = (
                    document["_id"] if type(document.get("_id")) in key_types else None
                )
                keyed_bytes.append((key, file["content"][offset : offset + size]))
    return keyed_bytes


def listing(collection: str, key, content: bytes) -> tuple:
    return collection, str(key), len(content), hashlib.sha256(content).hexdigest()


def test_repair_preserves_bytes_of_latest_document_per_key(spark, data_dir, tmp_path):
    expected = [
        listing(collection, key, content)
        for collection in COLLECTION_TABLES
        for key, content in dict(read_keyed_bytes(data_dir, collection)).items()
        if key is not None
    ]
    assert_same_rows(repair_bson_dump(spark, data_dir, str(tmp_path)), expected)
    assert {path.name for path in (tmp_path / "dump").iterdir()} == set(
        COLLECTION_TABLES
    )
    audit_df = build_corruption_report(
        plan_file_chunks(spark, f"{tmp_path}/dump/*/*.bson")
    )
    assert audit_df.filter("status != 'ok'").isEmpty()


def test_repair_is_idempotent_and_independent_of_size_options(
    spark, damaged_dump, tmp_path
):
    expected = [
        listing("metadata", 1, NEW_DOCUMENT),
        listing("metadata", 2, OTHER_DOCUMENT),
    ]
    expected += [
        listing("creators", name, dump({"_id": name})) for name in ("Ann", "ann")
    ]
    options = {"split_bytes": 32}, {"file_bytes": 1}
    repaired_df = repair_dump(
        spark, f"{damaged_dump}/{COLLECTION_FILES_GLOB}", f"{tmp_path}/once", *options
    )
    assert_same_rows(repaired_df, expected)
    assert len(list(tmp_path.glob("once/dump/*/*"))) == 4
    assert (
        damaged_dump / "metadata/9.bson"
    ).read_bytes() == OLD_DOCUMENT + INVALID_KEY_DOCUMENT + OTHER_DOCUMENT
    quarantine_df = spark.read.parquet(f"{tmp_path}/once/quarantine")
    assert_same_rows(
        quarantine_df.select("file_id", "byte_offset", "reason"),
        [
            (9, len(OLD_DOCUMENT), "bad_id"),
            (10, len(NEW_DOCUMENT), "malformed"),
            (10, len(NEW_DOCUMENT + MALFORMED_DOCUMENT), "bad_id"),
            (
                10,
                len(NEW_DOCUMENT + MALFORMED_DOCUMENT + INVALID_KEY_DOCUMENT),
                "unread",
            ),
        ],
    )
    repaired_glob = f"{tmp_path}/once/dump/*/*.bson"
    main(
        ["repair-bson", "--files", repaired_glob, "--output", f"{tmp_path}/twice"],
        spark,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/twice/result"), expected)


def test_collection_is_inferred_from_file_name_then_parent_directory(spark, tmp_path):
    collection_by_path = {
        "crawl/reports.bson": "reports",
        "crawl/metrics": "metrics",
        "reports/metadata.bson": "metadata",
        "metrics/old-reports.bson": "metrics",
        "metrics/reports.1.bson": "metrics",
        "metrics/reports.bson.bson": "metrics",
        "metadata/Reports.bson": "metadata",
        "other é.bson/7.bson": "other é.bson",
    }
    expected = []
    for key, (name, collection) in enumerate(collection_by_path.items()):
        (path := tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(dump({"_id": key}))
        expected.append(listing(collection, key, path.read_bytes()))
    assert_same_rows(
        repair_dump(spark, f"{tmp_path}/source/*/*", f"{tmp_path}/out"), expected
    )


def test_repair_handles_null_empty_and_duplicate_files(spark, tmp_path):
    files = [
        (1, "metadata", None),
        (2, "metadata", b""),
        (
            3,
            "metadata",
            OLD_DOCUMENT + OLD_DOCUMENT + dump({"_id": None}) + dump({}) + NEW_DOCUMENT,
        ),
        (4, None, OLD_DOCUMENT),
        *2 * [(5, "creators", dump({"_id": ""}))],
    ]
    rows = [dict(zip(("file_id", "collection", "content"), file)) for file in files]
    data_dir = write_tables(tmp_path / "data", bson_dumps=rows)
    assert_same_rows(
        repair_bson_dump(spark, data_dir, str(tmp_path)),
        [
            listing("metadata", 1, NEW_DOCUMENT),
            listing("creators", "", dump({"_id": ""})),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine_df.select("collection", "reason"), 2 * [("metadata", "bad_id")]
    )


def test_full_path_regex_is_not_evaluated_per_record(
    spark, damaged_dump, tmp_path, capsys
):
    repair_dump(
        spark, f"{damaged_dump}/{COLLECTION_FILES_GLOB}", f"{tmp_path}/out"
    ).explain()
    per_record_plan, _ = capsys.readouterr().out.split("MapInArrow")
    assert "regexp_extract(path" not in per_record_plan


def test_failed_copy_leaves_no_partial_dump(spark, damaged_dump, tmp_path):
    byte_ranges = [
        ("metadata", f"file:{damaged_dump}/metadata/{n}.bson", 0, len(OLD_DOCUMENT))
        for n in (9, 404)
    ]
    schema = "collection string, path string, byte_offset long, byte_length long"
    with pytest.raises(PySparkException):
        copy_to_dump(spark.createDataFrame(byte_ranges, schema), f"{tmp_path}/out/dump")
    assert not (tmp_path / "out/dump").exists()


def test_glob_matches_files_only_at_pattern_depth(spark, damaged_dump):
    (damaged_dump / "stray.bson").write_bytes(OLD_DOCUMENT)
    (damaged_dump / "reports").mkdir()
    assert len(find_files(spark, [f"{damaged_dump}/*/*.bson"], ".bson")) == 4
    assert find_files(spark, [f"{damaged_dump}/reports/*.bson"], ".bson") == {}
    with pytest.raises(FileNotFoundError):
        find_files(spark, [f"{damaged_dump}/metrics/*.bson"], ".bson")


def test_merge_counts_reconcile_with_source_and_target(spark, data_dir):
    expected = []
    for collection, table in COLLECTION_TABLES.items():
        target_keys = {row["_id"] for row in read_rows(data_dir, table)}
        keys = [key for key, _ in read_keyed_bytes(data_dir, collection)]
        source_keys = set(keys) - {None}
        counts = (
            len(target_keys - source_keys),
            len(target_keys & source_keys),
            len(source_keys - target_keys),
            keys.count(None),
        )
        expected.append((collection, *counts, sum(counts)))
    assert_same_rows(merge_dump_into_database(spark, data_dir).drop("filled"), expected)


def test_merge_replaces_matched_documents_and_inserts_keyless_documents(
    spark, damaged_dump, tmp_path
):
    address = Address(str(tmp_path), "chosen", "metadata")
    min_long = -(2**63)
    existing_rows = [
        (1, "stored", 1, "title", None),
        (min_long, "edge", None, None, None),
    ]
    upsert_documents(
        spark.createDataFrame(existing_rows, METADATA_SCHEMA), address, "_id"
    )
    patterns = {"metadata": f"{damaged_dump}/meta*/*.bson"}
    options = {"split_bytes": 32}, {"database": "chosen"}
    counts_df = merge_dump(
        spark, patterns, address.host, "overridden", address.host, *options
    )
    assert_same_rows(counts_df, [("metadata", 1, 1, 1, 2, 5, 9)])
    merged = {
        row[0]: row[1:4]
        for row in read_collection(spark, address, METADATA_SCHEMA).collect()
    }
    assert merged.pop(1) == ("new", None, None) and merged.pop(2) == (None, None, None)
    assert merged.pop(min_long) == ("edge", None, None)
    assert list(merged.values()) == 2 * [("nobody", None, None)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/metadata_quarantine")
    assert_same_rows(
        quarantine_df.select("file_id", "reason"), [(10, "malformed"), (10, "unread")]
    )


def test_cli_merges_into_new_database(spark, damaged_dump, tmp_path):
    target_args = [
        "--target",
        str(tmp_path),
        "--database",
        "new",
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "merge-bson",
            "--files",
            "creators",
            f"{damaged_dump}/creators/*.bson",
            *target_args,
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), [("creators", 0, 0, 2, 0, 2, 2)]
    )
