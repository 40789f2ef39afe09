"""End-to-end tests of the study for each source type and of its CLI."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql.types import ArrayType, StructType

from blockgauge import cli
from blockgauge.definitions import get_sql_definition
from blockgauge.plans import prevalence, restore, risk, study, thresholds
from blockgauge.registry import discover_jobs
from blockgauge.schemas import COLLECTION_TABLES, DOUBLE, LONG, TABLE_SCHEMAS, TEXT
from blockgauge.sources.bson_files import write_dump
from blockgauge.sources.database import MissingCollectionError
from blockgauge.sources.tables import read_collections
from blockgauge.storage import SharedPath, get_shared_folder
from tests.plain_bson import Int32, records
from tests.support import (
    assert_same_rows,
    run_sql,
    make_sample_rows,
    read_rows,
    write_tables,
)

REPORT_NAMES = sorted(
    [
        *study.REPORTS,
        *study.FINDINGS_REPORTS,
        *study.SEGMENT_REPORTS,
        "low_purity_share",
    ]
)
KEY_COLUMNS = ("smell", "size_level", "mastery_level")


@pytest.fixture
def sample_dir(tmp_path):
    folder = tmp_path / "samples"
    folder.mkdir()
    for sample in make_sample_rows():
        (folder / f"{sample['collection']}.json").write_text(sample["body"])
    return folder


def coerce_value(value, data_type):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [coerce_value(item, data_type.elementType) for item in value]
    if data_type == DOUBLE and type(value) in (int, Int32, float):
        return float(value)
    return (
        value
        if (data_type, type(value)) in [(LONG, int), (LONG, Int32), (TEXT, str)]
        else None
    )


def expected_restored_tables(data_dir) -> dict[str, list[dict]]:
    latest_rows = {table: {} for table in COLLECTION_TABLES.values()}
    for file in sorted(
        read_rows(data_dir, "bson_dumps"), key=lambda file: file["file_id"]
    ):
        if table := COLLECTION_TABLES.get(file["collection"]):
            rows = (
                coerce_value(doc or {}, TABLE_SCHEMAS[table])
                for *_, doc in records(file["content"])
            )
            latest_rows[table] |= {
                row["_id"]: row for row in rows if row["_id"] is not None
            }
    return {table: list(rows.values()) for table, rows in latest_rows.items()}


def expected_findings(data_dir) -> list[tuple]:
    jobs = (
        prevalence.smell_prevalence,
        thresholds.weighted_thresholds,
        risk.risk_exceedance,
    )
    tables = (
        sorted(run_sql(data_dir, get_sql_definition(job)).fetchall()) for job in jobs
    )
    return [
        (*counts, *cutoffs[1:], *exceedance[1:5])
        for counts, cutoffs, exceedance in zip(*tables)
    ]


def test_rerun_after_interrupted_commit_is_idempotent(spark, odd_dir, tmp_path):
    first_run = study.smell_study(spark, odd_dir, str(tmp_path)).collect()
    # Simulate an interrupted commit: no _SUCCESS marker and an orphaned part file.
    table_dir = tmp_path / "smell_prevalence"
    (table_dir / "_SUCCESS").unlink()
    (table_dir / "part-stray.parquet").write_bytes(
        next(table_dir.glob("*.parquet")).read_bytes()
    )
    assert_same_rows(study.smell_study(spark, odd_dir, str(tmp_path)), first_run)


def test_study_fails_on_missing_collection_or_smell(
    spark, odd_dir, sample_dir, tmp_path
):
    host, database = os.path.split(odd_dir)
    output_dir = tmp_path / "out"
    with pytest.raises(MissingCollectionError):
        study.run_study(spark, host, "another", str(sample_dir), str(output_dir))
    sample = json.loads((sample_dir / "reports.json").read_text())
    for field, smell_code in {"UW": "BCW", "DC": "DC"}.items():
        incomplete_sample = {
            key: value for key, value in sample.items() if key != field
        }
        (sample_dir / "reports.json").write_text(json.dumps(incomplete_sample))
        with pytest.raises(ValueError, match=smell_code):
            study.run_study(spark, host, database, str(sample_dir), str(output_dir))
    assert not output_dir.exists()


def test_restore_bson_dump_matches_reference_tables(spark, data_dir, tmp_path):
    counts = restore.restore_bson_dump(spark, data_dir, str(tmp_path)).toPandas()
    expected = expected_restored_tables(data_dir)
    assert counts.documents.sum() == sum(map(len, expected.values()))
    assert counts.quarantined.sum() == len(pd.read_parquet(tmp_path / "quarantine"))
    expected_dfs = read_collections(
        spark, write_tables(tmp_path / "by_hand", **expected)
    )
    for name, actual_df in read_collections(spark, str(tmp_path)).items():
        actual_df = actual_df.drop("shared_at")
        expected_df = expected_dfs[name].drop("shared_at")
        assert actual_df.exceptAll(expected_df).isEmpty()


def test_restored_json_export_gives_same_findings(spark, data_dir, tmp_path):
    counts = restore.restore_json_export(spark, data_dir, str(tmp_path)).collect()
    collection_names = [
        line["collection"] for line in read_rows(data_dir, "json_export")
    ]
    assert {row.collection: row.records for row in counts} == {
        name: collection_names.count(name)
        for name in COLLECTION_TABLES
        if name in collection_names
    }
    expected = run_sql(
        data_dir, get_sql_definition(study.smell_study_from_json)
    ).fetchall()
    report = prevalence.smell_prevalence(spark, str(tmp_path))
    assert_same_rows(report, [row[:4] for row in expected])


@pytest.mark.parametrize(
    "job", [restore.restore_json_export, restore.restore_bson_dump]
)
def test_study_runs_on_restored_tables_and_leaves_no_temp_dumps(
    spark, odd_dir, tmp_path, job
):
    shared_dir = SharedPath(spark, get_shared_folder(spark))
    existing_dumps = set(shared_dir.glob("dump-*"))
    job(spark, odd_dir, str(tmp_path))
    cells = study.smell_study(spark, str(tmp_path)).collect()
    assert sorted({cell.report for cell in cells}) == REPORT_NAMES
    assert set(shared_dir.glob("dump-*")) <= existing_dumps


def test_cli_commands(spark, odd_dir, sample_dir, tmp_path, capsys):
    def run_cli(*args):
        output_dir = tmp_path / args[0]
        cli.main([*map(str, args), "--output", str(output_dir)], spark)
        assert all(map(os.path.isdir, capsys.readouterr().out.split()))
        return output_dir

    def read_thresholds(output_dir, table="weighted_thresholds"):
        return spark.read.parquet(str(output_dir / table)).drop("blocks").collect()

    host, database = os.path.split(odd_dir)
    common_args = ("--samples", sample_dir, "--exact-weights")
    expected = read_thresholds(
        run_cli("run", "exact_weight_thresholds", "--data", odd_dir), "result"
    )
    database_output = run_cli(
        "study", "--source", host, "--database", database, *common_args
    )
    assert_same_rows(read_thresholds(database_output), expected)
    write_dump(spark, read_collections(spark, odd_dir), str(tmp_path / "dump"))
    assert_same_rows(
        read_thresholds(
            run_cli("study-bson", "--dump", tmp_path / "dump", *common_args)
        ),
        expected,
    )
    json_output = run_cli(
        "study-json", "--export", f"{odd_dir}/json_export.parquet", *common_args
    )
    assert len(read_thresholds(json_output)) == 13

    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
