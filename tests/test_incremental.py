"""Test that streaming and daily refresh results are unaffected by batching or interruptions."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from blockgauge.definitions import get_sql_definition
from blockgauge.plans.reanalysis import incremental_prevalence_refresh
from blockgauge.registry import discover_jobs
from blockgauge.sources import keyed_table
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.streaming import daily_intake, project_assembly, report_upsert, runner
from blockgauge.streaming.runner import stream_table
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, read_rows, write_tables

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def fail_next_write(monkeypatch, table_name: str) -> None:
    """Simulate a process crash by failing writes to the named keyed table while patched."""
    original_save = KeyedTable._save

    def failing_save(self, *args):
        if os.path.basename(self.path) == table_name:
            raise InterruptedError
        original_save(self, *args)

    monkeypatch.setattr(KeyedTable, "_save", failing_save)


def get_null_key_write_ids(data_dir) -> list[tuple[int]]:
    writes = read_rows(data_dir, "report_writes")
    return list(
        {(write["write_id"],) for write in writes if write["project_id"] is None}
    )


@pytest.mark.parametrize(
    "name",
    ["stream_segment_means", "stream_risk_alerts", "incremental_prevalence_refresh"],
)
def test_backlog_is_processed_in_multiple_batches_with_bucketed_state(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(keyed_table, "BUCKET_ROWS", 100)
    job = discover_jobs()[name]
    expected = run_sql(odd_dir, get_sql_definition(job)).fetchall()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("*/snapshots/*/_bucket=*"))) > 1
    assert (
        name not in STREAMING_JOBS
        or (tmp_path / "checkpoint" / "commits" / "1").exists()
    )
    assert spark.conf.get(runner.STATE_STORE_PROVIDER_KEY, None) is None


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_bits=6)
    table.upsert(spark.range(6_400).selectExpr("id", "0 AS edition"))
    table.upsert(spark.range(5).selectExpr("id", "1 AS edition"))
    edition_by_id = dict(table.look_up(spark.range(10)).collect())
    assert [edition_by_id[key] for key in range(10)] == [1] * 5 + [0] * 5
    assert len(edition_by_id) < 10 * 120


def test_segment_means_do_not_overflow_on_max_long_counts(spark, tmp_path):
    ids, max_long = range(12), 2**63 - 1
    data_dir = write_tables(
        tmp_path,
        project_metadata=[{"_id": n, "creator": "c", "original": n} for n in ids],
        project_metrics=[{"_id": n, "PS": {"script": 1, "bloc": 8}} for n in ids],
        creators=[{"_id": "c", "mastery": {"total": 5}}],
        report_writes=[
            {"write_id": n, "project_id": n, "UV": {"count": max_long}} for n in ids
        ],
    )
    means_df = STREAMING_JOBS["stream_segment_means"](spark, data_dir).filter(
        "smell = 'UV'"
    )
    assert_same_rows(means_df, [("UV", "small", 1, 12, float(max_long))])


def test_active_stream_keeps_output_table_up_to_date(spark, odd_dir, tmp_path):
    writes_df = stream_table(spark, odd_dir, "report_writes", files_per_batch=1)
    query = daily_intake.start_daily_intake(
        writes_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    expected = run_sql(
        odd_dir, get_sql_definition(daily_intake.stream_daily_intake)
    ).fetchall()
    assert_same_rows(daily_intake.read_daily_intake(spark, str(tmp_path)), expected)


def test_null_key_writes_are_quarantined_once(spark, odd_dir, tmp_path):
    report_upsert.stream_report_upsert(spark, odd_dir, str(tmp_path))
    quarantine_df = KeyedTable(spark, f"{tmp_path}/quarantine", ["write_id"]).read()
    assert_same_rows(quarantine_df.select("write_id"), get_null_key_write_ids(odd_dir))


def test_invalid_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    bodies = [
        ("reports", '{"_id": 1}'),
        ("reports", '{"_id"'),
        ("metrics", None),
        ("log", "x"),
    ]
    lines = [
        {"line_id": n, "collection": c, "body": b} for n, (c, b) in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path / "data", json_export=lines)
    assert (
        project_assembly.stream_project_assembly(spark, data_dir, str(tmp_path)).count()
        == 1
    )
    quarantine_df = KeyedTable(spark, f"{tmp_path}/quarantine", ["line_id"]).read()
    assert_same_rows(quarantine_df, [(1, "invalid_json"), (2, "empty")])


def test_refresh_picks_up_remaining_writes_of_partially_merged_day(spark, tmp_path):
    tables = make_edge_case_tables()
    cutoff = datetime(2024, 3, 10, 3)
    writes = tables.pop("report_writes")
    early_writes = [write for write in writes if write["received_at"] < cutoff]
    data_dir = write_tables(tmp_path / "data", report_writes=early_writes, **tables)
    first_run_rows = incremental_prevalence_refresh(
        spark, data_dir, str(tmp_path)
    ).collect()

    write_tables(tmp_path / "data", report_writes=writes, **tables)
    full_refresh_rows = run_sql(
        data_dir, get_sql_definition(incremental_prevalence_refresh)
    ).fetchall()
    assert not set(first_run_rows) <= set(full_refresh_rows)
    later_rows = [row for row in full_refresh_rows if row[0] > cutoff.date()]
    assert_same_rows(
        incremental_prevalence_refresh(spark, data_dir, str(tmp_path)),
        first_run_rows + later_rows,
    )


@pytest.mark.parametrize("stopped_at", ["history", "reports"])
def test_refresh_processes_each_day_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, stopped_at
):
    def refresh(end_date=None):
        return incremental_prevalence_refresh(spark, odd_dir, str(tmp_path), end_date)

    expected = run_sql(
        odd_dir, get_sql_definition(incremental_prevalence_refresh)
    ).fetchall()
    cutoff = date(2024, 1, 1)
    assert_same_rows(refresh(cutoff), [row for row in expected if row[0] <= cutoff])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_next_write(patch, stopped_at)
        refresh(date(2024, 3, 10))
    assert_same_rows(refresh(), expected)

    fail_next_write(monkeypatch, stopped_at)
    assert_same_rows(refresh(), expected)
    quarantine_df = KeyedTable(spark, f"{tmp_path}/quarantine", ["write_id"]).read()
    assert_same_rows(quarantine_df.select("write_id"), get_null_key_write_ids(odd_dir))
