from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from blockgauge.plans.prevalence import publish_prevalence_report
from blockgauge.schemas import LONG, TEXT, struct
from blockgauge.sources.keyed_table import KeyedTable
from blockgauge.sources.tables import FORMAT_OPTIONS, publish
from blockgauge.storage import SharedPath, get_shared_folder, staged
from tests.support import assert_same_rows

NOTES_SCHEMA = struct(key=LONG, text=TEXT)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staged_tables_use_shared_folder_and_are_cleaned_up(spark):
    with staged(spark.range(5)) as staged_df:
        file_path = staged_df.inputFiles()[0]
        assert staged_df.count() == 5
    assert get_shared_folder(spark).removeprefix("file:") in file_path
    assert not SharedPath(spark, file_path).exists()


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_published_tables_round_trip(spark, tmp_path, file_format):
    rows = [(1, None), (2, ""), (3, ' "a", b\nc\\ '), (None, "\U0001f3ae")]
    publish(spark.range(50), str(tmp_path), "table", file_format)
    table = publish(
        spark.createDataFrame(rows, NOTES_SCHEMA), str(tmp_path), "table", file_format
    )
    assert_same_rows(table, rows)


def test_failed_publish_preserves_existing_table(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "table")
    failing_df = spark.range(8).selectExpr("1 div (id - 7) AS id").coalesce(1)
    with pytest.raises(PySparkException):
        publish(failing_df, str(tmp_path), "table")
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_publish_fully_overwrites_previous_report(spark, odd_dir, empty_dir, tmp_path):
    publish_prevalence_report(spark, odd_dir, str(tmp_path))
    rows = publish_prevalence_report(spark, empty_dir, str(tmp_path)).collect()
    assert [row[2:] for row in rows] == [(0, None)] * 39
    header = next(Path(tmp_path, "csv").glob("*.csv")).read_text().splitlines()[0]
    assert header == "smell,projects_with,freq_text"


def test_keyed_table_preserves_upsert_history_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], NOTES_SCHEMA, compact_after=2)
    states = [{}]
    for version in range(6):
        updates = {0: f"v{version}", version + 1: "new", version // 2 + 1: None}
        table.upsert(spark.createDataFrame(updates.items(), NOTES_SCHEMA))
        states.append(states[-1] | updates)
    assert_same_rows(table.read(), states[-1].items())
    for version, state in enumerate(states):
        assert_same_rows(table.read(before=version), state.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_keyed_table_ignores_uncommitted_and_duplicate_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], NOTES_SCHEMA)

    def upsert_and_read(text, version):
        table.upsert(spark.createDataFrame([(1, text)], NOTES_SCHEMA), version)
        return table.read().first().text

    assert upsert_and_read("first", 3) == "first"
    assert upsert_and_read("repeated", 3) == "first"
    upsert_and_read("unfinished", 4)
    (tmp_path / "changes" / "_version=4" / "_SUCCESS").unlink()
    assert (table.last_version(), table.read().first().text) == (3, "first")
    assert upsert_and_read("second", 4) == "second"
