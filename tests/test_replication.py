"""Test the comparison of two small crawls against hand-computed results."""

import json

import pytest

from blockgauge import load_corpus
from blockgauge.cli import main
from blockgauge.plans.replication import compare_crawls
from blockgauge.schemas import COLLECTION_TABLES
from blockgauge.sources.samples import unpack_samples
from blockgauge.sources.tables import read_table
from tests.support import SMELLS, write_tables


def crawl(unused_variable_counts: list[int | None]) -> dict[str, list[dict]]:
    """Build a crawl of original projects with ten blocks each, all by one proficient creator."""
    ids = range(len(unused_variable_counts))
    return {
        "metadata": [{"_id": i, "creator": "ann", "original": i} for i in ids],
        "reports": [
            {"_id": i, "UV": {"count": n}} for i, n in enumerate(unused_variable_counts)
        ],
        "metrics": [{"_id": i, "PS": {"bloc": 10.0, "script": 1}} for i in ids],
        "creators": [{"_id": "ann", "mastery": {"total": 20}}],
    }


def test_first_crawl_thresholds_apply_to_both_crawls(spark, tmp_path):
    first = {
        COLLECTION_TABLES[name]: rows for name, rows in crawl([0, 1, 2, 3]).items()
    }
    second = [
        (name, row)
        for name, rows in crawl([0, 3, 3, 4, 5, None]).items()
        for row in rows
    ]
    export_lines = [
        {"line_id": n, "collection": name, "body": json.dumps(row)}
        for n, (name, row) in enumerate(second)
    ]
    data_dir = write_tables(tmp_path / "data", json_export=export_lines, **first)
    samples = unpack_samples(read_table(spark, data_dir, "format_samples"))
    input_args = ["--data", data_dir, "--export", f"{data_dir}/json_export.parquet"]
    main(
        ["replicate", *input_args, "--samples", samples, "--output", f"{tmp_path}/out"],
        spark,
    )

    published = spark.read.parquet(f"{tmp_path}/out/study_replication").collect()
    rows_by_smell = {row.smell: row[1:] for row in published}
    # The thresholds are 2, 3 and 3. At the value 2, the empirical CDFs are 3/4 and 1/5.
    assert rows_by_smell["UV"] == pytest.approx(
        (4, 5, 25, 0, 0, 80, 40, 40, 3 / 4 - 1 / 5)
    )
    # Null counts become 0 for density metrics but stay null for raw counts.
    assert rows_by_smell["DC"] == (4, 6, *7 * [0])
    assert rows_by_smell["US"] == (0, 0, *7 * [None])
    assert len(rows_by_smell) == 13


def test_identical_crawls_have_zero_max_gap(spark, odd_dir):
    corpus = load_corpus(spark, odd_dir)
    rows = compare_crawls(corpus, corpus).collect()
    # No project in this dataset has a BCW value.
    assert {row.smell: row.max_gap for row in rows} == dict.fromkeys(SMELLS, 0) | {
        "BCW": None
    }
    assert all(row.first_pct_80 == row.second_pct_80 for row in rows)
