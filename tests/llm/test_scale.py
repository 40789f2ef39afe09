"""Tests that query plans for large corpora return the same results as those for small corpora."""

from collections import Counter

import pytest
from pyspark import TaskContext

from blockgauge.llm import (
    components,
    jaccard,
    passage_dedup,
    quality,
    rows,
    shingles,
    warc,
)
from blockgauge.llm.mixing import source_mix
from blockgauge.llm.tables import read_documents
from blockgauge.operators import joins
from blockgauge.session import using_settings


def good_documents(spark, data_dir):
    return quality.drop_low_quality(read_documents(spark, data_dir))


def distinct_documents(spark, data_dir):
    return jaccard.drop_near_duplicates(read_documents(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        good_documents,
        distinct_documents,
        source_mix,
        passage_dedup.deduplicated_passages,
        warc.archived_pages,
    ],
)
def test_shuffle_and_salted_joins_match_broadcast_joins(
    spark, typical_dir, monkeypatch, job
):
    expected = Counter(map(repr, job(spark, typical_dir).collect()))
    for module in (joins, rows, jaccard):
        monkeypatch.setattr(module, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(components.connected_components, "__defaults__", (10,))
    monkeypatch.setattr(joins, "HOT_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_SAMPLE", 0.9)
    monkeypatch.setattr(rows, "KEY_ROWS", 5)
    monkeypatch.setattr(shingles, "MOST_MESSAGES", 2)
    monkeypatch.setattr(shingles, "groups_needed", lambda *_: 4)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert Counter(map(repr, job(spark, typical_dir).collect())) == expected


def test_task_count_scales_with_group_count(spark, monkeypatch):
    monkeypatch.setattr(rows, "TASK_GROUPS", 2)
    grouped = rows.group_by_partition_id(
        spark.range(20).selectExpr("int(id) AS number"), "number", 20
    )

    def assign_partition_id(pdf):
        return pdf.assign(number=TaskContext.get().partitionId())

    groups_per_task = Counter(
        row.number
        for row in grouped.applyInPandas(assign_partition_id, "number int").collect()
    )
    assert groups_per_task == dict.fromkeys(range(10), 2)
