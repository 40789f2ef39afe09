"""Test query plans and the code paths that only run on large inputs."""

import re
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from blockgauge import StudyRules, load_corpus
from blockgauge.definitions import get_sql_definition
from blockgauge.operators import joins, ordered
from blockgauge.plans import prevalence, projects, risk, scripts, segments, thresholds
from blockgauge.registry import discover_jobs
from blockgauge.session import using_settings
from tests.support import assert_same_rows, run_sql

SKEWED_JOIN_JOBS = [
    "analysis_table",
    "population_funnel",
    "collection_link_audit",
    "remix_lineage",
    "remix_family_summary",
    "remix_smell_change",
    "smell_origin_trace",
    "smell_size_correlation",
    "stream_risk_alerts",
]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable size-based broadcasting and lower the hot-key threshold to ten rows."""
    for name, value in {"BROADCAST_ROWS": 0, "HOT_ROWS": 10, "HOT_SAMPLE": 0.9}.items():
        monkeypatch.setattr(joins, name, value)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(spark, typical_dir, capsys):
    def explain(analysis):
        analysis(load_corpus(spark, typical_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id < 5000 THEN 7 WHEN id < 7500 THEN null ELSE id END AS key"
    return spark.range(10_000).selectExpr("id", key_expr)


def largest_partition_share(df, *partition_cols) -> float:
    sizes = Counter(df.select(*partition_cols).collect()).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", SKEWED_JOIN_JOBS)
def test_salting_preserves_results(spark, odd_dir, as_if_large, name):
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, odd_dir), run_sql(odd_dir, get_sql_definition(job)).fetchall()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large, how):
    lookup = spark.range(9000).selectExpr("int(id) AS key", "-id AS label")
    joined = joins.join_many_to_one(skewed, lookup, ["key"], ["id"], how)
    assert_same_rows(joined, skewed.join(lookup, "key", how).collect())
    assert largest_partition_share(joined, spark_partition_id()) < 0.35


def test_range_partitioning_splits_skewed_group(skewed):
    assert (
        largest_partition_share(
            ordered._assign_range_partitions(skewed, ["key", "id"]),
            "key",
            ordered.PARTITION_ID_COLUMN,
        )
        < 0.35
    )


@pytest.mark.parametrize(
    "analysis",
    [
        prevalence.prevalence_report,
        prevalence.detail_breakdown,
        thresholds.estimated_thresholds,
        segments.cube_report,
        scripts.estimated_deciles,
        risk.worst_projects,
    ],
)
def test_analyses_scan_each_table_once_without_python_udfs(plan_of, analysis):
    plan = plan_of(analysis)
    assert plan.count("ReadSchema") == 4
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert "title" not in plan


def test_scans_use_nested_schema_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(lambda corpus: segments.build_family_report(corpus, "dead_code"))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "_id:bigint,creator:string,original:bigint",
        "_id:string,mastery:struct<total:bigint>",
        "_id:bigint,PS:struct<bloc:double,script:bigint>",
        "_id:bigint,UCB:struct<count:bigint>,US:struct<count:bigint>,UV:struct<count:bigint>",
    }
    for filter_args in ("PS.script,0", "PS.bloc,0.0", "mastery.total,0"):
        assert f"GreaterThan({filter_args})" in plan
    assert "groupSize" not in plan_of(prevalence.prevalence_report)


@pytest.mark.parametrize(
    "analysis",
    [
        thresholds.threshold_report,
        thresholds.thresholds_per_level,
        risk.findings,
        risk.risk_profiles,
        risk.percentile_ranks,
        scripts.projects_with_long_scripts,
    ],
)
def test_multi_pass_analyses_join_only_once(spark, plan_of, monkeypatch, analysis):
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    plans = plan_of(analysis)
    assert plans.count("ReadSchema") == 4
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)


def test_prepared_corpus_gives_same_results_without_joins(
    spark, odd_dir, tmp_path, capsys
):
    prepared_dir = str(tmp_path)
    projects.prepare_corpus(spark, odd_dir, prepared_dir)
    for name in ("dataset_summary", "remix_rate_by_risk", "smell_detail_breakdown"):
        job = discover_jobs()[name]
        assert_same_rows(
            job(spark, prepared_dir),
            run_sql(odd_dir, get_sql_definition(job)).fetchall(),
        )
    segments.dead_code_means(spark, prepared_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" not in plan and "EqualTo(origin,original)" in plan
    with pytest.raises(ValueError, match="already joined"):
        load_corpus(spark, prepared_dir, StudyRules(close_size_gap=True))


def test_prepared_corpus_in_source_directory_is_rejected(spark, odd_dir, tmp_path):
    source_dir = shutil.copytree(odd_dir, tmp_path / "data")
    with pytest.raises(ValueError, match="folder of its own"):
        projects.prepare_corpus(spark, str(source_dir), str(source_dir))
    (source_dir / "joined_projects.parquet").mkdir()
    with pytest.raises(ValueError, match="folder of its own"):
        load_corpus(spark, str(source_dir))


def test_is_broadcastable_compares_size_estimate_to_threshold(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        assert [
            joins._is_broadcastable(spark.range(10**n)) for n in (1, 4, 5, 18)
        ] == [1, 1, 0, 0]


def test_worst_projects_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(risk.worst_projects))
