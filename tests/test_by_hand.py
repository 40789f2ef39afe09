"""Test jobs against hand-computed results for seven projects and four later report writes.

Projects 1 to 4 are originals, and projects 1 and 2 form the cohort. The originals' values are
0, 2, 4 and null for UV; 1, 0, 1 and 0 for US; and 0.02, 0.04, 0.1 and 0 for DC. All three
percentile thresholds equal 2 for UV, 1 for US and 0.04 for DC.
"""

import json
from datetime import date, datetime

import pytest

from blockgauge.registry import discover_jobs
from blockgauge.schemas import FINDING_SCHEMAS
from tests.support import assert_same_rows, write_tables

# id, creator, original, month, lengths, purities, variables, UV, US, DC (count, same, inter, group)
PROJECTS = [
    (1, "ann", 1, 1, [20, 80], [1.0, 0.5], 1, 0, 1, (2, 2, 0, 3.0)),
    (2, "ann", 2, 2, [200], [0.25], 2, 2, 0, (8, 2, 4, 2.0)),
    (3, "bob", 3, 2, [50], [], 0, 4, 1, (5, 0, 5, None)),
    (4, "bob", 4, 5, [400], [0.25, 1.0], 1, None, 0, (0, 0, 0, None)),
    (5, "bob", 1, 6, [100], [], 1, 1, 1, (0, 0, 0, None)),
    (6, "ann", 5, 7, [100], [], 0, 1, 3, (0, 0, 0, None)),
]
CLONE_FIELDS = ("count", "sameSpriteClone", "interSpriteClone", "groupSize")

# write id, project id, day analyzed, day received (both in February), UV. Write 1 is duplicated.
WRITES = [
    (1, 1, 2, 2, 3),
    (1, 1, 2, 2, 3),
    (2, 1, 1, 3, 5),
    (3, 3, 2, 3, 0),
    (4, None, 2, 2, 1),
]

ALL = "true"
UV = "smell = 'UV'"
DC = "smell = 'DC'"

# Job name -> (filter predicate, columns to select, expected rows).
EXPECTED_RESULTS = {
    "analysis_table": (
        "project_id IN (2, 5, 7)",
        "*",
        [
            (2, "ann", 1, 200.0, 21, 4, "small", 3, True, "original"),
            (5, "bob", 1, 100.0, 7, 0, "small", 1, True, "remix"),
        ],
    ),
    "prepare_corpus": (
        "mastery_level = 3",
        "*",
        [("original", 3, 2, 2), ("remix", 3, 1, 1)],
    ),
    "population_funnel": (
        "projects > 0",
        "stage projects reached",
        [
            ("no_report", 1, 7),
            ("remix", 2, 6),
            ("not_proficient", 2, 4),
            ("cohort", 2, 2),
        ],
    ),
    "normalized_smells": (
        "project_id IN (2, 4)",
        "dc dv uv dc_inter",
        [(0.04, 0.0, 2, 0.02), (0.0, 0.0, None, 0.0)],
    ),
    "family_smell_values": (
        "project_id > 2 AND family = 'dead_code'",
        "project_id smell value",
        [(3, "UV", 4.0), (3, "US", 1.0), (4, "US", 0.0)],
    ),
    "distinct_smell_count": (
        ALL,
        "project_id dc us uv bvs distinct_smells",
        [
            (1, 1, 1, 0, 0, 2),
            (2, 1, 0, 1, 0, 2),
            (3, 1, 1, 1, 0, 3),
            (4, 0, 0, 0, 0, 0),
        ],
    ),
    "applicable_smell_prevalence": (
        ALL,
        "*",
        [("UV", 4, 2, 50.0), ("BVS", 4, 0, 0.0), ("UCB", 0, 0, None)],
    ),
    "remix_smell_prevalence": (
        UV,
        "*",
        [("UV", "original", 4, 2, 50.0, 2.0), ("UV", "remix", 2, 2, 100.0, 1.0)],
    ),
    "monthly_smell_trend": (
        UV,
        "month(shared_month) projects freq_pct trailing_pct",
        [(1, 1, 0.0, 0.0), (2, 2, 100.0, 200 / 3), (5, 1, 0.0, 0.0)],
    ),
    "smell_detail_breakdown": (
        DC,
        "detail projects instances value",
        [
            ("groupSize", 2, 10, 2.2),
            ("instanceSize", 0, 0, None),
            ("interSpriteClone", 3, 15, 9 / 15),
            ("sameSpriteClone", 3, 15, 4 / 15),
        ],
    ),
    "weighted_histogram": (
        UV,
        "*",
        [("UV", 1, 0.0, 1, 1 / 3, 1 / 3), ("UV", 2, 2.0, 1, 2 / 3, 1.0)],
    ),
    "exact_weight_thresholds": (
        "smell IN ('US', 'UN')",
        "*",
        [("US", 300, 1.0, 1.0, 1.0), ("UN", 0, None, None, None)],
    ),
    "thresholds_by_mastery": (
        DC,
        "*",
        [(1, "DC", 0.0, 0.0, 0.1), (3, "DC", 0.04, 0.04, 0.04)],
    ),
    "same_sprite_clone_study": (
        ALL,
        "scope projects_with mean_value p70 pct_90",
        [
            ("all", 3, 0.04, 0.04, 25.0),
            ("same_sprite", 2, 0.0075, 0.02, 0.0),
            ("inter_sprite", 2, 0.03, 0.02, 25.0),
        ],
    ),
    "project_risk_profile": (
        "project_id > 2",
        "*",
        [(3, 2, 2, 2, "DC,UV"), (4, 0, 0, 0, "")],
    ),
    "risk_by_segment": (
        UV,
        "*",
        [("UV", "small", 3, 0, 2, 300.0, 1.0), ("UV", "small", 1, 3, 1, 50.0, 1.0)],
    ),
    "remix_rate_by_risk": (
        UV,
        "*",
        [("UV", 0, 2, 1, 1, 50.0), ("UV", 3, 1, 0, 0, 0.0)],
    ),
    "project_percentile_ranks": (
        UV,
        "project_id rank_pct",
        [(1, 0.0), (2, 100 / 3), (3, 100.0)],
    ),
    "worst_projects_per_smell": (
        UV,
        "place project_id value",
        [(1, 3, 4.0), (2, 2, 2.0)],
    ),
    "clone_scope_means": (
        ALL,
        "*",
        [
            ("small", 3, 2, 0.03, 0.01),
            ("small", 1, 1, 0.1, 0.1),
            ("medium", 1, 1, 0.0, 0.0),
        ],
    ),
    "purity_means": (
        ALL,
        "*",
        [("small", 3, 2, 0.5), ("small", 1, 1, None), ("medium", 1, 1, 0.625)],
    ),
    "segment_cube": (
        f"{UV} AND mastery_level = 'all'",
        "size_level projects measured mean_value stddev_value",
        [
            ("small", 3, 3, 2.0, 2.0),
            ("medium", 1, 0, None, None),
            ("all", 4, 3, 2.0, 2.0),
        ],
    ),
    "script_length_histogram": (
        ALL,
        "mastery_level blocks cumulative_share",
        [(3, 20, 1 / 3), (3, 80, 2 / 3), (3, 200, 1.0), (1, 50, 0.5), (1, 400, 1.0)],
    ),
    "long_script_projects": (
        ALL,
        "*",
        [(2, 1, 1, 200, 200, 176.0), (4, 1, 1, 400, 400, 176.0)],
    ),
    "impure_script_projects": (
        ALL,
        "*",
        [(2, 1, 1, 0.25, 0.35), (4, 2, 1, 0.25, 0.35)],
    ),
    "creator_scorecard": (
        ALL,
        "*",
        [
            ("ann", 3, 3, 2, 1, 400.0, 17, 4.25, "DC"),
            ("bob", 1, 3, 2, 1, 550.0, 12, 24 / 11, "US"),
        ],
    ),
    "creator_balanced_prevalence": (DC, "*", [("DC", 2, 2, 75.0, 75.0)]),
    "creator_learning_curve": (ALL, "*", [(1, 2, 2, 75.0, 2.5), (2, 2, 2, 300.0, 1.0)]),
    "remix_lineage": (
        "project_id > 3",
        "*",
        [
            (4, "rooted", 4, 0),
            (5, "rooted", 1, 1),
            (6, "rooted", 1, 2),
            (7, "lost", 7, 0),
        ],
    ),
    "remix_family_summary": (ALL, "*", [(1, 2, 2, 2, 2, 2.0, 0)]),
    "smell_origin_trace": (ALL, "*", [("US", 1, 2, 1, 2), ("UV", 5, 1, 1, 1)]),
    "remix_smell_change": (
        f"{UV} OR {DC}",
        "*",
        [("UV", 2, 1, 0, 1, 1, 0, 0.5), ("DC", 2, 0, 1, 1, 0, 1, -1.0)],
    ),
    "smell_cooccurrence": (
        "smell_b = 'US' AND with_both > 0 OR smell_a = 'US'",
        "*",
        [("DC", "US", 3, 2, 2, 4 / 3, 2 / 3), ("US", "UV", 2, 2, 1, 1.0, 1 / 3)],
    ),
    "frequent_smell_sets": (
        "set_size > 1",
        "smells support",
        [("DC,US", 0.5), ("DC,UV", 0.5), ("US,UV", 0.25), ("DC,US,UV", 0.25)],
    ),
    "smell_size_correlation": (UV, "*", [("UV", 3, -0.5, -(0.75**0.5))]),
    "mastery_effect_size": (
        "smell IN ('US', 'UV')",
        "*",
        [("US", "small", 1, 2, -0.5), ("UV", "small", 1, 2, -1.0)],
    ),
    "collection_link_audit": (
        ALL,
        "*",
        [
            (7, "no_report"),
            (7, "no_metrics"),
            (7, "unknown_creator"),
            (7, "unknown_original"),
            (8, "orphan_report"),
        ],
    ),
    "report_consistency_audit": (ALL, "*", [(2, "dc", 8.0, 6.0)]),
    "collection_scan": (
        "project_id > 5",
        "creator original",
        [("ann", 5), ("eve", 99)],
    ),
    "collection_scan_keyed": ("doc_key = 1", "*", [(1, 1, 2, 100.0, [20, 80], 1)]),
    "collection_sink": (
        "write_id IN (1, 4)",
        "distinct_ids project_id",
        [(2, 1), (1, None)],
    ),
    "collection_sink_keyed": (
        "project_id < 4",
        "project_id write_id outcome uv_count us_count",
        [
            (1, 1, "replaced", 3, None),
            (2, None, "kept", 2, 0),
            (3, 3, "replaced", 0, None),
        ],
    ),
    "reanalysis_changes": (
        UV,
        "*",
        [(2, "UV", 1, None, 0, 5), (1, "UV", 1, 2, 5, 3), (3, "UV", 3, None, 4, 0)],
    ),
    "incremental_prevalence_refresh": (
        UV,
        "*",
        [(date(2024, 2, 2), "UV", 4, 3), (date(2024, 2, 3), "UV", 4, 2)],
    ),
    "stream_report_upsert": (ALL, "write_id writes uv_count", [(1, 2, 3), (3, 1, 0)]),
    "stream_segment_means": (
        UV,
        "*",
        [("UV", "small", 3, 2, 2.5), ("UV", "small", 1, 1, 0.0)],
    ),
    "stream_risk_alerts": (ALL, "*", [(1, "UV", 1, 3.0, 2.0), (2, "UV", 1, 5.0, 2.0)]),
    "stream_daily_intake": (
        ALL,
        "*",
        [(date(2024, 2, 1), 1, 1, 0, 1, 1), (date(2024, 2, 2), 3, 2, 1, 1, 2)],
    ),
    "stream_project_assembly": (
        "project_id IN (3, 7, 8)",
        "*",
        [
            (3, True, True, True, "bob", 3, 50.0, 3),
            (7, True, False, False, "eve", 99, None, None),
            (8, False, True, False, None, None, None, 0),
        ],
    ),
    "conform_reports": (
        "project_id = 2",
        "dc_count dc_group_size uw_count",
        [(8, 2.0, None)],
    ),
    "conform_metrics": (
        "project_id = 1",
        "ps_bloc so_purity_vals",
        [(100.0, [1.0, 0.5])],
    ),
    "smell_study_from_json": (DC, "freq_pct p90 pct_90", [(75.0, 0.04, 25.0)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    metadata = [{"_id": 7, "creator": "eve", "original": 99}]
    reports = [{"_id": 8}]
    metrics = []
    for (
        key,
        creator,
        original,
        month,
        lengths,
        purities,
        variables,
        uv,
        us,
        clones,
    ) in PROJECTS:
        shared_at = datetime(2023, month, 9)
        metadata.append(
            {
                "_id": key,
                "creator": creator,
                "original": original,
                "shared_at": shared_at,
            }
        )
        clone_stats = dict(zip(CLONE_FIELDS, clones))
        reports.append(
            {"_id": key, "UV": {"count": uv}, "US": {"count": us}, "DC": clone_stats}
        )
        size = {"script": len(lengths), "bloc": sum(lengths), "blocPerScript": lengths}
        mean_purity = sum(purities) / len(purities) if purities else None
        purity = {"avg": mean_purity, "purity_vals": purities}
        metrics.append(
            {"_id": key, "PE": {"varCount": variables}, "PS": size, "SO": purity}
        )
    creators = [
        {"_id": "ann", "mastery": {"total": 21}},
        {"_id": "bob", "mastery": {"total": 7}},
    ]
    collections = dict(
        metadata=metadata, reports=reports, metrics=metrics, creators=creators
    )
    exported = [
        (name, document) for name, rows in collections.items() for document in rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        project_metadata=metadata,
        smell_reports=reports,
        project_metrics=metrics,
        creators=creators,
        json_export=[
            {
                "line_id": n,
                "collection": name,
                "body": json.dumps(document, default=str),
            }
            for n, (name, document) in enumerate(exported)
        ],
        report_writes=[
            {
                "write_id": write_id,
                "project_id": project_id,
                "analyzed_at": datetime(2024, 2, analyzed_day),
                "received_at": datetime(2024, 2, received_day),
                "UV": {"count": uv},
            }
            for write_id, project_id, analyzed_day, received_day, uv in WRITES
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, folder, name):
    predicate, columns, expected = EXPECTED_RESULTS[name]
    result_df = discover_jobs()[name](spark, folder)
    assert_same_rows(result_df.filter(predicate).selectExpr(*columns.split()), expected)


@pytest.mark.parametrize(
    ("family", "means"),
    {
        "dead_code": {"us": 11, "uv": 12, "ucb": 9},
        "duplication": {"dc": 0.2, "dv": 0.3, "hcms": 5},
        "readability": {"tls": 0.6, "un": 10, "tfgs": 0.4},
        "complexity": {"bcw": 13, "ubc": 7, "bvs": 1},
    }.items(),
)
def test_family_means_use_correct_fields_and_units(spark, tmp_path, family, means):
    # Assign counts 1 to 13 to the fields BVS to UW, in alphabetical order.
    report = {field: {"count": n} for n, field in enumerate(sorted(FINDING_SCHEMAS), 1)}
    data_dir = write_tables(
        tmp_path,
        project_metadata=[{"_id": 1, "creator": "c", "original": 1}],
        smell_reports=[{"_id": 1, **report}],
        project_metrics=[{"_id": 1, "PS": {"script": 1, "bloc": 10}}],
        creators=[{"_id": "c", "mastery": {"total": 8}}],
    )
    (row,) = discover_jobs()[f"{family}_means"](spark, data_dir).collect()
    assert row.asDict() == {
        "size_level": "small",
        "mastery_level": 2,
        "projects": 1,
        **means,
    }
