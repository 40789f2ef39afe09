"""Test the analyses against hand-computed results for a twelve-project dataset."""

import pytest

from blockgauge import Corpus, StudyRules, load_corpus
from blockgauge.plans import (
    prevalence,
    projects,
    risk,
    scripts,
    segments,
    summary,
    thresholds,
)
from blockgauge.sources.tables import read_collections
from tests.support import assert_same_rows, write_tables

# Fields: id, creator, original id, variable count, custom block count, UV count,
# DC counts (same-sprite, inter-sprite), script lengths, purities.
# Creator ids encode the mastery score.
PROJECTS = [
    (1, "c21", 1, 2, 1, 0, (4, 1), [40, 60], [1.0, 0.5]),
    (2, "c15", 2, 0, 0, 1, None, [100, 200], [0.25]),
    (3, "c21", 3, 1, 0, 2, (4, 0), [400], [0.5]),
    (4, "c15", 4, None, 0, 5, (0, 0), [200], []),
    (5, "c14", 5, 3, 2, None, (50, 50), [1000], [0.25]),
    (6, "c7", 6, 0, 0, 9, (0, 0), [299], [1.0]),
    (7, "c21", 1, 1, 0, 1, (0, 0), [50], [1.0]),
    (8, "c21", None, 1, 0, 1, (0, 0), [50], [1.0]),
    (9, "c21", 9, 0, 0, 0, (0, 0), [], []),
    (10, "c0", 10, 1, 0, 1, (0, 0), [50], [1.0]),
    (11, "nobody", 11, 1, 0, 1, (0, 0), [50], [1.0]),
    (12, "c21", 12, 1, 0, 1, (0, 0), [50], [1.0]),
]
PROJECT_ID_WITHOUT_REPORT = 12


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    metadata, reports, metrics = [], [], []
    for (
        project_id,
        creator,
        original,
        var_count,
        custom_blocks,
        uv_count,
        clones,
        lengths,
        purities,
    ) in PROJECTS:
        metadata.append({"_id": project_id, "creator": creator, "original": original})
        metrics.append(
            {
                "_id": project_id,
                "PE": {"varCount": var_count, "customBlockCount": custom_blocks},
                "PS": {
                    "script": len(lengths),
                    "bloc": sum(lengths),
                    "blocPerScript": lengths,
                },
                "SO": {
                    "avg": sum(purities) / len(purities) if purities else None,
                    "purity_vals": purities,
                },
            }
        )
        dc_fields = ("count", "sameSpriteClone", "interSpriteClone")
        dc_counts = clones and dict(zip(dc_fields, (sum(clones), *clones)))
        if project_id != PROJECT_ID_WITHOUT_REPORT:
            findings = {
                "UV": {"count": uv_count},
                "DC": dc_counts,
                "LS": {"count": len(lengths)},
            }
            reports.append({"_id": project_id, **findings})
    return write_tables(
        tmp_path_factory.mktemp("example"),
        project_metadata=metadata,
        smell_reports=reports,
        project_metrics=metrics,
        creators=[
            {"_id": f"c{n}", "mastery": {"total": n}} for n in (21, 15, 14, 7, 0)
        ],
    )


@pytest.fixture(scope="module")
def corpus(spark, folder):
    return load_corpus(spark, folder)


def test_populations(corpus):
    def collect_ids(population):
        return sorted(
            row.project_id for row in population.select("project_id").collect()
        )

    assert collect_ids(corpus.joined) == list(range(1, 11))
    assert collect_ids(corpus.analyzed) == list(range(1, 9))
    assert collect_ids(corpus.originals) == list(range(1, 7))
    assert collect_ids(corpus.remixes) == [7]
    assert collect_ids(corpus.with_variables) == [1, 3, 5, 7, 8]
    assert collect_ids(corpus.cohort) == [1, 2, 3, 4]


def test_summary(corpus):
    expected = (12, 1, 8, 4, 6, 1, 4, 6, 2, 12.5, 75.0, 12.5, 75.0, 25.0)
    assert_same_rows(summary.summarize(corpus), [expected])


def test_prevalence_includes_null_counts_in_denominator(corpus):
    report = prevalence.prevalence_report(corpus).filter("smell IN ('UV', 'DC')")
    assert_same_rows(report, [("UV", 6, 4, 66.67), ("DC", 6, 3, 50.0)])


def test_weights_and_thresholds(corpus):
    weights = projects.compute_cohort_weights(corpus).drop("bloc")
    assert_same_rows(weights, [(1, 0.1), (2, 0.3), (3, 0.4), (4, 0.2)])
    report = thresholds.threshold_report(corpus).filter("smell IN ('UV', 'DC', 'US')")
    # Projects with UV <= 2 hold exactly 80% of the blocks, so the p80 threshold is the next value.
    expected = [
        ("UV", 2.0, 5.0, 5.0),
        ("DC", 0.01, 0.01, 0.05),
        ("US", None, None, None),
    ]
    assert_same_rows(report, expected)


def test_risk_counts_only_values_strictly_above_threshold(corpus):
    report = risk.findings(corpus).select(
        "smell", "measured", "text_70", "text_80", "text_90"
    )
    expected = [
        ("UV", 5, "40.00%", "20.00%", "20.00%"),
        ("DC", 6, "33.33%", "33.33%", "16.67%"),
        ("US", 0, None, None, None),
    ]
    assert_same_rows(report.filter("smell IN ('UV', 'DC', 'US')"), expected)


def test_means_by_segment(corpus):
    means = segments.build_family_report(corpus, "dead_code").select(
        "size_level", "mastery_level", "uv"
    )
    small_rows = [("small", 1, 9.0), ("small", 3, 2.5)]
    assert_same_rows(
        means, [*small_rows, ("medium", 3, 2.0), ("large", 2, None), ("large", 3, 1.0)]
    )


def test_script_cutoffs(corpus):
    assert_same_rows(scripts.length_cutoffs(corpus), [(6, 200.0, 200.0, 300.0)])
    assert_same_rows(scripts.purity_cutoffs(corpus), [(4, 0.325, 0.4, 0.475)])
    assert_same_rows(scripts.build_low_purity_report(corpus), [(6, 2, 100 / 3)])


@pytest.mark.parametrize(
    ("rules", "project", "column", "expected"),
    [
        (StudyRules(), 1, "DC", 0.05),
        (StudyRules(clone_scope="same_sprite"), 1, "DC", 0.04),
        (StudyRules(clone_scope="inter_sprite"), 2, "DC", 0.0),
        (StudyRules(), 2, "size_level", "large"),
        (StudyRules(close_size_gap=True), 2, "size_level", "medium"),
        (StudyRules(), 1, "TLS", 0.02),
        (StudyRules(aliases={}), 1, "LS", 2),
    ],
)
def test_study_rules_control_normalized_values(
    spark, folder, rules, project, column, expected
):
    normalized_df = load_corpus(spark, folder, rules).normalized(
        "project_id", "size_level"
    )
    assert normalized_df.filter(f"project_id = {project}").first()[column] == expected


def test_corpus_accepts_map_typed_mastery_and_extra_smell_columns(spark, folder):
    tables = read_collections(spark, folder)
    tables["creators"] = tables["creators"].selectExpr(
        "_id", "map('total', mastery.total) mastery"
    )
    tables["reports"] = tables["reports"].selectExpr(
        "*", "UV AS `new smell`", "1 AS version"
    )
    report = prevalence.prevalence_report(Corpus.of(**tables))
    assert report.count() == 14
    assert_same_rows(report.filter("smell = 'new smell'"), [("new smell", 6, 4, 66.67)])
