"""Data-quality audits of the stored collections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from blockgauge.functions.numbers import is_finite
from blockgauge.operators.joins import join_many_to_one
from blockgauge.sources.tables import publish, read_collections, read_table

# Findings whose count should equal the sum of two component fields.
COUNT_COMPONENT_FIELDS = {
    "DC": ("sameSpriteClone", "interSpriteClone"),
    "DV": ("stringCount", "numberCount"),
    "UC": ("nonHatCount", "unMatchedMessageCount"),
    "UN": ("sprite", "message"),
}

# Array fields that should sum to a project's block count.
BLOCK_COUNT_ARRAYS = {
    "script_blocks": "PS.blocPerScript",
    "sprite_blocks": "PS.blocPerSprite",
}

# Conditions that detect missing and orphaned documents, based on which collections contain an id.
MISSING_DOCUMENT_CHECKS = {
    "no_report": "in_metadata AND NOT in_reports",
    "no_metrics": "in_metadata AND NOT in_metrics",
    "orphan_report": "in_reports AND NOT in_metadata",
    "orphan_metrics": "in_metrics AND NOT in_metadata",
}


def find_broken_references(
    metadata: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame
) -> DataFrame:
    """Return missing documents and dangling references, one row per ``project_id`` and ``problem``."""
    dfs_by_flag = {
        "in_metadata": metadata,
        "in_reports": reports,
        "in_metrics": metrics,
    }
    presence_dfs = (
        df.select(
            "_id", *(lit(flag == source_flag).alias(flag) for flag in dfs_by_flag)
        )
        for source_flag, df in dfs_by_flag.items()
    )
    checks_sql = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in MISSING_DOCUMENT_CHECKS.items()
    )
    missing_df = (
        reduce(DataFrame.union, presence_dfs)
        .groupBy("_id")
        .agg(*(bool_or(flag).alias(flag) for flag in dfs_by_flag))
        .selectExpr("_id AS project_id", f"explode(array({checks_sql})) AS problem")
        .filter("problem IS NOT NULL")
    )

    def find_dangling_references(
        projects_df: DataFrame, foreign_key: str, referenced_df: DataFrame
    ) -> DataFrame:
        keys_df = referenced_df.select(col("_id").alias(foreign_key))
        unmatched_df = join_many_to_one(
            projects_df, keys_df, [foreign_key], ["_id"], "left_anti"
        )
        return unmatched_df.select("_id", lit(f"unknown_{foreign_key}"))

    non_originals_df = metadata.filter("original IS DISTINCT FROM _id")
    return missing_df.union(
        find_dangling_references(metadata, "creator", creators)
    ).union(find_dangling_references(non_originals_df, "original", metadata))


def find_inconsistent_totals(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per project and ``rule`` whose ``stated`` and ``summed`` totals differ.

    A rule is skipped when the total or any of its components is unknown.
    """
    report_rules = {
        name.lower(): (
            f"{name}.count",
            f"cast({name}.{first} AS decimal(20)) + {name}.{second}",
        )
        for name, (first, second) in COUNT_COMPONENT_FIELDS.items()
    }
    metric_rules = {
        rule: ("PS.bloc", f"aggregate({array_col}, 0D, (total, part) -> total + part)")
        for rule, array_col in BLOCK_COUNT_ARRAYS.items()
    }
    valid_metrics_df = metrics.filter(is_finite("PS.bloc"))
    return _find_rule_violations(reports, report_rules).union(
        _find_rule_violations(valid_metrics_df, metric_rules)
    )


def _find_rule_violations(
    df: DataFrame, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', {stated}, {summed}" for rule, (stated, summed) in rules.items()
    )
    return (
        df.selectExpr(
            "_id", f"stack({len(rules)}, {stack_args}) AS (rule, stated, summed)"
        )
        .filter("stated <> summed")
        .selectExpr("_id AS project_id", "rule", "double(stated)", "double(summed)")
    )


def collection_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish referential integrity violations between the collections as a list to re-crawl."""
    violations_df = find_broken_references(**read_collections(spark, data_dir))
    return publish(violations_df, output_dir, "collection_link_audit")


def report_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that do not match the sum of their components, which suggests analyzer bugs."""
    return find_inconsistent_totals(
        read_table(spark, data_dir, "smell_reports"),
        read_table(spark, data_dir, "project_metrics"),
    )
