"""End-to-end study pipelines, from a database, JSON export or BSON dump to published reports."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from blockgauge.catalog import SMELL_FAMILIES, Catalog
from blockgauge.corpus import (
    CLONE_FIELDS,
    IS_ORIGINAL,
    IS_PROFICIENT,
    SEGMENT_COLUMNS,
    Corpus,
    StudyRules,
)
from blockgauge.functions.names import prune_schema, quote_name
from blockgauge.plans import risk, scripts, segments, summary
from blockgauge.plans.thresholds import PERCENTILES
from blockgauge.schemas import COLLECTION_TABLES
from blockgauge.sources.bson_files import read_dump, unpacked_dump
from blockgauge.sources.database import Address, Options, read_collection
from blockgauge.sources.intake import Intake
from blockgauge.sources.json_lines import read_export
from blockgauge.sources.samples import (
    build_export_schemas,
    build_load_schemas,
    read_samples,
    unpack_samples,
)
from blockgauge.sources.tables import run_concurrently, publish, publish_all, read_table
from blockgauge.storage import materialize, resolve_output_folder, staged

# Reports that each scan the joined table separately.
REPORTS: dict[str, Callable[[Corpus], DataFrame]] = {
    "script_length_percentiles": scripts.length_cutoffs,
    "purity_percentiles": scripts.purity_cutoffs,
    "dataset_summary": summary.summarize,
}

# Reports projected from a single per-segment aggregation, which also gives the low-purity share.
SEGMENT_REPORTS = {
    **{
        f"{name}_means": [code.lower() for code in codes]
        for name, codes in SMELL_FAMILIES.items()
    },
    "clone_scope_means": ["dc", "dc_inter"],
    "purity_means": ["purity"],
}

# Reports projected from the per-smell findings.
FINDINGS_REPORTS = {
    "smell_prevalence": ["projects", "projects_with", "freq_pct"],
    "weighted_thresholds": [f"p{p}" for p in PERCENTILES],
    "risk_exceedance": risk.RISK_COLUMNS,
}

# Fields required to compute the findings. No other field of a raw export needs to be decoded.
FINDINGS_FIELDS = {
    "_id",
    "creator",
    "original",
    "total",
    "script",
    "bloc",
    *CLONE_FIELDS.values(),
}


def run_study(
    spark: SparkSession,
    host: str,
    database: str,
    sample_dir: str,
    output_dir: str,
    rules: StudyRules = StudyRules(),
    options: Options = None,
) -> dict[str, DataFrame]:
    """Publish the 13 reports for a database and return the tables keyed by name.

    ``host`` is the database host. Reports and metrics are read with schemas inferred from their
    samples, metadata and creators with their own schemas. If a collection or a smell of any family
    is missing, the run fails before anything is written.
    """
    schemas = build_load_schemas(read_samples(spark, sample_dir))
    Catalog.from_schema(schemas["reports"], rules.aliases).require(*SMELL_FAMILIES)
    collections = {
        name: read_collection(
            spark, Address(host, database, name), schemas.get(name), options
        )
        for name in COLLECTION_TABLES
    }
    with _materialized_corpus(Corpus.of(**collections, rules=rules)) as corpus:
        steps = {
            "findings": partial(_publish_findings, corpus, output_dir),
            "segments": partial(_publish_segments, corpus, output_dir),
        }
        steps |= {
            name: partial(_publish_report, corpus, output_dir, name) for name in REPORTS
        }
        tables = run_concurrently(spark, steps)
    return tables.pop("findings") | tables.pop("segments") | tables


def run_json_study(
    export_df: DataFrame,
    sample_dir: str,
    output_dir: str,
    rules: StudyRules = StudyRules(),
) -> dict[str, DataFrame]:
    """Publish prevalence, thresholds and risk from the latest valid documents of a JSON export."""
    intake = read_export(
        export_df, get_pruned_schemas(export_df.sparkSession, sample_dir)
    )
    return _run_intake_study(intake, output_dir, rules)


def run_bson_study(
    spark: SparkSession,
    dump_dir: str,
    sample_dir: str,
    output_dir: str,
    rules: StudyRules = StudyRules(),
) -> dict[str, DataFrame]:
    """Publish prevalence, thresholds and risk from the latest valid documents of a BSON dump."""
    intake = read_dump(spark, dump_dir, get_pruned_schemas(spark, sample_dir))
    return _run_intake_study(intake, output_dir, rules)


def get_pruned_schemas(spark: SparkSession, sample_dir: str) -> dict[str, StructType]:
    """Return the collection schemas of a raw export, pruned to the fields the findings need."""
    schemas = build_export_schemas(read_samples(spark, sample_dir))
    return {
        name: prune_schema(schema, FINDINGS_FIELDS) for name, schema in schemas.items()
    }


def build_intake_corpus(staged_intake: Intake, rules: StudyRules) -> Corpus:
    """Build a corpus from the latest valid documents among the staged records."""
    authorship_df = staged_intake.usable("metadata").select("document.creator")
    return Corpus.of(
        **staged_intake.latest_collections(), rules=rules, authorship=authorship_df
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric report values into ``report``, ``item``, ``measure``, ``value`` rows.

    The item is a smell, a segment such as ``small/2``, or ``all`` for a single-row report.
    """
    unpivoted_dfs = []
    for name, report_df in reports.items():
        key_columns = [
            column
            for column in ("smell", *SEGMENT_COLUMNS)
            if column in report_df.columns
        ]
        item_expr = (
            f"concat_ws('/', {', '.join(key_columns)})" if key_columns else "'all'"
        )
        stack_args = [
            f"'{field.name}', double({field.name})"
            for field in report_df.schema
            if isinstance(field.dataType, NumericType) and field.name not in key_columns
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value)"
        )
        unpivoted_dfs.append(
            report_df.selectExpr(
                f"'{name}' AS report", f"{item_expr} AS item", stack_expr
            )
        )
    return reduce(DataFrame.union, unpivoted_dfs)


@contextmanager
def _materialized_corpus(corpus: Corpus) -> Iterator[Corpus]:
    """Yield the corpus with its joined table pruned to the reports' columns and materialized."""
    in_cohort = f"{IS_ORIGINAL} AND {IS_PROFICIENT}"
    pruned_df = corpus.joined.selectExpr(
        *(
            "project_id",
            "creator",
            "origin",
            "mastery_total",
            "script",
            "bloc",
            "PE",
            "dc_inter",
        ),
        *SEGMENT_COLUMNS,
        *map(quote_name, corpus.smells),
        f"struct(PS.bloc, if({in_cohort}, PS.blocPerScript, null) AS blocPerScript) AS PS",
        f"struct(SO.avg, if({in_cohort}, SO.purity_vals, null) AS purity_vals) AS SO",
    )
    with staged(pruned_df) as joined_df:
        yield replace(corpus, joined=joined_df)


def _publish_report(corpus: Corpus, output_dir: str, name: str) -> DataFrame:
    return publish(REPORTS[name](corpus), output_dir, name)


def _publish_findings(corpus: Corpus, output_dir: str) -> dict[str, DataFrame]:
    findings_df = materialize(risk.findings(corpus))
    tables = {
        name: findings_df.select("smell", *FINDINGS_REPORTS[name])
        for name in FINDINGS_REPORTS
    }
    return publish_all(tables, output_dir)


def _publish_segments(corpus: Corpus, output_dir: str) -> dict[str, DataFrame]:
    overview_df = materialize(segments.build_segment_overview(corpus))
    tables = {"low_purity_share": scripts.aggregate_low_purity(overview_df)}
    for name, columns in SEGMENT_REPORTS.items():
        tables[name] = overview_df.select(*SEGMENT_COLUMNS, "projects", *columns)
    return publish_all(tables, output_dir)


def _run_intake_study(
    intake: Intake, output_dir: str, rules: StudyRules
) -> dict[str, DataFrame]:
    with intake.staged() as staged_intake:
        steps = {
            "findings": partial(
                _publish_findings, build_intake_corpus(staged_intake, rules), output_dir
            ),
            "quarantine": partial(
                publish, staged_intake.rejected(), output_dir, "quarantine"
            ),
        }
        return run_concurrently(staged_intake.records.sparkSession, steps)["findings"]


def _join_findings_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    joined_df = reduce(lambda left, right: left.join(right, "smell"), reports.values())
    return joined_df.drop(*(f"text_{p}" for p in PERCENTILES))


def smell_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the four collections and return all published values in long format."""
    sample_dir = unpack_samples(read_table(spark, data_dir, "format_samples"))
    address = Address.in_folder(data_dir, "metadata")
    output_dir = resolve_output_folder(spark, output_dir)
    return unpivot_reports(
        run_study(spark, address.host, address.database, sample_dir, output_dir)
    )


def smell_study_from_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the raw JSON export and return prevalence, thresholds and risk."""
    sample_dir = unpack_samples(read_table(spark, data_dir, "format_samples"))
    export_df = read_table(spark, data_dir, "json_export")
    return _join_findings_reports(
        run_json_study(export_df, sample_dir, resolve_output_folder(spark, output_dir))
    )


def smell_study_from_bson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the archived BSON dump and return prevalence, thresholds and risk."""
    sample_dir = unpack_samples(read_table(spark, data_dir, "format_samples"))
    output_dir = resolve_output_folder(spark, output_dir)
    with unpacked_dump(
        read_table(spark, data_dir, "bson_dumps"), COLLECTION_TABLES
    ) as dump_dir:
        return _join_findings_reports(
            run_bson_study(spark, dump_dir, sample_dir, output_dir)
        )
