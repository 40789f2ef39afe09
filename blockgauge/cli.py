"""The command line: run the study, repair or merge a dump, or run any job on a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from blockgauge.catalog import SMELL_ALIASES
from blockgauge.corpus import CLONE_FIELDS, StudyRules, load_corpus
from blockgauge.plans.dump_merge import merge_dump
from blockgauge.plans.dump_repair import repair_dump
from blockgauge.plans.replication import run_replication
from blockgauge.plans.study import run_bson_study, run_json_study, run_study
from blockgauge.registry import discover_jobs
from blockgauge.schemas import TABLE_SCHEMAS
from blockgauge.session import build_session
from blockgauge.sources.tables import FORMAT_OPTIONS, publish


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job)}")
        return
    for table in arguments.run(spark or build_session(), arguments):
        print(f"{arguments.output.rstrip('/')}/{table}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> list[str]:
    job = discover_jobs()[arguments.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data,
        **({"output_dir": arguments.output} if takes_output_dir else {}),
    )
    publish(result, arguments.output, "result", arguments.format)
    return ["result"]


def _run_repair(spark: SparkSession, arguments: argparse.Namespace) -> list[str]:
    options = dict(arguments.read_option), dict(arguments.write_option)
    documents = repair_dump(spark, arguments.files, arguments.output, *options)
    publish(documents, arguments.output, "result")
    return ["dump", "quarantine", "result"]


def _run_merge(spark: SparkSession, arguments: argparse.Namespace) -> list[str]:
    patterns = dict(arguments.files)
    target = (arguments.target, arguments.database)
    options = dict(arguments.read_option), dict(arguments.write_option)
    counts = merge_dump(spark, patterns, *target, arguments.output, *options)
    publish(counts, arguments.output, "result")
    return [*(f"{collection}_quarantine" for collection in patterns), "result"]


def _run_study(spark: SparkSession, arguments: argparse.Namespace) -> list[str]:
    rules = StudyRules(
        aliases={} if arguments.no_aliases else SMELL_ALIASES,
        clone_scope=arguments.clone_scope,
        close_size_gap=arguments.close_size_gap,
        resolution=None if arguments.exact_weights else StudyRules.resolution,
    )
    common_args = arguments.samples, arguments.output, rules
    if arguments.command == "study":
        options = dict(arguments.option)
        return list(
            run_study(
                spark, arguments.source, arguments.database, *common_args, options
            )
        )
    if arguments.command == "study-bson":
        return list(run_bson_study(spark, arguments.dump, *common_args))
    export_df = spark.read.schema(TABLE_SCHEMAS["json_export"]).parquet(
        arguments.export
    )
    if arguments.command == "study-json":
        return list(run_json_study(export_df, *common_args))
    baseline_corpus = load_corpus(spark, arguments.data, rules)
    return list(
        run_replication(baseline_corpus, export_df, arguments.samples, arguments.output)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blockgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    study = _add_study_parser(
        subparsers, "study", "publish the 13 reports on a database"
    )
    study.add_argument(
        "--source", required=True, help="the database's URI, or a folder as host"
    )
    study.add_argument("--database", required=True, help="the database's name")
    _add_pair_option(study, "--option", "a reader option")
    study_json = _add_study_parser(
        subparsers, "study-json", "publish the findings on a JSON export"
    )
    study_json.add_argument(
        "--export", required=True, help="a table of line_id, collection, body"
    )
    study_bson = _add_study_parser(
        subparsers, "study-bson", "publish the findings on a BSON dump"
    )
    study_bson.add_argument("--dump", required=True, help="the dump folder")
    replicate = _add_study_parser(
        subparsers, "replicate", "compare a second crawl with the first"
    )
    replicate.add_argument(
        "--data", required=True, help="the first crawl's data folder"
    )
    replicate.add_argument(
        "--export", required=True, help="the second crawl's JSON export"
    )

    repair = _add_dump_parser(
        subparsers, "repair-bson", "rewrite a damaged dump", _run_repair
    )
    repair.add_argument(
        "--files", required=True, help="a path pattern of the dump's files"
    )
    merge = _add_dump_parser(
        subparsers, "merge-bson", "merge a dump into a database", _run_merge
    )
    merge.add_argument(
        "--target", required=True, help="the database's URI, or a folder as host"
    )
    merge.add_argument("--database", required=True, help="the database's name")
    _add_pair_option(
        merge,
        "--files",
        "a collection's files",
        ("COLLECTION", "PATTERN"),
        required=True,
    )

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="a name from 'jobs'"
    )
    run.add_argument("--data", required=True, help="the folder of Parquet tables")
    run.add_argument("--output", required=True, help="the folder for this job's tables")
    run.add_argument("--format", choices=list(FORMAT_OPTIONS), default="parquet")
    run.set_defaults(run=_run_job)
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _add_pair_option(
    parser: argparse.ArgumentParser,
    flag: str,
    help_text: str,
    metavar: tuple[str, str] = ("KEY", "VALUE"),
    required: bool = False,
) -> None:
    parser.add_argument(
        flag,
        action="append",
        nargs=2,
        default=[],
        required=required,
        metavar=metavar,
        help=f"{help_text}; may be repeated",
    )


def _add_dump_parser(
    subparsers, name: str, help_text: str, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=help_text)
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--output", required=True, help="the folder for results and quarantine"
    )
    _add_pair_option(parser, "--read-option", "a reader option, such as split_bytes")
    _add_pair_option(parser, "--write-option", "a writer option")
    return parser


def _add_study_parser(subparsers, name: str, help_text: str) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=help_text)
    parser.set_defaults(run=_run_study)
    parser.add_argument(
        "--samples", required=True, help="folder of reports.json and metrics.json"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the report tables"
    )
    parser.add_argument(
        "--clone-scope",
        choices=list(CLONE_FIELDS),
        default="all",
        help="the clones that count",
    )
    flags = {
        "--close-size-gap": "make a project of exactly 300 blocks medium, not large",
        "--exact-weights": "weigh by blocks, not by millionths of the cohort",
        "--no-aliases": "name every smell by its report field",
    }
    for flag, flag_help in flags.items():
        parser.add_argument(flag, action="store_true", help=flag_help)
    return parser
