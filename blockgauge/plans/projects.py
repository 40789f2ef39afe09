"""Project-level tables for further analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, map_from_arrays

from blockgauge.corpus import (
    IS_ANALYZED,
    SEGMENT_COLUMNS,
    Corpus,
    load_corpus,
    save_corpus,
)
from blockgauge.functions.numbers import density
from blockgauge.operators.measures import unpivot_non_null_measures, add_share_of_total
from blockgauge.sources.tables import read_collections
from blockgauge.storage import materialize, resolve_output_folder


def classify_projects(corpus: Corpus) -> DataFrame:
    """Return every joined project with its segment levels, ``analyzed`` flag and ``origin``."""
    return corpus.joined.select(
        "project_id",
        "creator",
        "script",
        "bloc",
        "mastery_total",
        "dc_inter",
        *SEGMENT_COLUMNS,
        expr(f"({IS_ANALYZED}) IS TRUE AS analyzed"),
        "origin",
    )


def normalize_projects(corpus: Corpus) -> DataFrame:
    """Return every original with its normalized smell values and inter-sprite clone density."""
    return _lowercase_columns(
        corpus.originals.select(
            "project_id",
            "bloc",
            *SEGMENT_COLUMNS,
            *corpus.catalog.in_report_order().values(),
            density("dc_inter").alias("dc_inter"),
        )
    )


def unpivot_values_by_family(corpus: Corpus) -> DataFrame:
    """Return one row per original and non-null smell value, labelled with the smell's family."""
    values = unpivot_non_null_measures(corpus.normalized("project_id"), corpus.smells)
    family_map = map_from_arrays(
        lit(corpus.smells), lit([smell.family for smell in corpus.catalog])
    )
    return values.select(
        "project_id", "smell", family_map[col("smell")].alias("family"), "value"
    )


def compute_smell_flags(corpus: Corpus) -> DataFrame:
    """Return every original with a 0/1 flag per smell and their sum as ``distinct_smells``."""
    catalog = corpus.catalog.in_report_order()
    smell_count = catalog.kinds().alias("distinct_smells")
    return _lowercase_columns(
        corpus.originals.select("project_id", *catalog.flags(), smell_count)
    )


def compute_cohort_weights(corpus: Corpus) -> DataFrame:
    """Return every cohort project with its share of the cohort's blocks as ``per_total_bloc``."""
    sizes = materialize(corpus.cohort.select("project_id", "bloc"))
    return add_share_of_total(sizes, "bloc", "per_total_bloc")


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four collections into one row per project, with segment levels and population."""
    return classify_projects(load_corpus(spark, data_dir))


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the joined corpus as a data folder for later analyses and return its project counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    save_corpus(read_collections(spark, data_dir), output_dir)
    grouped = load_corpus(spark, output_dir).joined.groupBy("origin", "mastery_level")
    analyzed_count = count_if(expr(IS_ANALYZED))
    return grouped.agg(count("*").alias("projects"), analyzed_count.alias("analyzed"))


def normalized_smells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original's normalized values: densities for some smells, counts for the rest."""
    return normalize_projects(load_corpus(spark, data_dir))


def family_smell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the originals' smell values into rows labelled by smell family."""
    return unpivot_values_by_family(load_corpus(spark, data_dir))


def distinct_smell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which smells each original has and count its distinct smells."""
    return compute_smell_flags(load_corpus(spark, data_dir))


def size_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size weight of each project in the benchmark cohort."""
    return compute_cohort_weights(load_corpus(spark, data_dir))
