"""Smell prevalence reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, month, trunc, year
from pyspark.sql.types import IntegralType

from blockgauge.corpus import HAS_CUSTOM_BLOCKS, HAS_VARIABLES, Corpus, load_corpus
from blockgauge.functions.names import quote_name, quote_text
from blockgauge.functions.numbers import percent, round_percent, format_percent
from blockgauge.operators.measures import unpivot_measures, compute_prevalence
from blockgauge.sources.tables import publish, publish_all_formats

# Filters for smells that only apply to projects with variables or custom blocks.
APPLICABILITY_FILTERS = {
    "UV": HAS_VARIABLES,
    "BVS": HAS_VARIABLES,
    "UCB": HAS_CUSTOM_BLOCKS,
}

# Detail fields that cover a subset of a smell's instances, mapped to that subset's count field.
DETAIL_WEIGHTS = {("DV", "stringLength"): "stringCount"}


def prevalence_report(corpus: Corpus) -> DataFrame:
    """Return the count and percentage (to two decimals) of originals with each smell."""
    counts = compute_prevalence(corpus.originals, corpus.smells)
    return counts.withColumn("freq_pct", round_percent("projects_with", "projects"))


def prevalence_where_applicable(corpus: Corpus) -> DataFrame:
    """Compute variable and custom-block smell prevalence in analyzed projects that use them."""
    agg_exprs = [
        f"struct(count_if({condition}) AS projects, "
        f"count_if({condition} AND {smell} > 0) AS projects_with) AS {smell}"
        for smell, condition in APPLICABILITY_FILTERS.items()
    ]
    counts = unpivot_measures(
        corpus.analyzed.selectExpr(*agg_exprs), list(APPLICABILITY_FILTERS)
    )
    return counts.select("smell", "value.*").withColumn(
        "freq_pct", percent("projects_with", "projects")
    )


def prevalence_by_origin(corpus: Corpus) -> DataFrame:
    """Compute the prevalence and mean value of each smell for originals and for remixes."""
    classified = corpus.analyzed.filter("original IS NOT NULL")
    projects = classified.select("origin", *corpus.catalog.values())
    return (
        unpivot_measures(projects, corpus.smells)
        .groupBy("smell", "origin")
        .agg(
            count("*").alias("projects"),
            expr("count_if(value > 0) AS projects_with"),
            percent("count_if(value > 0)", "count(*)").alias("freq_pct"),
            avg("value").alias("mean_value"),
        )
    )


def prevalence_by_month(corpus: Corpus, trailing_months: int = 3) -> DataFrame:
    """Compute prevalence in originals by month shared, and over a trailing window of months."""
    dated = corpus.originals.filter("shared_at IS NOT NULL").withColumn(
        "shared_month", trunc(col("shared_at").cast("date"), "month")
    )
    # Each window partition has only one row per calendar month.
    window = (
        Window.partitionBy("smell")
        .orderBy(year("shared_month") * 12 + month("shared_month"))
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_pct = (
        100 * F.sum("projects_with").over(window) / F.sum("projects").over(window)
    )
    return compute_prevalence(dated, corpus.smells, by=["shared_month"]).withColumns(
        {"freq_pct": percent("projects_with", "projects"), "trailing_pct": trailing_pct}
    )


def detail_breakdown(corpus: Corpus) -> DataFrame:
    """Return one row per report detail field, aggregated over originals with instances of it.

    An integer field is a subtotal of the count, so its ``value`` is its share of the instances.
    Any other field is a per-instance mean, so its ``value`` is the mean over all instances.
    """
    report_schema = corpus.joined.schema["report"].dataType
    row_exprs = []
    for smell in corpus.catalog:
        for detail in report_schema[smell.field].dataType:
            if detail.name == "count":
                continue
            field = quote_name("report", smell.field, detail.name)
            weight_field = DETAIL_WEIGHTS.get((smell.field, detail.name), "count")
            weight = quote_name("report", smell.field, weight_field)
            is_valid = f"abs(double({field})) < double('infinity') AND {weight} > 0"
            is_share = isinstance(detail.dataType, IntegralType)
            kind, amount = (
                ("share", field) if is_share else ("mean", f"{field} * {weight}")
            )
            instances = f"sum({weight}) FILTER (WHERE {is_valid})"
            total = f"sum(double({amount})) FILTER (WHERE {is_valid})"
            row_exprs.append(
                f"struct({quote_text(smell.code)} AS smell, {quote_text(detail.name)} AS detail, "
                f"'{kind}' AS kind, count_if({is_valid}) AS projects, "
                f"zeroifnull({instances}) AS instances, try_divide({total}, {instances}) AS value)"
            )
    return corpus.originals.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def smell_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the percentage of original projects that have each smell."""
    return publish(
        prevalence_report(load_corpus(spark, data_dir)), output_dir, "smell_prevalence"
    )


def publish_prevalence_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the prevalence report as Parquet, CSV and JSON, and return the written data."""
    report = prevalence_report(load_corpus(spark, data_dir)).select(
        "smell",
        "projects_with",
        format_percent("projects_with", "projects").alias("freq_text"),
    )
    return publish_all_formats(report, output_dir)


def applicable_smell_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure variable and custom-block smells only among the projects that could have them."""
    return prevalence_where_applicable(load_corpus(spark, data_dir))


def remix_smell_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remixes with originals to assess the effect of excluding remixes from the study."""
    return prevalence_by_origin(load_corpus(spark, data_dir))


def monthly_smell_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each smell's prevalence trend by the month in which originals were shared."""
    return prevalence_by_month(load_corpus(spark, data_dir))


def smell_detail_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break smells down by detail field, such as the share of duplicate values that are strings."""
    return detail_breakdown(load_corpus(spark, data_dir))
