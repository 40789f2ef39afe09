"""Quality filters based on tokenizer fertility.

A published vocabulary splits ordinary text in a given language into tokens of predictable length
and diversity. All-caps text, markup, tables, mojibake and encoded data fall outside that band.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    percentile,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from blockgauge.llm.rows import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    only,
    row_key,
    drop_conflicting_columns,
)
from blockgauge.llm.tables import read_documents
from blockgauge.llm.text_measures import TEXT_METRICS_SCHEMA, TextMetricsCalculator
from blockgauge.llm.vocabularies import (
    make_worker_cached_loader,
    resolve_vocabulary_path,
)
from blockgauge.llm.words import SMALL_BATCH_CONF, sanitize_text, rebatch_by_size
from blockgauge.operators.joins import join_many_to_one
from blockgauge.session import using_settings
from blockgauge.storage import materialize

# Base rule thresholds: the minimum word count and the maximum percentage of repeated words.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# Minimum number of distinct texts for a language or script to get its own bands.
MIN_TEXTS_PER_BAND = 50

# A band extends this many interquartile ranges beyond the quartiles (Tukey's "far out" fences).
FENCE_MULTIPLIER = 3.0

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CONTENT_COLUMNS = ("text", "lang")


class BandRule(NamedTuple):
    """Minimum margins ``below`` and ``above`` a band's median, however low the variance is.

    ``default`` is the fallback range when both the language and script are too rare to have bands.
    """

    below: float
    above: float
    default: tuple[float, float]


BAND_RULES = {
    "chars_per_token": BandRule(below=0.3, above=1.0, default=(0.2, 8.0)),
    "byte_fallback_share": BandRule(below=1.0, above=0.1, default=(0.0, 1.0)),
    "token_entropy": BandRule(below=0.5, above=4.0, default=(2.0, 16.0)),
}


def evaluate_quality(
    docs: DataFrame, model_path: str | None = None, bands: DataFrame | None = None
) -> DataFrame:
    """Compute quality metrics over each full ``text`` and flag whether it is ``kept``.

    ``base_failed`` is true if a text has fewer than 50 words, or if over half of them are in
    repeated word trigrams. Otherwise the text is kept if its characters per token, byte-fallback
    share and token entropy are within the bands for its ``lang`` and script, falling back to those
    for its script alone. ``bands`` is the output of ``compute_fertility_bands`` and is computed
    from ``docs`` by default.

    Returns one row per input row: ``doc_id``, the counts, the pass/fail flags, the metrics, the
    ``band`` applied and the first ``reason`` for rejection. A null or empty text has no words and
    fails. A null language falls back to the script, a null id stays null, and duplicate rows get
    the same result. Band limits are inclusive. A text in which no word begins with a letter has no
    script and is rejected. Other columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, model_path, bands).select(
        "doc_id",
        *BASE_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "band",
        "n_tokens",
        *BAND_RULES,
    )


def drop_low_quality(
    docs: DataFrame, model_path: str | None = None, bands: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    docs = drop_conflicting_columns(docs, ["doc_id", *CONTENT_COLUMNS])
    rejected = (
        _apply_quality_rules(docs, model_path, bands)
        .where("NOT kept")
        .select(*ROW_KEY_COLUMNS)
        .distinct()
    )
    return join_on_row_key(docs, rejected, "left_anti", CONTENT_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, fertility metrics and pass/fail result for every document."""
    return evaluate_quality(read_documents(spark, data_dir))


def compute_text_metrics(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Compute each text's counts and fertility with a SentencePiece model, without a shuffle."""
    docs = only(docs, "doc_id", *CONTENT_COLUMNS)
    path = resolve_vocabulary_path(model_path, "piece_bpe_32k.model")
    get_calculator = make_worker_cached_loader(
        docs.sparkSession, path, TextMetricsCalculator
    )
    texts = docs.select(
        *row_key(CONTENT_COLUMNS), "doc_id", "lang", sanitize_text("text").alias("text")
    )
    schema = StructType(
        [*texts.drop("text").schema, *from_arrow_schema(TEXT_METRICS_SCHEMA)]
    )

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            *passthrough_cols, text = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *get_calculator().measure(text)], names=schema.names
            )

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return texts.mapInArrow(compute_batch_metrics, schema).withColumn(
        "base_failed", base_failed
    )


def compute_fertility_bands(metrics: DataFrame) -> DataFrame:
    """Compute each metric's ``low`` and ``high`` limits per ``band`` (script or ``script/lang``).

    Uses all texts that pass the base rules, counting duplicates once. Quartiles are exact over
    values rounded to two decimals, so each task reduces a language of any size to a small histogram.
    """
    distinct_metrics = (
        metrics.where("NOT base_failed")
        .select("script", "lang", *BAND_RULES)
        .distinct()
    )
    with_bands = distinct_metrics.withColumn(
        "band", explode(array_compact(array(*_candidate_band_names())))
    )
    quartiles = with_bands.groupBy("band").agg(
        count("*").alias("texts"),
        *(
            percentile(F.round(metric, 2), [0.25, 0.5, 0.75]).alias(metric)
            for metric in BAND_RULES
        ),
    )

    def build_limits(metric: str) -> Column:
        q1, median, q3 = (col(metric)[i] for i in range(3))
        low = least(
            q1 - FENCE_MULTIPLIER * (q3 - q1), median - BAND_RULES[metric].below
        )
        high = greatest(
            q3 + FENCE_MULTIPLIER * (q3 - q1), median + BAND_RULES[metric].above
        )
        return struct(low.alias("low"), high.alias("high")).alias(metric)

    return quartiles.where(col("texts") >= MIN_TEXTS_PER_BAND).select(
        "band", *map(build_limits, BAND_RULES)
    )


def _candidate_band_names() -> list[Column]:
    """Return the names of the bands that may apply to a text, most specific first."""
    return [concat("script", lit("/"), "lang"), col("script")]


def _apply_quality_rules(
    docs: DataFrame, model_path: str | None, bands: DataFrame | None
) -> DataFrame:
    with using_settings(docs.sparkSession, SMALL_BATCH_CONF):
        metrics = materialize(compute_text_metrics(docs, model_path))
    bands = materialize(compute_fertility_bands(metrics) if bands is None else bands)
    n_bands = bands.count()
    for level, band_name in zip(("of_language", "of_script"), _candidate_band_names()):
        limits = bands.select("band", struct("band", *BAND_RULES).alias(level))
        metrics = metrics.withColumn("band", band_name)
        metrics = join_many_to_one(
            metrics, limits, ["band"], ROW_KEY_COLUMNS, "left", n_bands
        )
    band = coalesce("of_language", "of_script")

    def flag_out_of_range(metric: str) -> Column:
        default_low, default_high = map(lit, BAND_RULES[metric].default)
        in_range = col(metric).between(
            nvl(band[metric]["low"], default_low),
            nvl(band[metric]["high"], default_high),
        )
        return when(~in_range, lit(metric))

    reason = coalesce(
        when(col("n_words") < MIN_WORDS, "n_words"),
        when(col("base_failed"), "n_repeat_words"),
        when(isnull("script"), "script"),
        *map(flag_out_of_range, BAND_RULES),
    )
    return metrics.withColumns(
        {"band": band["band"], "reason": reason, "kept": reason.isNull()}
    )
