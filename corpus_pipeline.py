"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages but
the last return the ``documents`` columns; other input columns are dropped. Nulls, ties, duplicate
rows and long texts are handled as documented by each stage's operator, and empty input produces
empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blockgauge.llm.jaccard import drop_near_duplicates
from blockgauge.llm.line_dedup import remove_repeated_lines
from blockgauge.llm.mixing import mix_sources, explode_copies
from blockgauge.llm.packing import pack_documents, build_piece_manifest
from blockgauge.llm.quality import drop_low_quality
from blockgauge.llm.rows import only
from blockgauge.llm.tables import DOCUMENT_COLUMNS, read_documents
from blockgauge.llm.words import SMALL_BATCH_CONF
from blockgauge.session import using_settings
from blockgauge.sources.tables import publish
from blockgauge.storage import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Other nulls are preserved, long texts are evaluated in full, and duplicates get the same result.
    """
    return drop_low_quality(only(docs, *DOCUMENT_COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, drop emptied documents and recompute ``n_chars``.

    Texts that were already null or empty are kept. Each window is retained in the document with
    the smallest ID (nulls last), including all duplicates of that row.
    """
    cleaned_df = remove_repeated_lines(only(docs, *DOCUMENT_COLUMNS))
    retained_df = cleaned_df.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
    return retained_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Duplicate rows are kept once. Rows with a null ID or no words are not clustered.
    """
    return drop_near_duplicates(only(docs, *DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two identical rows.

    Null counts as a separate source, texts without words are excluded, and duplicate rows are
    sampled identically.
    """
    return explode_copies(mix_sources(only(docs, *DOCUMENT_COLUMNS))).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece with its position and token IDs.

    Null or empty texts yield only the end-of-text token, long texts are split, and duplicate rows
    are each packed. The result is lazy, so ``SMALL_BATCH_CONF`` is left set on the session.
    """
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)
    return build_piece_manifest(pack_documents(docs), with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and publish the result to ``output_dir/packed``.

    Intermediate results are staged as Parquet in the shared directory, so losing an executor only
    recomputes part of one stage. Each is deleted once the next stage's output has been written.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with using_settings(spark, SMALL_BATCH_CONF), ExitStack() as stack:
        for _, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return publish(final_stage(spark, docs, sf_dir), output_dir, "packed")
