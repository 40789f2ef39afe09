"""Schemas and readers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blockgauge.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(data_dir, "pages"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATION_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )
