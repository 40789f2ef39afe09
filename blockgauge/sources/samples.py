"""Infer schemas from one sample document per collection, stored as ``<collection>.json``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, url_decode
from pyspark.sql.types import DoubleType, StructType

from blockgauge.schemas import CREATORS_SCHEMA, METADATA_SCHEMA
from blockgauge.sources.inference import infer_schema_from_examples
from blockgauge.sources.json_text import load_object
from blockgauge.storage import SharedPath, new_folder_path

SAMPLED_COLLECTIONS = ("reports", "metrics")


def infer_sample_schema(text: str) -> StructType:
    """Infer the nested schema of a JSON object. Any other input gives an empty schema."""
    return infer_schema_from_examples([load_object(text) or {}])


def read_samples(spark: SparkSession, sample_dir: str) -> DataFrame:
    """Read the ``collection`` and ``body`` of every sample in a directory."""
    files_df = spark.read.text(sample_dir, wholetext=True, pathGlobFilter="*.json")
    # The name is URL-encoded twice: once in the file name and again in the file's URL.
    collection = url_decode(
        url_decode(regexp_replace("_metadata.file_name", r"\.json$", ""))
    )
    return files_df.select(collection.alias("collection"), col("value").alias("body"))


def unpack_samples(samples_df: DataFrame) -> str:
    """Write one ``body`` per ``collection`` to a new sample directory and return its path."""
    sample_dir = new_folder_path(samples_df.sparkSession, "samples")
    folder = SharedPath(samples_df.sparkSession, sample_dir)
    folder.make_folder()
    # Escape the name to prevent path traversal and keep the file from being treated as hidden.
    file_name_sql = (
        "replace(replace(url_encode(collection), '.', '%2E'), '_', '%5F') || '.json'"
    )
    for file_name, body in samples_df.selectExpr(file_name_sql, "body").collect():
        folder.write_file(file_name, body.encode())
    return sample_dir


def get_sample_texts(
    samples_df: DataFrame, collections: Sequence[str] = SAMPLED_COLLECTIONS
) -> dict[str, str]:
    """Return each collection's sample document. Raises unless each is a non-empty JSON object."""
    texts = dict(samples_df.filter(col("collection").isin(*collections)).collect())
    missing = [
        name for name in collections if not infer_sample_schema(texts.get(name, ""))
    ]
    if missing:
        raise ValueError(f"no usable sample document for {', '.join(missing)}")
    return texts


def build_load_schemas(
    samples_df: DataFrame, collections: Sequence[str] = SAMPLED_COLLECTIONS
) -> dict[str, StructType]:
    """Build the schemas used to load the given collections.

    ``EFGS.size`` is a mean that happens to be an integer in the sample, so it is widened to double.
    """
    texts = get_sample_texts(samples_df, collections)
    schemas = {name: infer_sample_schema(texts[name]) for name in collections}
    for field in schemas.get("reports", []):
        if field.name == "EFGS" and "size" in field.dataType.names:
            field.dataType["size"].dataType = DoubleType()
    return schemas


def build_export_schemas(samples_df: DataFrame) -> dict[str, StructType]:
    """Build schemas for all four export collections: two declared and two inferred from samples."""
    return {
        "metadata": METADATA_SCHEMA,
        **build_load_schemas(samples_df),
        "creators": CREATORS_SCHEMA,
    }
