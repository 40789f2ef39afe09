"""Convert between documents and ``key``, ``value`` pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blockgauge.functions.names import quote_name


def to_key_value_pairs(documents_df: DataFrame) -> DataFrame:
    """Return each document's ``_id`` as ``key`` and the full document as a ``value`` struct."""
    return documents_df.selectExpr("_id AS key", "struct(*) AS value")


def to_keyed_documents(df: DataFrame, key_col: str) -> DataFrame:
    """Convert rows to documents with ``key_col`` as the ``_id``, replacing any existing ``_id``.

    Document fields come from the remaining columns or, for key-value pairs, the ``value`` struct.
    """
    paths = [(name,) for name in df.columns if name != key_col]
    if paths == [("value",)] and isinstance(
        value_type := df.schema["value"].dataType, StructType
    ):
        paths = [("value", name) for name in value_type.names]
    fields = [quote_name(*path) for path in paths if path[-1] != "_id"]
    return df.select(col(quote_name(key_col)).alias("_id"), *fields)
