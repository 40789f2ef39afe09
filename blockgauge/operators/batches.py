"""Apply row-level Python functions to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: StructType,
    batch_rows: int = 5_000,
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, buffering up to ``batch_rows`` output rows at a time."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(map(func, iter_rows(batches)))
        while rows := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    return df.mapInArrow(map_partition, schema)
