"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from blockgauge.definitions import expand_includes
from blockgauge.schemas import METRICS_SCHEMA, REPORTS_SCHEMA, TABLE_SCHEMAS

SMELLS = "BCW BVS DC DV HCMS TFGS TLS UBC UC UCB UN US UV".split()


def make_example_value(data_type: DataType):
    if isinstance(data_type, StructType):
        return {field.name: make_example_value(field.dataType) for field in data_type}
    if isinstance(data_type, ArrayType):
        return [make_example_value(data_type.elementType)]
    return 1 if data_type == LongType() else 0.5


def make_sample_rows() -> list[dict]:
    report = make_example_value(REPORTS_SCHEMA)
    report["EFGS"]["size"] = 1
    return [
        {"collection": "reports", "body": json.dumps(report)},
        {
            "collection": "metrics",
            "body": json.dumps(make_example_value(METRICS_SCHEMA), indent=1),
        },
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files and return the data directory.

    Omitted tables are empty, except `format_samples`, which defaults to the sample rows.
    """
    tables.setdefault("format_samples", make_sample_rows())
    for name in TABLE_SCHEMAS:
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            write_rows(data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return connection.sql(sql)


def query_populations(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query against the population CTEs and return the result as a pandas DataFrame."""
    fragments = ("stored_collections", "report_counts", "populations")
    includes = "".join(f"-- include {fragment}\n" for fragment in fragments)
    return run_sql(data_dir, expand_includes(f"WITH\n{includes}{query}")).df()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
):
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert _values_equal(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(expected)


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
