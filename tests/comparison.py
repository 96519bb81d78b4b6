"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlake.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers on every scan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files visible to readers. Rewritten files get new names."""
    files = folder.rglob("*.parquet")
    return {path for path in files if "/_" not in f"/{path.relative_to(folder)}"}


def sort_rows(rows) -> list[tuple]:
    """Convert rows to tuples and sort them by non-float values first, then by floats."""

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    hashable_rows = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    ]
    return sorted(hashable_rows, key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    if len(actual) == len(expected) and all(
        a == b or (len(a) == len(b) and all(map(_values_match, a, b)))
        for a, b in zip(actual, expected)
    ):
        return
    unexpected = list((Counter(actual) - Counter(expected)).elements())
    missing = list((Counter(expected) - Counter(actual)).elements())
    raise AssertionError(
        f"{len(actual)} rows where {len(expected)} were expected\n"
        f"{len(unexpected)} surplus: {unexpected[:5]}\n{len(missing)} missing: {missing[:5]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    connection = connect(data_dir)
    expected = connection.sql(sql)
    types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types)), list(
        zip(expected.columns, types)
    )
    assert_same_rows(df, expected.fetchall())
