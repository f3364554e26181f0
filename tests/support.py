"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.runtime import BROADCAST_BYTES, SKEWED_KEY_ROWS

# With these limits, a few dozen rows exceed the broadcast threshold and about a dozen make a key skewed.
TINY_LIMITS = {"broadcast_bytes": 600, "heavy_key_rows": 12}


@contextmanager
def settings(spark, chosen: dict):
    """Set Spark config values within a ``with`` block and unset them on exit."""
    for key, value in chosen.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def override_limits(spark, broadcast_bytes=None, heavy_key_rows=None):
    """Override the broadcast and skew thresholds within a ``with`` block."""
    overrides = {
        BROADCAST_BYTES.key: broadcast_bytes,
        SKEWED_KEY_ROWS.key: heavy_key_rows,
    }
    return settings(
        spark, {key: value for key, value in overrides.items() if value is not None}
    )


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_rows(result, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results or lists of tuples match within a floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        (
            sorted(data, key=_sort_key)
            if isinstance(data, list)
            else collect_sorted_rows(data)
        )
        for data in (result, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, dataset_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(result: DataFrame, sql: str, dataset_dir) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, dataset_dir)
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} differs from {schemas[1]}"
    assert_rows(actual, expected)


def count_spark_jobs(spark) -> int:
    """Return the number of Spark jobs submitted in this session so far."""
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle write bytes for this session."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def counting_reads(spark):
    """Yield a function that returns the number of bytes read from files since entering the context."""

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Hadoop does not count vectored reads, and with Spark's buffers it would count 64 KB of read-ahead per seek.
    small_buffer_conf = {"io.file.buffer.size": 512, "fs.file.impl.disable.cache": True}
    with settings(
        spark, small_buffer_conf | {"parquet.hadoop.vectored.io.enabled": False}
    ):
        bytes_before = get_bytes_read()
        yield lambda: get_bytes_read() - bytes_before
