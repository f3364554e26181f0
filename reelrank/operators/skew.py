"""Joins and window aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from reelrank.functions.text import quoted
from reelrank.runtime import (
    BROADCAST_BYTES,
    SKEWED_KEY_ROWS,
    materialize,
    get_shuffle_partitions,
)

SLICE_COLUMN = "_slice"


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(8),
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * F.lit(8).cast("long")
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _size_in_bytes(x, data_type.elementType)
        )
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 8


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the size of ``df``, including strings and arrays, is within the broadcast threshold."""
    row_bytes = sum(
        (
            _size_in_bytes(F.col(quoted(field.name)), field.dataType)
            for field in df.schema
        ),
        F.lit(8),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two potentially large tables so that neither is collected to the driver.

    Spark estimates table size from compressed files and counts an array as one value. Without the
    hint it would broadcast vectors or histories that need a hundred times the estimated memory.
    """
    return left.join(right.hint("merge"), on, how)


def find_skewed_keys(df: DataFrame, key: str) -> list[Any]:
    """Find the keys with too many rows for one task.

    The result is capped at the number of shuffle partitions: any remaining key has no more rows
    than an average partition, so it does not need splitting.
    """
    spark = df.sparkSession
    counts = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    )
    skewed_counts = counts.filter(F.col("_rows") > SKEWED_KEY_ROWS.of(spark))
    return [
        row[key]
        for row in skewed_counts.orderBy(F.desc("_rows"))
        .limit(get_shuffle_partitions(spark))
        .collect()
    ]


def _num_skew_splits(df: DataFrame) -> int:
    """Return the split count for skewed keys, set above the partition count so that splits hash evenly."""
    return 4 * get_shuffle_partitions(df.sparkSession)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    heavy: list[Any] | None = None,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Shuffle-join (inner or left) distinct fact rows to a lookup table, salting skewed keys across all tasks.

    ``heavy`` lists the skewed keys; if omitted, they are detected with an extra scan of ``fact_df``.
    ``salt`` names the columns to hash, which should distinguish rows with the same key (default: all).
    """
    heavy = find_skewed_keys(fact_df, key) if heavy is None else heavy
    if not heavy:
        return fact_df.join(lookup_df, key, how)
    num_buckets = F.when(F.col(key).isin(heavy), _num_skew_splits(fact_df)).otherwise(1)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*map(quoted, salt or fact_df.columns)), num_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    costly: bool = False,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Join facts to ``lookup_df``, using a broadcast join if it is small enough and a salted join otherwise.

    ``lookup_df`` is scanned twice, so it should be stored or materialized. A salted join also scans
    ``fact_df`` twice; set ``costly`` to materialize it first if it is expensive to recompute.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    return salted_join(
        materialize(fact_df) if costly else fact_df, lookup_df, key, how, salt=salt
    )


def split_skewed_rows(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the rows with skewed keys, if any, and range-partition them into slices by key and ``order_by``.

    Skewed rows get ``SLICE_COLUMN``, which increases with ``order_by`` within a key, so a window over
    key and slice runs across many tasks. Range partitioning yields only a few (key, slice) pairs per
    shuffle partition, so per-slice aggregates are always small enough to broadcast.
    """
    skewed_keys = find_skewed_keys(df, key)
    if not skewed_keys:
        return df, None
    is_skewed = F.col(key).isin(skewed_keys)
    skewed_df = df.filter(is_skewed).repartitionByRange(
        _num_skew_splits(df), key, *order_by
    )
    return df.filter(F.col(key).isNull() | ~is_skewed), materialize(
        skewed_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, key: str, order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """For each measure, add its running total per key as ``<name>_so_far`` and the key's overall total as ``<name>``."""

    def with_sums(
        input_df: DataFrame,
        keys: Sequence[str],
        sort_cols: Sequence[str],
        values: dict[str, Column],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_sums = {
            f"{name}_so_far": F.sum(value).over(running_window)
            for name, value in values.items()
        }
        return input_df.withColumns(
            running_sums
            | {name: F.sum(value).over(full_window) for name, value in values.items()}
        )

    regular_df, skewed_df = split_skewed_rows(df, key, order_by)
    regular_df = with_sums(regular_df, [key], order_by, measures)
    if skewed_df is None:
        return regular_df

    slice_totals = skewed_df.groupBy(key, SLICE_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    prefix_sums = with_sums(
        slice_totals,
        [key],
        [SLICE_COLUMN],
        {f"_{name}": F.col(name) for name in measures},
    ).drop(*measures)
    skewed_df = with_sums(skewed_df, [key, SLICE_COLUMN], order_by, measures).join(
        F.broadcast(prefix_sums), [key, SLICE_COLUMN]
    )
    for name in measures:
        prior_slices_total = F.col(f"_{name}_so_far") - F.col(name)
        running_total = F.col(f"{name}_so_far") + prior_slices_total
        skewed_df = skewed_df.withColumns(
            {f"{name}_so_far": running_total, name: F.col(f"_{name}")}
        )
    return regular_df.union(skewed_df.select(*map(quoted, regular_df.columns)))
