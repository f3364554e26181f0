"""Distributed summation of fixed-size tensors, such as gradients."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import from_bytes, to_bytes
from reelrank.operators.vectors import Tensors
from reelrank.runtime import BROADCAST_BYTES

TensorKernel = Callable[[pa.RecordBatch], Iterable[Tensors]]

# Number of partial sums merged per group at each level of the tree aggregation.
_FAN_IN = 8
# Fan-in when partial sums are streamed, so that a task never holds them all in memory.
_STREAMED_FAN_IN = 64
_SCHEMA = "task bigint, name string, tensor binary"


def sum_by_name(named_tensors: Iterable[tuple[str, np.ndarray]]) -> Tensors:
    """Sum tensors by name."""
    totals: Tensors = {}
    for name, tensor in named_tensors:
        totals[name] = totals[name] + tensor if name in totals else tensor
    return totals


def _encode_tensors(task_id: int, totals: Tensors) -> pa.Table:
    return pa.table(
        {
            "task": pa.array([task_id] * len(totals), pa.int64()),
            "name": pa.array(list(totals), pa.string()),
            "tensor": pa.array(map(to_bytes, totals.values()), pa.binary()),
        }
    )


def decode_tensors(table: pa.Table | pa.RecordBatch) -> Tensors:
    """Deserialize ``name, tensor`` rows and sum the tensors by name."""
    return sum_by_name(
        (name.as_py(), from_bytes(blob.as_py()))
        for name, blob in zip(table["name"], table["tensor"])
    )


def sum_tensors(
    df: DataFrame, kernel: TensorKernel, num_tasks: int, bytes_per_task: int
) -> Tensors:
    """Apply ``kernel`` to each batch of ``df`` and sum the resulting model-sized tensors by name.

    Each of the ``num_tasks`` partitions emits a partial sum of about ``bytes_per_task``. These are
    tree-aggregated until they fit the broadcast threshold, and only then collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs = (
            tensors for batch in batches if len(batch) for tensors in kernel(batch)
        )
        totals = sum_by_name(entry for tensors in outputs for entry in tensors.items())
        yield from _encode_tensors(TaskContext.get().partitionId(), totals).to_batches()

    def sum_group(table: pa.Table) -> pa.Table:
        return _encode_tensors(
            table["group"][0].as_py(), decode_tensors(table.sort_by("task"))
        )

    partial_sums = df.mapInArrow(sum_partition, _SCHEMA)
    while num_tasks > 1 and num_tasks * bytes_per_task > BROADCAST_BYTES.of(
        df.sparkSession
    ):
        groups = partial_sums.withColumn(
            "group", F.expr(f"task div {_FAN_IN}")
        ).groupBy("group", "name")
        partial_sums = groups.applyInArrow(sum_group, _SCHEMA)
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    return decode_tensors(partial_sums.toArrow())


def sum_stored_tensors(df: DataFrame, num_tasks: int, bytes_per_task: int) -> Tensors:
    """Sum by name the ``task, name, tensor`` rows stored by ``num_tasks`` tasks, about ``bytes_per_task`` each.

    If they are too large to collect, they are first reduced on the executors by streaming them in a deterministic order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (group, name), group_rows in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            yield from _encode_tensors(
                group,
                sum_by_name((name, from_bytes(row[2].as_py())) for row in group_rows),
            ).to_batches()

    while num_tasks > 1 and num_tasks * bytes_per_task > BROADCAST_BYTES.of(
        df.sparkSession
    ):
        partitioned_df = df.withColumn(
            "group", F.expr(f"task div {_STREAMED_FAN_IN}")
        ).repartition(num_tasks, "group", "name")
        sorted_df = partitioned_df.sortWithinPartitions("name", "task").select(
            "group", "name", "tensor"
        )
        df = sorted_df.mapInArrow(sum_partition, _SCHEMA)
        num_tasks = math.ceil(num_tasks / _STREAMED_FAN_IN)
    return decode_tensors(df.toArrow().sort_by("task"))


def squared_norm(*tensors: np.ndarray) -> np.ndarray:
    """Compute the combined squared L2 norm in the tensors' native precision, falling back to float64 on overflow."""
    total = sum(float(np.vdot(tensor, tensor)) for tensor in tensors)
    if not math.isfinite(total):
        total = sum(np.square(tensor, dtype=np.float64).sum() for tensor in tensors)
    return np.array(total)
