"""Operations on vector columns: mapping, aggregation and item vector lookup."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.arrays import collect_ordered_list
from reelrank.functions.batches import (
    split_batch,
    from_blobs,
    list_lengths,
    lookup_indices,
    scatter_sum,
    to_blobs,
    to_list_array,
    to_matrix,
    flatten_lists,
)
from reelrank.functions.draws import SEED, uniform
from reelrank.operators.skew import salted_join
from reelrank.runtime import (
    BROADCAST_BYTES,
    locked_cached_property,
    repartition_across_cores,
    materialize,
)

Tensors = dict[str, np.ndarray]

_LISTS_PER_CHUNK = 1024
_NUMPY_DTYPES = {"float": np.float32, "bigint": np.int64}


def extended_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema of ``passthrough_cols`` from ``df`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(extra_ddl).fields
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``kernel`` on every non-empty Arrow batch."""
    return df.mapInArrow(
        lambda batches: (
            out for batch in batches if len(batch) for out in kernel(batch)
        ),
        schema,
    )


def map_vectors(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., np.ndarray],
    output_col: str = "vec",
) -> DataFrame:
    """Apply ``func`` to the vector columns ``input_cols`` as matrices and replace them with ``output_col``."""
    passthrough_cols = [name for name in df.columns if name not in input_cols]

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in split_batch(batch, _LISTS_PER_CHUNK):
            result = func(*(to_matrix(chunk[name]) for name in input_cols))
            yield chunk.select(passthrough_cols).append_column(
                output_col, to_list_array(result)
            )

    return map_batches(
        df, kernel, extended_schema(df, passthrough_cols, f"{output_col} array<double>")
    )


@dataclass(frozen=True)
class ArrayCodec:
    """Converts ``array<float>`` and ``array<bigint>`` columns to and from binary.

    Spark reads, shuffles and writes arrays element by element, but handles a binary value as a single block.
    """

    kinds: dict[str, str]

    @property
    def columns(self) -> str:
        """The DDL schema fragment for the packed columns."""
        return ", ".join(f"{name} binary" for name in self.kinds)

    def _converted(
        self, batch: pa.RecordBatch, convert: Callable[[pa.Array, type], pa.Array]
    ) -> pa.RecordBatch:
        converted = {
            name: convert(batch[name], _NUMPY_DTYPES[dtype])
            for name, dtype in self.kinds.items()
        }
        return pa.record_batch(
            {name: batch[name] for name in batch.column_names if name not in converted}
            | converted
        )

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return self._converted(batch, to_blobs)

    def unpack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return self._converted(batch, from_blobs)

    def _schema(self, df: DataFrame, converted_ddl: str) -> StructType:
        return extended_schema(
            df, [name for name in df.columns if name not in self.kinds], converted_ddl
        ).toNullable()

    def packed(self, df: DataFrame) -> DataFrame:
        return map_batches(
            df, lambda batch: [self.pack(batch)], self._schema(df, self.columns)
        )

    def unpacked(self, df: DataFrame) -> DataFrame:
        array_ddl = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in self.kinds.items()
        )
        return map_batches(
            df, lambda batch: [self.unpack(batch)], self._schema(df, array_ddl)
        )


def _sum_batch_by_key(
    key: str, key_values: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    unique_keys, group_ids = np.unique(key_values, return_inverse=True)
    return pa.record_batch(
        {
            key: unique_keys,
            "vec": to_list_array(scatter_sum(matrix, group_ids, len(unique_keys))),
        }
    )


def _batch_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["vec"])


def merge_vector_sums(
    partial_sums: DataFrame,
    key: str,
    get_vectors: Callable[[pa.RecordBatch], np.ndarray] = _batch_vectors,
) -> DataFrame:
    """Sum ``<key>, vec`` rows by key. Rows are streamed in key order, so no group has to fit in memory.

    Vectors do not need to be shuffled if ``get_vectors`` can compute them from a batch.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = []
        for batch in filter(len, batches):
            key_values = np.concatenate(
                [part[key].to_numpy() for part in (*carry, batch)]
            )
            sums = _sum_batch_by_key(
                key,
                key_values,
                np.concatenate([*map(_batch_vectors, carry), get_vectors(batch)]),
            )
            carry = [sums.slice(len(sums) - 1)]
            yield sums.slice(0, len(sums) - 1)
        yield from carry

    sorted_df = partial_sums.repartition(key).sortWithinPartitions(key)
    return sorted_df.mapInArrow(kernel, f"{key} bigint, vec array<double>")


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum ``weight * vec`` by key. Each batch is pre-aggregated before the shuffle to limit skew from hot keys."""

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _sum_batch_by_key(
            key,
            batch[key].to_numpy(),
            to_matrix(batch["vec"]) * batch["weight"].to_numpy()[:, None],
        )

    terms = df.select(key, "weight", "vec")
    return merge_vector_sums(
        map_batches(terms, kernel, f"{key} bigint, vec array<double>"), key
    )


def as_shard(table: pa.Table) -> Tensors:
    """Convert an Arrow table to NumPy arrays sorted by ``item_idx``. List columns become matrices."""
    order = np.argsort(table["item_idx"].to_numpy())

    def to_array(column: pa.Array) -> np.ndarray:
        return to_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()

    return {
        name: to_array(table[name].combine_chunks())[order]
        for name in table.column_names
    }


@dataclass(frozen=True)
class ItemVectors:
    """An ``item_idx, vec`` DataFrame and its dimensions, which determine whether it is broadcast or shuffled."""

    rows: DataFrame
    count: int
    width: int
    is_stored: bool = False

    @classmethod
    def measure(cls, df: DataFrame) -> ItemVectors:
        count, min_width, max_width = df.agg(
            F.count("*"), F.min(F.size("vec")), F.max(F.size("vec"))
        ).first()
        if min_width != max_width:
            raise ValueError(
                f"Vectors differ in length, from {min_width} to {max_width}."
            )
        return cls(df, count, max_width or 0)

    def derive(self, df: DataFrame, width: int | None = None) -> ItemVectors:
        """Wrap new vectors for the same items, materializing them if they are too large to broadcast."""
        derived = ItemVectors(df, self.count, width or self.width)
        return derived if derived.fits else derived.materialized()

    def materialized(self) -> ItemVectors:
        """Materialize the vectors for repeated reads, unless they are already materialized."""
        return (
            self
            if self.is_stored
            else replace(self, rows=materialize(self.rows), is_stored=True)
        )

    @locked_cached_property
    def n_shards(self) -> int:
        """The number of shards needed to keep each one within the broadcast limit."""
        return max(
            1,
            math.ceil(
                self.count
                * (self.width + 1)
                * 8
                / BROADCAST_BYTES.of(self.rows.sparkSession)
            ),
        )

    @property
    def fits(self) -> bool:
        return self.n_shards == 1

    @locked_cached_property
    def local(self) -> Tensors:
        if not self.fits:
            raise ValueError(
                f"{self.count} vectors of width {self.width} exceed {BROADCAST_BYTES.key}."
            )
        return as_shard(self.rows.toArrow())

    @locked_cached_property
    def shared(self) -> Broadcast[Tensors]:
        return self.rows.sparkSession.sparkContext.broadcast(self.local)

    @locked_cached_property
    def prefetched(self) -> ItemVectors:
        """These vectors, eagerly broadcast if they fit so that the broadcast can overlap with other work."""
        if self.fits:
            _ = self.shared
        return self


def raise_unknown_item(index_col: str) -> Column:
    """Return an expression that raises an error for an out-of-vocabulary item."""
    return F.raise_error(
        F.format_string("item_idx %d is outside the vocabulary.", index_col)
    )


def gather_vectors(
    df: DataFrame, keys: Sequence[str], item_vectors: ItemVectors
) -> DataFrame:
    """Join ``_vectors``, one per element of the bounded ``items`` array, onto rows identified by ``keys``."""
    exploded = df.select(*keys, F.posexplode("items").alias("slot", "item_idx"))
    vector = F.coalesce("vec", raise_unknown_item("item_idx"))
    joined = salted_join(
        exploded, item_vectors.rows.select("item_idx", "vec"), "item_idx", "left"
    )
    gathered = joined.groupBy(*keys).agg(
        collect_ordered_list(vector, ["slot"]).alias("_vectors")
    )
    return df.join(gathered, list(keys))


def supply_vectors(
    df: DataFrame, keys: Sequence[str], item_vectors: ItemVectors
) -> tuple[DataFrame, Callable[[pa.RecordBatch], np.ndarray]]:
    """Set up vector lookup for the bounded, non-empty ``items`` arrays in rows identified by ``keys``.

    Returns the DataFrame to map over and a function that returns a batch's concatenated vectors.
    Small vector tables are broadcast; large ones are joined onto the rows.
    """
    if item_vectors.fits:
        broadcast = item_vectors.shared

        def lookup_vectors(batch: pa.RecordBatch) -> np.ndarray:
            return broadcast.value["vec"][
                lookup_indices(
                    broadcast.value["item_idx"], flatten_lists(batch["items"])
                )
            ]

        return repartition_across_cores(df, *keys), lookup_vectors

    return gather_vectors(materialize(df), keys, item_vectors), lambda batch: to_matrix(
        batch["_vectors"].flatten()
    )


def attach_item_vectors(
    df: DataFrame, keys: Sequence[str], item_vectors: ItemVectors, output_col: str
) -> DataFrame:
    """Add ``output_col`` with one vector per element of ``items``."""
    columns = df.columns
    prepared_df, get_vectors = supply_vectors(df, keys, item_vectors)

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in split_batch(batch, _LISTS_PER_CHUNK):
            nested = to_list_array(
                to_list_array(get_vectors(chunk)), list_lengths(chunk["items"])
            )
            yield chunk.select(columns).append_column(output_col, nested)

    return map_batches(
        prepared_df,
        kernel,
        extended_schema(df, columns, f"{output_col} array<array<double>>"),
    )


def glorot_bound(n_rows: int, width: int) -> float:
    """Return the bound for Glorot uniform initialization (Glorot and Bengio, 2010)."""
    return math.sqrt(6 / (n_rows + width))


def random_vector(
    index: Column | str, kind: str, width: int, bound: float, seed: int = SEED
) -> Column:
    """Generate ``width`` deterministic uniform values between ``-bound`` and ``bound`` for each index."""
    positions = F.sequence(F.lit(1), F.lit(width))
    return F.transform(
        positions,
        lambda position: (2 * uniform(seed, f"{kind} vector", index, position) - 1)
        * bound,
    )
