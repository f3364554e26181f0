"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import SEED, random_bits, uniform
from reelrank.llm.texts import column
from reelrank.operators.indexing import with_row_index
from reelrank.operators.skew import lookup_join
from reelrank.runtime import materialize, materialize_narrow


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Add ``shard``, a zero-based shard number, and ``slot``, a consecutive row index within the shard.

    Each source's rows are randomly ordered by ``seed`` and spaced evenly between 0 and 1. Sorting
    all rows by that fraction interleaves the sources proportionally, and the result is split into
    shards whose sizes differ by at most one. Every shard, and every contiguous range within one,
    therefore matches the corpus's source distribution up to rounding. Both sorts are range
    partitioned, so a dominant source is ranked by many tasks. They shuffle every column, so pass
    only the columns you need.

    A null source is treated as a separate source. Rows with a null or duplicate id get distinct
    slots, in input order. Texts are not inspected. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. With fewer rows than shards, some shards are empty.
    Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    keyed_docs = docs.select(
        F.struct(*map(column, passthrough_cols)).alias("row"),
        # Serialize to JSON so that a source of any type, including null, works as a join key.
        F.to_json(F.array(column(source_col))).alias("source"),
        random_bits(seed, "shard order", column(id_col)).alias("draw"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    permuted = with_row_index(
        materialize(keyed_docs), ["source", "draw", "arrival"], "number"
    ).select("row", "source", "number")
    source_stats = permuted.groupBy("source").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    source_stats = materialize_narrow(source_stats)
    total_rows = source_stats.agg(F.sum("size")).first()[0] or 1

    # Use a random offset per source. With a shared offset, all single-row sources would land in the middle shard.
    fraction = (
        F.col("number") - F.col("first") + uniform(seed, "shard phase", "source")
    ) / F.col("size")
    with_fraction = lookup_join(
        permuted, source_stats, "source", salt=["number"]
    ).select("row", "number", fraction.alias("fraction"))
    interleaved = with_row_index(with_fraction, ["fraction", "number"], "place")
    sharded = interleaved.withColumn(
        "shard", F.expr(f"place * {num_shards} div {total_rows}")
    )
    shard_start = F.expr(f"(shard * {total_rows} + {num_shards - 1}) div {num_shards}")
    return sharded.select(
        "row.*",
        F.col("shard").cast("int"),
        (F.col("place") - shard_start).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned into ``shard=N`` directories.

    A shard may be written by many tasks. Reading its files in name order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
