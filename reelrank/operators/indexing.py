"""Dense integer indices for users and movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import int_array_literal
from reelrank.operators.skew import lookup_join
from reelrank.runtime import materialize

KINDS = ("user", "item")
INTERACTION_COLUMNS = ("ord", "user_idx", "item_idx", "user_id", "item_id", "datetime")


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str, within: str | None = None
) -> DataFrame:
    """Add a zero-based row index without a single-partition window. ``order_by`` must uniquely order the rows.

    After a distributed sort, each partition is indexed independently; only partition sizes are
    collected to compute the offsets. If given, ``within`` names a low-cardinality column, such as
    an epoch, and the index restarts for each of its values.
    """
    group = F.col(within) if within else F.lit(0)
    ordered = df.orderBy(*([within] if within else []), *order_by)
    ordered = materialize(
        ordered.withColumns(
            {
                "_part": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    segments = ordered.groupBy("_part", group.alias("group")).agg(
        F.min(index_col).alias("first"), F.count("*").alias("size")
    )

    offsets, group_starts, n_rows = {}, {}, 0
    for segment in sorted(segments.collect(), key=lambda segment: segment["first"]):
        offsets.setdefault(segment["_part"], n_rows - segment["first"])
        group_starts.setdefault(segment["group"], n_rows)
        n_rows += segment["size"]
    partition_offsets = int_array_literal(
        offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)
    )
    group_start = F.coalesce(
        *(F.when(group == value, first) for value, first in group_starts.items()),
        F.lit(0),
    )
    return ordered.withColumn(
        index_col, F.col(index_col) + partition_offsets[F.col("_part")] - group_start
    ).drop("_part")


def distinct_ids(clicks: DataFrame) -> DataFrame:
    """Return the distinct user and item ids as ``kind, id``."""
    id_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
        for kind in KINDS
    ]
    return clicks.select(F.inline(F.array(*id_structs))).distinct()


def id_maps(clicks: DataFrame) -> DataFrame:
    """Index users and items separately from 0 in lexicographic order (``10`` before ``2``): ``kind, id, idx``."""
    return with_row_index(distinct_ids(clicks), ["id"], "idx", within="kind")


def assign_new_indices(ids: DataFrame, offsets: DataFrame) -> DataFrame:
    """Index new ``kind, id`` rows in lexicographic order, starting at each kind's ``next_free`` in ``offsets``."""
    indexed = with_row_index(ids, ["id"], "idx", within="kind").join(
        F.broadcast(offsets), "kind", "left"
    )
    return indexed.select(
        "kind", "id", (F.col("idx") + F.coalesce("next_free", F.lit(0))).alias("idx")
    )


def id_map(maps: DataFrame, kind: str) -> DataFrame:
    """Select one kind from the combined id maps as ``<kind>_id, <kind>_idx``."""
    return maps.filter(F.col("kind") == kind).select(
        F.col("id").alias(f"{kind}_id"), F.col("idx").alias(f"{kind}_idx")
    )


def interaction_log(clicks: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Join user and item indices to each click. ``ord`` holds the log position, used to break timestamp ties."""
    log = clicks.select(F.col("row_no").alias("ord"), "user_id", "item_id", "datetime")
    log = lookup_join(log, items.select("item_id", "item_idx"), "item_id")
    return lookup_join(log, users.select("user_id", "user_idx"), "user_id").select(
        *INTERACTION_COLUMNS
    )
