"""Select one survivor per duplicate group and apply those decisions to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.sieve import split_by_bloom_filter
from reelrank.llm.texts import column, null_to_empty
from reelrank.operators.skew import fits_broadcast, salted_join
from reelrank.runtime import materialize, materialize_narrow


def rank_candidates(df: DataFrame) -> DataFrame:
    """Materialize ``group, rank, id, carried`` rows as ``group, place, carried``.

    ``place`` is a sort key that orders a group by rank and id, null ids last. It is unique even for duplicate rows.
    """
    sort_key = F.struct(
        "rank",
        F.isnull("id").alias("no_id"),
        "id",
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize(df.select("group", sort_key.alias("place"), "carried"))


def find_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return the smallest sort key (``first``) and the ``size`` of each group with more than one candidate."""
    groups = candidates.groupBy("group").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    return materialize_narrow(groups.filter(F.col("size") > 1))


def select_survivors(
    candidates: DataFrame, duplicate_groups: DataFrame, id_col: str, keep_col: str
) -> DataFrame:
    """Return ``<id_col>, <keep_col>, group_size, kept`` and the passthrough columns for every candidate."""
    survivor = F.coalesce("first", "place")
    return salted_join(
        candidates, duplicate_groups, "group", "left", salt=["place"]
    ).select(
        F.col("place.id").alias(id_col),
        survivor["id"].alias(keep_col),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (survivor["row"] == F.col("place.row")).alias("kept"),
        "carried.*",
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even if ids are null or reused."""
    return F.struct(
        column(id_col).alias("id"),
        F.xxhash64(null_to_empty(text_col)).alias("text_hash"),
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key. Partial aggregation means each task shuffles at most one row per key."""
    return df.groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))


def apply_dedup_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Keep one row of ``docs`` for each ``key`` marked as kept in ``decisions``, which has ``key, kept`` per row.

    Only keys with rows to drop are joined to the documents, so the texts are not shuffled as long
    as those keys can be broadcast. Otherwise, only rows that match a Bloom filter of those keys are
    shuffled. Among rows with the same key, the one whose JSON representation sorts first is kept.
    """
    key_stats = decisions.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize_narrow(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))

    if fits_broadcast(affected_keys):
        survivors = keyed_docs.join(F.broadcast(affected_keys), "key", "left_anti")
        if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
            survivors = survivors.union(
                _deduplicate_by_key(
                    keyed_docs.join(F.broadcast(duplicate_keys), "key", "left_semi")
                )
            )
    else:
        candidates, unaffected = split_by_bloom_filter(keyed_docs, affected_keys, "key")
        survivors = unaffected.union(
            _deduplicate_by_key(candidates).join(
                affected_keys.filter(~F.col("kept")), "key", "left_anti"
            )
        )
    return survivors.select("row.*")
