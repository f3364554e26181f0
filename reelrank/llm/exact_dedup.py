"""Exact deduplication by a 128-bit content hash, confirmed byte for byte. Only built-in functions run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.selection import (
    rank_candidates,
    find_duplicate_groups,
    select_survivors,
    apply_dedup_decisions,
    row_key,
)
from reelrank.llm.sieve import split_by_bloom_filter
from reelrank.llm.texts import (
    WHITE_SPACE,
    pack_columns,
    column,
    select_id_and_text,
    null_to_empty,
)
from reelrank.operators.skew import fits_broadcast, lookup_join
from reelrank.runtime import materialize_narrow


def remove_whitespace(text: Column | str) -> Column:
    return reduce(
        lambda rest, blank: F.replace(rest, F.lit(blank)),
        WHITE_SPACE,
        null_to_empty(text),
    )


def longest_first(text: Column | str) -> Column:
    return -F.length(null_to_empty(text))


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _find_hash_collisions(rows: DataFrame, contested: DataFrame) -> DataFrame:
    """Find the hashes that stand for more than one byte string.

    Every task first merges its own equal contents, so a text with any number of copies crosses
    the network once per task. Texts with a hash of their own stay behind: all of them if the
    others' hashes fit a broadcast, and otherwise those that a bitmap of these hashes rules out.
    """
    if fits_broadcast(shared := contested.select("group")):
        rows = rows.join(F.broadcast(shared), "group", "left_semi")
    else:
        rows, _ = split_by_bloom_filter(rows, shared, "group")
    variants = (
        rows.select("group", "content")
        .distinct()
        .groupBy("group")
        .agg(F.count("*").alias("variants"))
    )
    return materialize_narrow(variants.filter(F.col("variants") > 1))


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    id_col: str = "doc_id",
    prefer: Column | None = None,
    carry: Mapping[str, Column] | None = None,
    hasher: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group rows of equal ``content`` and choose one of each group: ``<id_col>, keep_id, group_size, kept``.

    The row with the lowest ``prefer`` stays, and of those the one with the smallest id. ``carry``
    names further columns to compute in the same scan. ``hasher`` must give binary values of one
    length. Where it collides the bytes decide, so its choice never changes the result.

    Null content equals empty content, and contents of any length are compared whole. A null id
    comes after all others. Repeated rows each get a row, and exactly one row of every group is
    ``kept``. Other columns are ignored, and an empty table gives no rows.
    """
    rank = (F.lit(0) if prefer is None else prefer).alias("rank")
    rows = docs.select(
        column(id_col).alias("id"),
        null_to_empty(content).cast("binary").alias("content"),
        rank,
        pack_columns(carry),
    )
    # A hash that cannot be null spares the joins a filter, which would compute it a second time.
    rows = rows.withColumn("group", F.coalesce(hasher(F.col("content")), F.lit(b"")))

    placed = rank_candidates(rows)
    contested = find_duplicate_groups(placed)
    if not (collisions := _find_hash_collisions(rows, contested)).isEmpty():
        exact = F.when(F.isnull("variants"), F.col("group")).otherwise(
            F.concat("group", "content")
        )
        placed = rank_candidates(
            lookup_join(rows, collisions, "group", "left", salt=["id"]).withColumn(
                "group", exact
            )
        )
        contested = find_duplicate_groups(placed)
    return select_survivors(placed, contested, id_col, "keep_id")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Of texts that differ only in white space, keep the longest, then the one with the smallest id.

    All columns are returned as they are. Null, empty and blank texts form one group, and of
    repeated rows one stays.
    """
    narrow = select_id_and_text(docs, id_col, text_col)
    key = {"key": row_key("id", "text")}
    decisions = find_exact_duplicates(
        narrow, remove_whitespace("text"), "id", longest_first("text"), key
    )
    return apply_dedup_decisions(docs, row_key(id_col, text_col), decisions)
