"""A bitmap of bounded size that stands in for a set of keys too large to broadcast. Only built-in functions run.

It is a blocked Bloom filter (Putze, Sanders and Singler, 2007) kept as a table. A key picks one
row and sets one bit in each of its words, so a test costs a single probe of a broadcast join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.runtime import BROADCAST_BYTES, materialize_narrow

_WORD_COLUMNS = [f"_word_{number}" for number in range(6)]
_BLOCK_BYTES = 8 * (len(_WORD_COLUMNS) + 2)
# With 16 bits for each key, about one other key in 500 is suspected.
_KEYS_PER_BLOCK = 4 * len(_WORD_COLUMNS)


def _add_bloom_hashes(rows: DataFrame, key: str, blocks: int) -> DataFrame:
    # A block that cannot be null spares the join a filter, which would compute the key a second time.
    block = F.coalesce(F.pmod(F.xxhash64(key), F.lit(blocks)), F.lit(0))
    return rows.withColumns({"_block": block, "_bits": F.xxhash64(F.lit("bits"), key)})


def _bit_index(word: str) -> Column:
    return (
        F.shiftrightunsigned("_bits", 6 * _WORD_COLUMNS.index(word))
        .bitwiseAND(63)
        .cast("int")
    )


def split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` may be ``listed`` and those whose key is not.

    Every row lands on exactly one side, and rows of one key on the same. Null is a key like any
    other. The bitmap never exceeds the broadcast limit; as more keys crowd into it, more unlisted
    rows are suspected, but no listed one is missed. ``listed`` is read twice.
    """
    room = BROADCAST_BYTES.of(rows.sparkSession) // _BLOCK_BYTES
    blocks = max(min(math.ceil(listed.count() / _KEYS_PER_BLOCK), room), 1)
    masks = {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(word))
        for word in _WORD_COLUMNS
    }
    words = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bitmap = materialize_narrow(
        _add_bloom_hashes(listed.select(key), key, blocks).groupBy("_block").agg(*words)
    )

    probed = _add_bloom_hashes(rows, key, blocks).join(
        F.broadcast(bitmap), "_block", "left"
    )
    is_suspect = reduce(
        and_, (F.getbit(word, _bit_index(word)).eqNullSafe(1) for word in _WORD_COLUMNS)
    )
    return probed.filter(is_suspect).select(rows.columns), probed.filter(
        ~is_suspect
    ).select(rows.columns)
