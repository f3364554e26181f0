"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003). Only built-in functions run.

A text is read as tokens. Every run of ``k`` tokens gets a rolling hash, and of every
``window`` successive hashes the smallest is kept with its position. Two texts that share
``k + window - 1`` successive tokens therefore share a kept hash, and a shared run shorter than
``k`` tokens never matches. Everything happens inside a row, so fingerprinting needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import column, null_to_empty

# Patterns for a token. Characters suit scripts that are written without spaces.
WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"\S"

K = 5
WINDOW = 8

# The hash is started afresh after this many steps, because appending to an array copies it.
_SEGMENT_LENGTH = 24


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Named inside a lambda, it would be evaluated again for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _rotate_left(bits: Column, by: int) -> Column:
    by %= 64
    return (
        F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))
        if by
        else bits
    )


def _push_token(state: Column, token: Column) -> Column:
    return _rotate_left(state, 1).bitwiseXOR(token)


def _rolling_hashes(tokens: Column, k: int) -> Column:
    """Hash every run of ``k`` token hashes as a cyclic polynomial: rotate, take the oldest out, put the newest in."""
    last = F.size(tokens) - k
    zero = F.lit(0).cast("long")

    def roll(hashes: Column, change: Column) -> Column:
        return F.array_append(hashes, _push_token(F.element_at(hashes, -1), change))

    def stretch(start: Column) -> Column:
        steps = F.least(F.lit(_SEGMENT_LENGTH - 1), last - start)
        leaving = F.slice(tokens, start + 1, steps)
        entering = F.slice(tokens, start + k + 1, steps)
        changes = F.zip_with(
            leaving, entering, lambda old, new: _rotate_left(old, k).bitwiseXOR(new)
        )
        first = F.aggregate(F.slice(tokens, start + 1, k), zero, _push_token)
        return F.aggregate(changes, F.array(first), roll)

    whole = F.array(F.aggregate(tokens, zero, _push_token))
    return F.when(last < 0, whole).otherwise(
        F.flatten(
            F.transform(F.sequence(F.lit(0), last, F.lit(_SEGMENT_LENGTH)), stretch)
        )
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Pick the smallest hash of each window, the rightmost on ties, and list every pick once.

    Windows start with one hash and double, each taking the better of its two halves' picks.
    """
    size = F.size(hashes)

    def better(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    def widened(picks: Column, by: int) -> Column:
        return _bind_once(
            picks, lambda bound: F.zip_with(bound, F.slice(bound, by + 1, size), better)
        )

    picks, width = F.sequence(F.lit(0), size - 1), 1
    while width < window:
        picks, width = widened(picks, min(width, window - width)), 2 * width
    positions = F.array_distinct(
        F.slice(picks, 1, F.greatest(size - window + 1, F.lit(1)))
    )
    return F.transform(
        positions, lambda at: F.struct(hashes[at].alias("hash"), at.alias("position"))
    )


def winnow(
    text: Column | str, k: int = K, window: int = WINDOW, token: str = WORD_PATTERN
) -> Column:
    """Give a text's fingerprint: a list of ``hash, position``, where positions count tokens from 0 and rise.

    A null, empty or blank text has an empty fingerprint. Fewer than ``k`` tokens form one run, and
    fewer than ``window`` runs one window. Time and memory grow in proportion to a text's length.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1.")

    def picks(tokens: Column) -> Column:
        minima = _bind_once(
            _rolling_hashes(tokens, k), lambda hashes: _window_minima(hashes, window)
        )
        return F.when(F.size(tokens) > 0, minima).otherwise(F.array())

    tokens = F.regexp_extract_all(null_to_empty(text), F.lit(token), 0)
    return _bind_once(F.transform(tokens, lambda value: F.xxhash64(value)), picks)


def fingerprint_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = K,
    window: int = WINDOW,
    token: str = WORD_PATTERN,
) -> DataFrame:
    """Give ``<id_col>, fingerprint`` for every row, repeated ones and null ids too. See ``winnow``.

    Other columns are ignored, and an empty table gives no rows.
    """
    return docs.select(
        column(id_col), winnow(text_col, k, window, token).alias("fingerprint")
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Give the share of two fingerprints' distinct hashes that both have; 1 if both are empty."""
    ours, theirs = first["hash"], second["hash"]
    share = F.try_divide(
        F.size(F.array_intersect(ours, theirs)), F.size(F.array_union(ours, theirs))
    )
    return F.coalesce(share, F.lit(1.0))


def shared_hash_positions(first: Column, second: Column) -> Column:
    """Locate what two texts share: ``hash, position, other_position`` of each common hash's first occurrences."""

    def earliest(fingerprint: Column, side: int) -> Column:
        def tagged(pick: Column) -> Column:
            return F.struct(
                pick["hash"].alias("hash"),
                F.lit(side).alias("side"),
                pick["position"].alias("position"),
            )

        def firsts(picks: Column) -> Column:
            return F.filter(
                picks,
                lambda pick, at: ~pick["hash"].eqNullSafe(F.get(picks, at - 1)["hash"]),
            )

        return _bind_once(F.sort_array(F.transform(fingerprint, tagged)), firsts)

    def matches(merged: Column) -> Column:
        def paired(pick: Column, at: Column) -> Column:
            other = F.get(merged, at + 1)
            fields = pick["position"].alias("position"), other["position"].alias(
                "other_position"
            )
            return F.when(
                pick["hash"] == other["hash"],
                F.struct(*fields, pick["hash"].alias("hash")),
            )

        return F.sort_array(F.array_compact(F.transform(merged, paired)))

    return _bind_once(
        F.sort_array(F.concat(earliest(first, 0), earliest(second, 1))), matches
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Write a fingerprint as ``position:HASH`` entries between spaces, with the hash in hexadecimal."""
    entries = F.transform(
        fingerprint,
        lambda pick: F.concat(
            pick["position"].cast("string"), F.lit(":"), F.hex(pick["hash"])
        ),
    )
    return F.array_join(entries, " ")
