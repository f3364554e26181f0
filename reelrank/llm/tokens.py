"""Tokenize chunks of text into hashed words with offsets, for models that process every word of a corpus."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.texts import to_code_points

KEY_TYPE = np.dtype("<u4")
# The features hashed for each token, in the column order of ``Tokens.keys``.
KEY_FEATURES = ("word", "stem", "ending")

_STEM, _ENDING = 5, 3
_NUM_CHAR_POSITIONS = 256


class Tokens(NamedTuple):
    """Flattened tokens: a row of ``keys`` per token, code point offsets within each text, and token counts per text."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def mix32(keys: np.ndarray, salt: int) -> np.ndarray:
    """Salt 32-bit keys and mix them with the MurmurHash3 finalizer."""
    keys = keys + KEY_TYPE.type(salt * 0x9E3779B9 % (1 << 32))
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        keys ^= keys >> shift
        keys *= KEY_TYPE.type(multiplier)
    return keys ^ keys >> 16


def shift_within_texts(values: np.ndarray, counts: np.ndarray, step: int) -> np.ndarray:
    """Lag (``step`` 1) or lead (``step`` -1) token values within each text, filling with 0 at text boundaries."""
    shifted = np.roll(values, step)
    ends = np.cumsum(counts)[counts > 0]
    shifted[ends - (counts[counts > 0] if step == 1 else 1)] = 0
    return shifted


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and map every other code point to 0."""
    lookup = (np.bincount(code_points, minlength=1) > 0).astype(KEY_TYPE)
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LMN"
            else 0
        )
    return lookup.take(code_points)


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into runs of letters, marks and digits, and hash their ``KEY_FEATURES``, ignoring case."""
    folded = _fold_case(to_code_points(texts, " "))
    in_word = folded > 0
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    chars, lengths = folded[in_word], ends - starts
    word_offsets = np.cumsum(lengths) - lengths

    # Weight characters by their position in the word, so any prefix hash is a difference within one cumulative sum.
    weights = mix32(np.arange(_NUM_CHAR_POSITIONS, dtype=KEY_TYPE), 1) | 1
    positions = np.resize(
        np.arange(_NUM_CHAR_POSITIONS, dtype=np.uint8), len(chars)
    ) - word_offsets.astype(np.uint8).repeat(lengths)
    prefix_sums = np.zeros(len(chars) + 1, KEY_TYPE)
    np.cumsum(chars * weights.take(positions), out=prefix_sums[1:])
    word, stem = (
        prefix_sums[word_offsets + length] - prefix_sums[word_offsets]
        for length in (lengths, np.minimum(lengths, _STEM))
    )
    suffix = sum(
        chars[word_offsets + np.maximum(lengths - 1 - i, 0)] * weights[i]
        for i in range(_ENDING)
    )
    keys = np.column_stack(
        [mix32(key, salt) for salt, key in enumerate((word, stem, suffix))]
    )

    text_offsets = np.r_[0, np.cumsum(pc.utf8_length(texts).to_numpy() + np.int64(1))]
    counts = np.diff(np.searchsorted(starts, text_offsets))
    base_offsets = text_offsets[:-1].repeat(counts)
    return Tokens(keys, starts - base_offsets, ends - base_offsets, counts)
