"""SentencePiece normalization rules, such as NFKC, applied as a deterministic transducer over UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelrank.llm.texts import from_utf8_buffers, to_utf8_buffers

# Bit masks for a unit of the model file's double-array trie: an arc's label and flags, or a final state's output.
_LABEL = 0x800000FF
_IS_FINAL = 1 << 8
_FAR_TARGET = 1 << 9
_OUTPUT = 0x7FFFFFFF


class CharacterMap:
    """A model's precompiled rules, serialized as the trie size, the trie and the null-terminated replacements."""

    def __init__(self, serialized: bytes) -> None:
        trie_size = int.from_bytes(serialized[:4], "little")
        units = np.frombuffer(serialized, "<u4", trie_size // 4, 4)
        self.labels = units & _LABEL
        self.is_final = units & _IS_FINAL != 0
        self.outputs = units & _OUTPUT
        offsets = np.where(units & _FAR_TARGET, units >> 10 << 8, units >> 10)
        self.targets = np.arange(len(units), dtype=np.uint32) ^ offsets
        self.replacements = pa.array(serialized[4 + trie_size :].decode().split("\0"))
        self.ends = np.flatnonzero(
            np.frombuffer(serialized, np.uint8, offset=4 + trie_size) == 0
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and replacement index of the longest match at each character, within its own text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        lengths, outputs = np.zeros((2, len(data)), np.int32)
        start = np.flatnonzero(data >> 6 != 0b10).astype(np.int32)
        depth = 0
        state = np.full(len(start), self.targets[0])
        while len(start):
            byte, depth = data[start + depth], depth + 1
            arc = state ^ byte
            has_arc = self.labels[arc] == byte
            start, arc = start[has_arc], arc[has_arc]
            is_final = self.is_final[arc]
            is_active = ~is_boundary[start + depth]
            state = self.targets[arc]
            lengths[start[is_final]], outputs[start[is_final]] = (
                depth,
                self.outputs[state[is_final]],
            )
            start, state = start[is_active], state[is_active]
        starts = np.flatnonzero(lengths)
        return (
            starts,
            starts + lengths[starts],
            np.searchsorted(self.ends, outputs[starts]),
        )

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Normalize non-null texts by replacing leftmost-longest matches and copying unmatched characters."""
        data, offsets = to_utf8_buffers(texts)
        starts, stops, replacements = self._longest_matches(data, offsets)
        # Select each match that no earlier match overlaps, then repeatedly the first match after a selected one.
        selected = np.r_[starts, len(data)] >= np.r_[0, np.maximum.accumulate(stops)]
        next_match = np.searchsorted(starts, stops)
        frontier = np.flatnonzero(selected[:-1])
        while len(frontier := next_match[frontier][~selected[next_match[frontier]]]):
            selected[frontier] = True
        starts, stops, replacements = (
            values[selected[:-1]] for values in (starts, stops, replacements)
        )

        splits = np.unique(np.r_[offsets, starts, stops])
        segments = np.arange(len(splits) - 1)
        segments[np.searchsorted(splits, starts)] = len(segments) + replacements
        rewritten, bounds = to_utf8_buffers(
            pa.concat_arrays([from_utf8_buffers(data, splits), self.replacements]).take(
                segments
            )
        )
        return from_utf8_buffers(rewritten, bounds[np.searchsorted(splits, offsets)])
