"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer composes four stages. The *normaliser* applies the model's character map, adds the
leading space and treats ``▁`` as a space. The *lexicon* is a trie that consumes a piece's characters,
emits its id and returns to the start state. The *byte fallback* adds an arc for each out-of-vocabulary
character, emitting its UTF-8 bytes. The *grammar* weights each piece given the previous one.

For a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
so their sum is meaningless. However, a segmentation matches the BPE output if and only if every
adjacent pair is the BPE encoding of its concatenated text (Berglund and van der Merwe, 2023).
The BPE grammar therefore assigns all other pairs infinite weight (the tropical semiring's zero).
In both cases, the shortest path through the composition with a text is the model's encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelrank.functions.batches import parent_indices, to_list_array
from reelrank.llm.character_map import CharacterMap
from reelrank.llm.texts import from_utf8_buffers, sum_by_row, to_utf8_buffers

SPACE_MARK = "▁"

# Protobuf field numbers, enum values and unknown-token constants of the SentencePiece model format.
_TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC = 2, 3, 5
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)
_PIECES, _PIECE_TYPE = 1, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "

_NUM_CODE_POINTS = 0x110000
_CACHE_SLOTS = 1_048_573
_LATTICE_CHARACTERS = 1 << 17


class Lattice(NamedTuple):
    """Arcs between character positions, each emitting one piece. Fallback arcs use the unknown id."""

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each top-level field of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] > 127:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : (pos := pos + size)]


class _SparseTable:
    """An integer-keyed map with vectorised lookup and a default for missing keys."""

    def __init__(self, entries: dict[int, float], default: float) -> None:
        self.keys = pd.Index(list(entries), np.int64)
        self.values = np.array([*entries.values(), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


class _MergeGrammar:
    """Checks which pieces can be adjacent in a BPE encoding. Arcs are computed lazily and cached."""

    def __init__(self, ids: dict[str, int], costs: np.ndarray) -> None:
        self.size = len(costs)
        splits = (
            (piece, piece[:pos], piece[pos:])
            for piece in ids
            for pos in range(1, len(piece))
        )
        merges = {
            ids[a] * self.size + ids[b]: costs[ids[piece]]
            for piece, a, b in splits
            if a in ids and b in ids
        }
        self.merge_costs = _SparseTable(merges, np.inf)

        # Run BPE on each piece's text, recording the first symbol, last symbol and next merge cost at each step.
        shape = self.size, max(map(len, ids))
        self.first = np.tile(np.arange(self.size, dtype=np.int32)[:, None], shape[1])
        self.last = self.first.copy()
        self.next_cost = np.full(shape, np.inf, np.float32)
        self.reachable = np.ones(self.size, bool)
        piece_costs = {piece: float(costs[piece_id]) for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                candidates = [
                    (piece_costs.get(a + b, np.inf), pos)
                    for pos, (a, b) in enumerate(pairwise(symbols))
                ]
                cost, pos = min(candidates, default=(np.inf, 0))
                self.first[piece_id, step], self.last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self.next_cost[piece_id, step] = cost
                if cost == np.inf:
                    break
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1
        self.memo: np.ndarray | None = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs with no merge across their boundary, replaying merges by lowest cost, then leftmost position."""
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pair_idx):
            left_cost = self.next_cost[left, left_step]
            right_cost = self.next_cost[right, right_step]
            cross_cost = self.merge_costs[
                self.last[left, left_step] * np.int64(self.size)
                + self.first[right, right_step]
            ]
            merged = (cross_cost < left_cost) & (cross_cost <= right_cost)
            is_valid[pair_idx[merged]] = False
            state = (
                pair_idx,
                left,
                right,
                left_step + (left_cost <= right_cost),
                right_step + (left_cost > right_cost),
            )
            active = ~merged & (np.minimum(left_cost, right_cost) < np.inf)
            pair_idx, left, right, left_step, right_step = (
                values[active] for values in state
            )
        return is_valid

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.memo is None:
            self.memo = np.full(_CACHE_SLOTS, -1, np.int64)
        pair_keys = left * self.size + right
        entries = self.memo[pair_keys % _CACHE_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            codes, new_keys = pd.factorize(pair_keys[cache_misses])
            results = self.memo[new_keys % _CACHE_SLOTS] = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self.size))
            )
            entries[cache_misses] = results[codes]
        return entries & 1 == 1


class PieceTransducer:
    """A compiled unigram or BPE model. User-defined symbols and denormalisation rules are not supported."""

    def __init__(self, model: bytes) -> None:
        fields = list(_parse_protobuf_fields(model))
        trainer, normalizer, denormalizer = (
            dict(
                _parse_protobuf_fields(
                    b"".join(payload for number, payload in fields if number == spec)
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC)
        )
        piece_types = {
            dict(_parse_protobuf_fields(piece)).get(_PIECE_TYPE)
            for number, piece in fields
            if number == _PIECES
        }
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_custom_decoding = denormalizer.get(_CHARACTER_MAP) or not normalizer.get(
            _ESCAPE_WHITESPACES, True
        )
        has_unsupported_pieces = trainer.get(_WHITESPACE_AS_SUFFIX) or piece_types & {
            _USER_DEFINED,
            _UNUSED,
        }
        if (
            model_type not in (_UNIGRAM, _BPE)
            or has_custom_decoding
            or has_unsupported_pieces
        ):
            raise ValueError(
                "Only plain unigram and BPE models without symbols or decoding rules of their own work."
            )
        self.character_map = (
            CharacterMap(rules) if (rules := normalizer.get(_CHARACTER_MAP)) else None
        )
        self.adds_prefix = bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
        self.squeezes_spaces = bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True))

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.unknown = vocabulary.unk_id()
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(vocabulary)):
            text = vocabulary.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if vocabulary.is_byte(piece_id):
                byte_ids[value := int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([value]))
            elif vocabulary.is_control(piece_id) or piece_id == self.unknown:
                surfaces.append(_UNKNOWN_SURFACE.encode() * (piece_id == self.unknown))
            else:
                ids[text] = piece_id
                surfaces.append(text.encode())
        self.surfaces = pa.array(surfaces, pa.binary())
        self.opens_word = np.isin(
            np.arange(len(surfaces)),
            [piece_id for text, piece_id in ids.items() if text[0] == " "],
        )
        self.byte_ids = (
            np.array([byte_ids[value] for value in range(256)]) if byte_ids else None
        )
        self.spans_words = any(" " in text.lstrip(" ") for text in ids)
        self._compile_lexicon(ids)

        costs = -np.array(
            [vocabulary.get_score(piece_id) for piece_id in range(len(vocabulary))]
        )
        self.grammar = _MergeGrammar(ids, costs) if model_type == _BPE else None
        costs[self.unknown] = costs[list(ids.values())].max() + _UNKNOWN_PENALTY
        self.weights = (
            np.where(self.grammar.reachable, 1.0, np.inf) if self.grammar else costs
        )

    def _compile_lexicon(self, ids: dict[str, int]) -> None:
        arcs: dict[int, int] = {}
        final_states = {}
        for text, piece_id in ids.items():
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state * _NUM_CODE_POINTS + ord(character), len(arcs) + 1
                )
            final_states[state] = piece_id
        self.arcs = _SparseTable(arcs, 0)
        self.outputs = np.array(
            [final_states.get(state, -1) for state in range(len(arcs) + 1)]
        )

    def normalise(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split where every path visits the start state. Return the words and per-text counts."""
        texts = raw_texts = texts.cast(pa.string())
        if self.character_map:
            texts = self.character_map.rewrite(texts)
        if self.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE_MARK}",
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_prefix:
            is_empty = pc.equal(texts if self.squeezes_spaces else raw_texts, "")
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = to_utf8_buffers(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            boundaries[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return from_utf8_buffers(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def compose(self, code_points: np.ndarray, limits: np.ndarray) -> Lattice:
        """Build the lattice by traversing the lexicon from all positions at once, each up to its limit."""
        start = np.arange(len(code_points))
        state = np.zeros(len(code_points), np.int64)
        matches = []
        while len(start):
            stop = start + len(matches) + 1
            state = self.arcs[state * _NUM_CODE_POINTS + code_points[stop - 1]]
            piece = self.outputs[state]
            if not matches:
                piece[piece < 0] = self.unknown
            accepted = np.flatnonzero(piece >= 0)
            active = np.flatnonzero((state > 0) & (stop < limits[start]))
            matches.append((start[accepted], stop[accepted], piece[accepted]))
            start, state = start[active], state[active]
        return Lattice(*map(np.concatenate, zip(*matches)))

    def shortest_path(self, lattice: Lattice, size: int) -> Lattice:
        """Return the arcs of the minimum-weight path from 0 to ``size``, preferring the longer last piece on ties.

        Positions that no arc spans split the lattice into independent segments, which are relaxed
        together, one position at a time. Under the merge grammar, each prefix has only one
        finite-weight path, so one state per position is enough for both unigram and BPE models.
        """
        positions = np.arange(size + 1)
        max_stop = positions.copy()
        np.maximum.at(max_stop, lattice.start + 1, lattice.stop)
        is_boundary = np.maximum.accumulate(max_stop) == positions
        depth = (
            lattice.stop - np.maximum.accumulate(positions * is_boundary)[lattice.start]
        )
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")

        distance = np.full(size + 1, np.inf)
        predecessor = np.zeros(size + 1, np.int64)
        last_piece = np.full(size + 1, self.unknown)
        for low, high in pairwise(np.cumsum(np.bincount(depth)).tolist()):
            start, stop, piece = (values[order[low:high]] for values in lattice)
            starts_segment = is_boundary[start]
            path_cost = (
                np.where(starts_segment, 0, distance[start]) + self.weights[piece]
            )
            if self.grammar:
                path_cost[
                    ~self.grammar.allows(
                        np.where(starts_segment, self.unknown, last_piece[start]), piece
                    )
                ] = np.inf
            np.minimum.at(distance, stop, path_cost)
            best = np.flatnonzero(path_cost == distance[stop])
            predecessor[stop[best]], last_piece[stop[best]] = start[best], piece[best]

        on_path = is_boundary.copy()
        frontier = np.flatnonzero(is_boundary)
        while len(frontier := predecessor[frontier][~on_path[predecessor[frontier]]]):
            on_path[frontier] = True
        stops = np.flatnonzero(on_path)[1:]
        return Lattice(predecessor[stops], stops, last_piece[stops])

    def _encode_some(self, words: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        bounds = np.searchsorted(byte_offsets, offsets)
        path = self.shortest_path(
            self.compose(code_points, np.repeat(bounds[1:], np.diff(bounds))),
            len(code_points),
        )

        ids = path.piece
        id_counts = np.ones(len(path.piece), np.int64)
        if (
            self.byte_ids is not None
            and (is_fallback := path.piece == self.unknown).any()
        ):
            byte_lengths = byte_offsets[path.stop] - byte_offsets[path.start]
            id_counts[is_fallback] = byte_lengths[is_fallback]
            ids = np.repeat(ids, id_counts)
            ids[ids == self.unknown] = self.byte_ids[
                data[np.repeat(is_fallback, byte_lengths)]
            ]
        return to_list_array(
            ids.astype(np.int32),
            sum_by_row(id_counts, np.diff(np.searchsorted(path.start, bounds))),
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the piece ids for each non-empty word produced by ``normalise``."""
        chunk_ids = to_utf8_buffers(words)[1][:-1] // _LATTICE_CHARACTERS
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(words)]
        return pa.concat_arrays(
            [self._encode_some(words[low:high]) for low, high in pairwise(boundaries)]
        )

    def fuse_unknowns(self, encoded: pa.Array) -> pa.Array:
        """Collapse consecutive unknown ids, as SentencePiece does for models without byte fallback."""
        if self.byte_ids is not None:
            return encoded
        ids = encoded.flatten().to_numpy()
        lengths = encoded.value_lengths().to_numpy()
        mask = (
            (ids != self.unknown)
            | (np.diff(ids, prepend=-1) != 0)
            | (np.diff(parent_indices(lengths), prepend=-1) != 0)
        )
        return to_list_array(ids[mask], sum_by_row(mask, lengths))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode with the inverse transducer, which has one path per id list. Null lists and ids yield empty text."""
        ids = encoded.flatten()
        lengths = encoded.value_lengths().fill_null(0).to_numpy()
        if pc.any(
            pc.or_(pc.less(ids, 0), pc.greater_equal(ids, len(self.surfaces)))
        ).as_py():
            raise ValueError(
                f"Piece ids must lie between 0 and {len(self.surfaces) - 1}."
            )
        data, offsets = to_utf8_buffers(self.surfaces.take(ids).fill_null(b""))
        bounds = offsets[np.r_[0, np.cumsum(lengths)]]
        starts, stops = bounds[:-1].copy(), bounds[1:]
        if self.adds_prefix or self.squeezes_spaces:
            non_empty = np.flatnonzero(stops > starts)
            first_visible = ids.take(
                np.searchsorted(offsets, starts[non_empty], side="right") - 1
            )
            starts[non_empty] += self.opens_word[first_visible.to_numpy()]
        return pa.array(
            [
                str(data[low:high], "utf-8", "replace")
                for low, high in zip(starts, stops)
            ],
            pa.string(),
        )
