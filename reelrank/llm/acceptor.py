"""Build a minimal acceptor for one task's vocabulary and compose it with a single-edit transducer and itself.

The acceptor has one initial state per word partition and a single final state, which every word
reaches via the ``END`` symbol. Each arc stores the number of words that sort before it, so summing along
a path yields the word's row index (Lucchesi and Kowaltowski, 1993) and no strings are needed during traversal.
Traversal is vectorized across all paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.batches import search_sorted_ids, parent_indices
from reelrank.llm.texts import to_code_points, to_utf8_buffers

# End-of-word label. All other arcs are labelled with their code point plus one.
END = 0

_LABEL_BITS = 21
_LABEL_MASK = (1 << _LABEL_BITS) - 1
_PATHS_AT_ONCE = 1 << 18


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset within its group."""
    parents = parent_indices(counts)
    return parents, np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]


def _split_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split paths into contiguous batches with bounded total fan-out."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // _PATHS_AT_ONCE, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


def _build_trie(
    words: pa.Array, partitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie and return each arc's source node (in ascending order), label and source node height.

    Root nodes are numbered first, followed by the target node of each arc.
    """
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    symbols = np.insert(
        to_code_points(words).astype(np.int64) + 1, np.cumsum(lengths), END
    )
    n_roots = n_nodes = partitions[-1] + 1
    nodes = partitions
    positions = np.cumsum(lengths + 1) - lengths - 1
    levels = []
    while len(positions):
        arcs = nodes << _LABEL_BITS | symbols[positions]
        is_new = np.diff(arcs, prepend=-1) != 0
        has_next = symbols[positions] != END
        levels.append(arcs[is_new])
        nodes = (n_nodes - 1 + np.cumsum(is_new))[has_next]
        positions = positions[has_next] + 1
        n_nodes += len(levels[-1])

    arcs = np.concatenate(levels)
    heights = np.zeros(n_nodes, np.int32)
    sources = arcs >> _LABEL_BITS
    for start, stop in reversed(
        list(pairwise(accumulate(map(len, levels), initial=0)))
    ):
        np.maximum.at(
            heights, sources[start:stop], heights[n_roots + start : n_roots + stop] + 1
        )
    return sources, arcs & _LABEL_MASK, heights[sources]


@dataclass(frozen=True)
class Acceptor:
    """A minimal acyclic automaton. State 0 is final; the arcs of state ``s`` start at ``first[s]``, sorted by label.

    State ``s`` accepts ``sizes[s]`` words. For each arc, ``keys`` packs its source state and label, and
    ``skipped`` counts the words that its source state accepts through smaller labels.
    """

    initial: np.ndarray
    first: np.ndarray
    degrees: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def minimal(cls, words: pa.Array, partitions: np.ndarray) -> Acceptor:
        """Build the minimal acceptor for ``words``, which must be sorted and distinct within each partition.

        The ids in ``partitions`` must be consecutive and start at 0.
        Trie nodes with identical outgoing arcs are merged bottom-up (Revuz, 1992).
        """
        sources, labels, heights = _build_trie(words, partitions)
        n_roots = partitions[-1] + 1
        node_to_state = np.zeros(n_roots + len(sources), np.int64)
        sizes = np.ones(1, np.int64)
        level_codes, degrees = [], [[0]]
        for arcs in np.split(
            np.argsort(heights, kind="stable"), np.cumsum(np.bincount(heights))[1:-1]
        ):
            node_starts = np.flatnonzero(np.diff(sources[arcs], prepend=-1))
            codes = node_to_state[n_roots + arcs] << _LABEL_BITS | labels[arcs]
            buffers = [
                None,
                pa.py_buffer(np.r_[node_starts, len(arcs)] * codes.itemsize),
                pa.py_buffer(codes),
            ]
            signatures = pa.Array.from_buffers(
                pa.large_binary(), len(node_starts), buffers
            ).dictionary_encode()
            node_to_state[sources[arcs[node_starts]]] = (
                len(sizes) + signatures.indices.to_numpy()
            )

            data, offsets = to_utf8_buffers(signatures.dictionary)
            level_codes.append(data.view(np.int64))
            degrees.append(np.diff(offsets) // codes.itemsize)
            sizes = np.r_[
                sizes,
                np.add.reduceat(
                    sizes[level_codes[-1] >> _LABEL_BITS],
                    offsets[:-1] // codes.itemsize,
                ),
            ]

        codes = np.concatenate(level_codes)
        degrees = np.concatenate(degrees)
        first_arcs = np.cumsum(degrees) - degrees
        arc_sources = parent_indices(degrees)
        targets = codes >> _LABEL_BITS
        prefix_sums = np.cumsum(sizes[targets]) - sizes[targets]
        keys = arc_sources << _LABEL_BITS | codes & _LABEL_MASK
        return cls(
            node_to_state[:n_roots],
            first_arcs,
            degrees,
            sizes,
            keys,
            targets,
            prefix_sums - prefix_sums[first_arcs[arc_sources]],
        )

    def label(self, arcs: np.ndarray) -> np.ndarray:
        return self.keys[arcs] & _LABEL_MASK

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every outgoing arc of ``states``, return its source's index in ``states`` and its arc index."""
        parents, offsets = _expand_counts(self.degrees[states])
        return parents, self.first[states][parents] + offsets

    def find(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the arc for each (state, label) pair, returning arc indices and a mask of those found."""
        return search_sorted_ids(self.keys, states << _LABEL_BITS | labels)

    def follow(self, arcs: np.ndarray, word_ids: np.ndarray) -> list[np.ndarray]:
        """Advance each path by one arc and return the updated states and word ids."""
        return [self.targets[arcs], word_ids + self.skipped[arcs]]


def _apply_edit_arcs(
    acceptor: Acceptor, states: np.ndarray, word_ids: np.ndarray, input_arcs: np.ndarray
) -> np.ndarray:
    """Apply the transducer's edit arcs, with both sides starting in ``states`` and the input following ``input_arcs``.

    An edit either substitutes a greater symbol or inserts a different symbol before the current one.
    It is therefore always the first difference between two words, so each pair has exactly one path.
    Returns four rows: input states, input word ids, output states and output word ids.
    """
    parents, output_arcs = acceptor.arcs_of(states)
    input_arcs = input_arcs[parents]
    word_ids = word_ids[parents]
    input_labels = acceptor.label(input_arcs)
    output_labels = acceptor.label(output_arcs)
    paths = np.stack(
        [
            *acceptor.follow(input_arcs, word_ids),
            *acceptor.follow(output_arcs, word_ids),
        ]
    )

    insert_candidates = np.flatnonzero(
        (output_labels != END) & (output_labels != input_labels)
    )
    next_arcs, found = acceptor.find(
        paths[2, insert_candidates], input_labels[insert_candidates]
    )
    insertions = paths[:, insert_candidates[found]]
    insertions[2:] = acceptor.follow(next_arcs[found], insertions[3])
    return np.hstack(
        [paths[:, (input_labels != END) & (input_labels < output_labels)], insertions]
    )


def _match_common_suffixes(
    acceptor: Acceptor, edited_paths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield word id pairs whose suffixes match after the edit.

    Once both sides reach the same state they share all its suffixes, so those pairs need no further traversal.
    """
    stack = [edited_paths]
    while stack:
        paths = stack.pop()
        has_converged = paths[0] == paths[2]
        parents, offsets = _expand_counts(acceptor.sizes[paths[0, has_converged]])
        yield paths[1::2, has_converged][:, parents] + offsets

        active_paths = paths[:, ~has_converged]
        for batch in _split_by_cost(acceptor.degrees[active_paths[0]]):
            input_states, input_ids, output_states, output_ids = active_paths[:, batch]
            parents, input_arcs = acceptor.arcs_of(input_states)
            output_arcs, found = acceptor.find(
                output_states[parents], acceptor.label(input_arcs)
            )
            parents = parents[found]
            next_paths = *acceptor.follow(
                input_arcs[found], input_ids[parents]
            ), *acceptor.follow(output_arcs[found], output_ids[parents])
            stack.append(np.stack(next_paths))


def find_one_edit_pairs(
    acceptor: Acceptor, prefix_limits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield word pairs at edit distance 1 as two-row arrays of word ids (row indices).

    Pairs come from composing the acceptor with a single-edit transducer and itself; the composed states
    are expanded lazily. For each initial state, the prefix before the edit is shorter than its entry in
    ``prefix_limits``. Each pair appears once, shorter word first, with ties broken lexicographically.
    """
    states = acceptor.initial
    word_ids = np.cumsum(acceptor.sizes[states]) - acceptor.sizes[states]
    while len(states):
        parents, input_arcs = acceptor.arcs_of(states)
        states = states[parents]
        word_ids = word_ids[parents]
        prefix_limits = prefix_limits[parents] - 1
        branch_indices = np.flatnonzero(acceptor.degrees[states] > 1)
        for batch in map(
            branch_indices.__getitem__,
            _split_by_cost(acceptor.degrees[states[branch_indices]]),
        ):
            yield from _match_common_suffixes(
                acceptor,
                _apply_edit_arcs(
                    acceptor, states[batch], word_ids[batch], input_arcs[batch]
                ),
            )
        states, word_ids = acceptor.follow(input_arcs, word_ids)
        can_branch = (prefix_limits > 0) & (acceptor.sizes[states] > 1)
        states = states[can_branch]
        word_ids = word_ids[can_branch]
        prefix_limits = prefix_limits[can_branch]
