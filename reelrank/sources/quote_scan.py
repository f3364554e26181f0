"""Parallel record boundary detection for CSV files with multiline quoted fields.

Whether a line starts inside or outside quotes depends on all preceding lines. Each line is therefore
evaluated from both states, giving a state transition. Each block of a file composes its transitions
into one summary, a prefix scan over the summaries resolves each block's entry state, and the blocks
then concatenate their lines locally. Only fragments of records that cross a block boundary are
shuffled.

A transition resets the state to a fixed value, toggles it or leaves it unchanged. The state after a
sequence of transitions is thus the last reset value XOR the parity of the toggles since then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_ordered_list
from reelrank.functions.batches import to_list_array
from reelrank.operators.skew import fits_broadcast
from reelrank.runtime import materialize

# Matches the contents of a quoted field. Possessive quantifiers avoid a regex stack overflow on very long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

_UNFINISHED_RECORD = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
# Per entry state: whether the block ends inside quotes (exits) and the last line that starts a record, or -1 (begun).
_BLOCK_SUMMARY_SCHEMA = "block string, file_name string, start bigint, shift bigint, exits array<boolean>, begun array<bigint>"


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNFINISHED_RECORD)


def _partition_by_block(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lines to ``blocks`` and add their state transitions, keeping each block contiguous and ordered."""
    if fits_broadcast(blocks):
        lines = lines.join(F.broadcast(blocks), "block")
    else:
        lines = (
            lines.join(blocks, "block")
            .repartition("block")
            .sortWithinPartitions("block", "turn")
        )
    line = F.col("line")
    from_inside = ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
    new_columns = {
        "line_no": F.col("turn") + F.col("shift"),
        "from_outside": has_unclosed_quote(line),
    }
    return lines.withColumns(
        new_columns | {"from_inside": from_inside, "line": line.cast("binary")}
    ).drop("turn")


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a partition's Arrow batches into one iterator of chunks per block."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
        return (
            batch.slice(start, stop - start) for start, stop in pairwise([0, *ends])
        )

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    return (
        block for _, block in groupby(chunks, lambda chunk: chunk["block"][0].as_py())
    )


def _compute_quote_states(chunk: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line of ``chunk`` ends inside a quoted field, given the entry state."""
    from_outside, from_inside = (
        np.r_[in_quotes, chunk[f"from_{state}"]] for state in ("outside", "inside")
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.arange(len(parity)) * (from_outside == from_inside)
    )
    return (from_outside[last_reset_idx] ^ parity[last_reset_idx] ^ parity)[1:]


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        exit_states, last_starts = [False, True], [-1, -1]
        for chunk in block:
            for entry, in_quotes in enumerate(exit_states):
                states = _compute_quote_states(chunk, in_quotes)
                exit_states[entry] = bool(states[-1])
                last_starts[entry] = int(
                    (chunk["line_no"].to_numpy()[~states] + 1).max(
                        initial=last_starts[entry]
                    )
                )
        block_columns = {
            name: chunk[name][:1] for name in ("block", "file_name", "start", "shift")
        }
        yield pa.record_batch(
            block_columns | {"exits": [exit_states], "begun": [last_starts]}
        )


def _resolve_entry_states(summaries: DataFrame) -> DataFrame:
    """Run a prefix scan over each file's summaries to find which blocks start inside quotes (``is_inside``).

    ``continued`` and ``unfinished`` are the first line numbers of the records open at a block's start and end.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    from_outside = F.col("exits")[0]
    from_inside = F.col("exits")[1]
    parity = F.col("swapped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != parity), ignorenulls=True
    ).over(file_window)
    return (
        summaries.withColumn(
            "swapped",
            F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1,
        )
        .withColumn("ends_inside", F.coalesce(last_reset, F.lit(False)) != parity)
        .withColumn("is_inside", F.lag("ends_inside", default=False).over(file_window))
        .withColumn(
            "unfinished",
            F.max(F.greatest(F.expr("begun[int(is_inside)]"), F.lit(0))).over(
                file_window
            ),
        )
        .withColumn("continued", F.lag("unfinished", default=0).over(file_window))
        .withColumn(
            "never_closed",
            F.col("ends_inside") & F.isnull(F.lead("start").over(file_window)),
        )
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a chunk, keeping the first line numbers of the record and fragment."""
    for block in _iter_blocks(batches):
        in_quotes = None
        for chunk in block:
            if in_quotes is None:
                in_quotes = chunk["is_inside"][0].as_py()
                open_record_start = chunk["continued"][0].as_py()
            states = _compute_quote_states(chunk, in_quotes)
            offsets = np.flatnonzero(np.r_[True, ~states[:-1]])
            line_nos = chunk["line_no"].to_numpy()[offsets]
            record_starts = np.r_[
                open_record_start if in_quotes else line_nos[0], line_nos[1:]
            ]
            is_fragment = np.zeros(len(offsets), bool)
            is_fragment[0] = in_quotes
            is_fragment[-1] |= states[-1]
            texts = pc.binary_join(
                to_list_array(chunk["line"], np.diff(offsets, append=len(chunk))), b"\n"
            )
            columns = {
                "file_name": chunk["file_name"].take(offsets),
                "line_no": record_starts,
                "line": texts,
            }
            yield pa.record_batch(
                columns | {"place": line_nos, "is_piece": is_fragment}
            )
            in_quotes = states[-1]
            open_record_start = record_starts[-1]


def join_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assemble the lines of complete files into ``file_name, line_no, line`` records, raising on an unclosed quote.

    ``lines`` is materialized and has ``file_name, block, start, turn, line``, where ``start`` orders a
    file's blocks. ``blocks`` lists the blocks to read, with the offset ``shift`` that converts ``turn``
    to a line number.
    """
    block_states = materialize(
        _resolve_entry_states(
            _partition_by_block(lines, blocks)
            .drop("line")
            .mapInArrow(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA)
        )
    )
    if unclosed := block_states.filter("never_closed").first():
        raise ValueError(
            f"{unclosed.file_name} does not close the quote that opens on line {unclosed.unfinished + 1}."
        )

    block_lines = _partition_by_block(
        lines, block_states.select("block", "shift", "is_inside", "continued")
    ).drop("start", "shift")
    schema = (
        "file_name string, line_no bigint, line binary, place bigint, is_piece boolean"
    )
    merged_lines = materialize(
        block_lines.mapInArrow(_join_lines, schema).withColumn(
            "line", F.col("line").cast("string")
        )
    )
    fragments = merged_lines.filter("is_piece").groupBy("file_name", "line_no")
    complete_records = merged_lines.filter(~F.col("is_piece")).select(
        "file_name", "line_no", "line"
    )
    return complete_records.union(
        fragments.agg(
            F.array_join(collect_ordered_list(F.col("line"), ["place"]), "\n")
        )
    )
