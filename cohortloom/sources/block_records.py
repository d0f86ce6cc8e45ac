"""Assemble multiline records within the task that reads them, where no other block is needed.

The quote state at the start of a block is unknown. However, most lines with a quoted field end in the same state
regardless of their initial state, so the state is known from that point on. Only earlier lines, and those of a record
that spans a batch boundary, remain unresolved.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "file_path string, block long, line_text string, position long"

_OUTSIDE, _INSIDE, _UNKNOWN = range(3)


def join_lines(
    max_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield complete records with a null ``position``, and unresolved lines numbered consecutively per block.

    Lines must be ordered within each block. Each has flags for whether it ends inside quotes when it starts outside
    them (``opens``) and when it starts inside them (``stays``). No lines are buffered between batches.
    """
    for _, block_batches in groupby(
        _split_batches_by_block(batches),
        lambda batch: (batch["file_path"][0], batch["block"][0]),
    ):
        state, last_change, n_unresolved = _UNKNOWN, -1, 0
        for lines in block_batches:
            opens, stays = (
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("opens", "stays")
            )
            n_lines, index = len(lines), np.arange(len(lines))
            end_states = _compute_line_end_states(opens, stays, state)
            record_start = _latest(np.append(state, end_states[:-1]) == _OUTSIDE)
            record_end = n_lines - 1 - _latest(end_states[::-1] == _OUTSIDE)[::-1]
            is_complete = (
                (record_start >= 0)
                & (record_end < n_lines)
                & (record_end - record_start < max_lines)
            )

            # A line at least max_lines past the last possible quote state change is its own record in either state.
            change_indices = _latest(opens | ~stays, last_change)
            is_resolved = is_complete | (index - change_indices >= max_lines)

            offsets = np.flatnonzero(~is_complete | (record_start == index))
            line_groups = pa.LargeListArray.from_arrays(
                np.append(offsets, n_lines), lines["line_text"]
            )
            joined_text = pc.binary_join(
                line_groups, pa.scalar("\n", lines["line_text"].type)
            )
            positions = n_unresolved + np.cumsum(~is_resolved[offsets])
            output_batch = (
                lines.select(["file_path", "block"])
                .take(offsets)
                .append_column("line_text", joined_text)
            )
            yield output_batch.append_column(
                "position", pa.array(positions, mask=is_resolved[offsets])
            )
            state = end_states[-1]
            last_change = change_indices[-1] - n_lines
            n_unresolved = positions[-1]


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches at file and block boundaries."""
    for batch in filter(len, batches):
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("file_path", "block")
        )
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *np.union1d(*run_ends)])
        )


def _compute_line_end_states(
    opens: np.ndarray, stays: np.ndarray, start: int
) -> np.ndarray:
    """Compute the quote state at the end of each line from the last known state and the number of toggles since."""
    toggle_counts = np.cumsum(opens & ~stays)
    last_reset = _latest(opens == stays)
    propagated_states = _UNKNOWN if start == _UNKNOWN else (start + toggle_counts) % 2
    return np.where(
        last_reset >= 0,
        (opens[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2,
        propagated_states,
    )


def _latest(marked: np.ndarray, default: int = -1) -> np.ndarray:
    """Return the index of the last true value at or before each position, or ``default`` if there is none."""
    return np.maximum.accumulate(np.where(marked, np.arange(len(marked)), default))
