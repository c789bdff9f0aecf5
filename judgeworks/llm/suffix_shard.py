"""Suffix-array search over one shard of document pieces, in which equal windows are co-located."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from judgeworks.llm.external_memory import SpillableArray, Workspace
from judgeworks.llm.induced_sort import iter_suffixes_descending
from judgeworks.llm.texts import Texts

ORIGIN_COLUMNS = ["id", "variant", "start"]

_SEPARATOR = 0xFF


class SuffixShard:
    """Buffers pieces, sorts their suffixes and reports the windows that also occur earlier."""

    def __init__(self, length: int, workspace: Workspace):
        self._length, self._workspace = length, workspace
        self._text, self._bounds, self._origins = (
            SpillableArray(workspace) for _ in range(3)
        )
        self._bounds.append(np.zeros(1, np.int64))

    @property
    def n_bytes(self) -> int:
        """The size of the buffered text in bytes."""
        return self._text.n_bytes

    def add(self, pieces: pa.RecordBatch) -> None:
        """Add rows with ``piece`` and ``ORIGIN_COLUMNS``. A window must not be added twice."""
        texts = Texts.of(pieces["piece"])
        self._bounds.append(
            self.n_bytes + texts.offsets[1:] + np.arange(len(pieces)) + 1
        )
        self._text.append(np.insert(texts.data, texts.offsets[1:], _SEPARATOR))
        self._origins.append(get_origin_matrix(pieces))

    def repeats(self) -> Iterator[list[np.ndarray]]:
        """Yield ``ORIGIN_COLUMNS`` and ``n_windows`` for the runs of repeated windows."""
        if not self.n_bytes:
            return
        text = self._text.finish()
        bounds = self._bounds.finish()
        origins = self._origins.finish()

        def get_origins(positions: np.ndarray) -> list[np.ndarray]:
            piece_indices = bounds.searchsorted(positions, "right") - 1
            *key_columns, start = origins[piece_indices].T
            return [*key_columns, start + positions - bounds[piece_indices]]

        is_repeated = self._workspace.zeros(len(text), bool)
        # A group of equal windows can span batches, so carry its earliest window over to the next.
        carryover = np.zeros((2, 0), np.int64)
        for windows in self._equal_windows(text, bounds):
            windows = np.hstack([carryover, windows])
            windows = windows[
                :, np.lexsort([*reversed(get_origins(windows[1])), windows[0]])
            ]
            is_earliest = np.diff(windows[0], prepend=-1) != 0
            is_repeated[windows[1, ~is_earliest]] = True
            carryover = windows[:, is_earliest][:, -1:]
        for block in self._workspace.slices(len(text)):
            run_bounds = np.flatnonzero(
                np.diff(is_repeated[block], prepend=False, append=False)
            )
            yield [
                *get_origins(run_bounds[::2] + block.start),
                run_bounds[1::2] - run_bounds[::2],
            ]

    def _equal_windows(
        self, text: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``[groups, positions]`` for the windows that equal a neighbour in suffix order."""
        last_position = 0
        last_matched = False
        n_groups = 0
        for positions, lcp in iter_suffixes_descending(
            text, 256, self._length, self._workspace
        ):
            matches_prev = np.append(False, lcp >= self._length)
            windows = np.stack(
                [
                    n_groups + (~matches_prev).cumsum() - 1,
                    np.append(last_position, positions),
                ]
            )
            n_groups, last_position = windows[:, -1]
            # A window that matches its predecessor is yielded immediately; a group's first window
            # is yielded with its second. Entry 0 is the last entry of the previous batch.
            is_group_start = ~matches_prev & np.append(matches_prev[1:], False)
            is_group_start[0] &= not last_matched
            last_matched = matches_prev[-1]
            windows = windows[:, matches_prev | is_group_start]
            piece_ends = bounds[bounds.searchsorted(windows[1], "right")] - 1
            yield windows[:, windows[1] + self._length <= piece_ends]


def get_origin_matrix(pieces: pa.RecordBatch) -> np.ndarray:
    """Return the batch's ``ORIGIN_COLUMNS`` as a matrix."""
    return np.column_stack([pieces[name].to_numpy() for name in ORIGIN_COLUMNS])
