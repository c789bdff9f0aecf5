"""Online bin packing with the sum-of-squares algorithm (Csirik et al., Journal of the ACM, 2006)."""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_INFEASIBLE_COST = np.iinfo(np.int32).max


class Piece(NamedTuple):
    """Consecutive tokens from one document, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Tracks partially filled windows by fill level; ``counts[level]`` is the number at each level.

    Each piece is placed to minimise the sum of squared counts. This keeps gaps of all sizes
    available, so later pieces often fill one exactly.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.n_open = 0
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or 0 for a new window. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        cost_delta = 2 * self.counts[size:] + 1
        cost_delta[-1] = 0
        cost_delta[1:] = np.where(
            source_counts[1:],
            cost_delta[1:] - 2 * source_counts[1:] + 1,
            _INFEASIBLE_COST,
        )
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece of at most ``capacity`` tokens. Returns its window if that is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1
        return None

    def drain(self) -> list[Window]:
        """Remove and return all open windows, fullest first."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts)
        return [self._take(level) for level in levels[::-1]]

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_open: int, top_up: bool
) -> Iterator[Window]:
    """Pack documents in input order, splitting long ones into full windows and a remainder.

    Open windows are flushed whenever their count reaches ``max_open``, and at the end. With
    ``top_up``, each flush splits the emptiest windows to fill the others, leaving at most one
    partially filled.
    """
    packer = SumOfSquaresPacker(capacity)

    def flush() -> Iterable[Window]:
        return _top_up_windows(packer.drain(), capacity) if top_up else packer.drain()

    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        # Copy the slice so that it does not keep a long document's entire token array in memory.
        if full_window := packer.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if packer.n_open >= max_open:
            yield from flush()
    yield from flush()


def _top_up_windows(
    windows_fullest_first: list[Window], capacity: int
) -> Iterator[Window]:
    windows = deque(windows_fullest_first)
    while windows:
        window = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap and windows:
            moved_piece, remainder = windows[-1].pop().cut(gap)
            window.append(moved_piece)
            gap -= len(moved_piece.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield window
