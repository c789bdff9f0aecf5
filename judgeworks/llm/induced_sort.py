"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013), with batched queue operations. A suffix is *L-type* if it is greater than the next one and
*S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
Given the sorted LMS suffixes, an ascending pass sorts the L-type suffixes and a descending pass the
S-type ones: each suffix popped from the priority queue induces its left neighbour, along with its
LCP. The LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text of
ranks. The base case is a reduced text that is only a few blocks long.

The text is run-length encoded, and all suffixes of a run are pushed together. A queue tuple is
``(key, run, lcp, left)``. Its key is the *bucket* of the suffix, which encodes its first symbol,
its type and that symbol's repeat count. ``left`` is the key of the preceding run, or the suffix's
own key if it starts mid-run or at the start of the text. A descending pass negates both. Queues and
results use sequential I/O. The run table needs random access, and is memory-mapped if large.
"""

from collections.abc import Iterator

import numpy as np

from judgeworks.llm.external_memory import (
    ExternalPriorityQueue,
    SpillableArray,
    Workspace,
)
from judgeworks.llm.texts import concat_ranges

_KEY, _RUN, _COMMON, _LEFT = range(4)
_UP, _DOWN = 1, -1
_MIN_BATCH_SIZE = 256
_BASE_CASE_BLOCKS = 16


def iter_suffixes_descending(
    text: np.ndarray, n_symbols: int, cap: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of ``text`` in descending order, as ``(positions, lcp)`` batches.

    ``lcp`` is the length of the prefix shared with the previously yielded suffix, capped at
    ``cap``. Symbols are integers in ``[0, n_symbols)``.
    """
    if not len(text):
        return
    runs = _RunLengthText(text, n_symbols, workspace)
    lms_rows = workspace.collect(_sort_lms_suffixes_descending(text, runs, cap))
    queue = ExternalPriorityQueue(workspace, _reverse_sort_direction(lms_rows))
    # The empty suffix at the end of the text is the smallest, and induces the last run.
    last_run = np.array([runs.count - 1])
    length = runs.lengths(last_run)
    queue.push(
        runs.tuples(
            _UP, concat_ranges(runs.buckets[last_run] - length + 1, length), last_run, 0
        )
    )
    ascending_pass = _InductionPass(runs, queue, _UP, cap)
    l_type_rows = workspace.collect(
        rows.compress(runs.falls.take(rows[:, _KEY]), axis=0) for rows in ascending_pass
    )
    for rows in _InductionPass(
        runs,
        ExternalPriorityQueue(workspace, _reverse_sort_direction(l_type_rows)),
        _DOWN,
        cap,
    ):
        repeats = runs.repeats_of.take(-rows[:, _KEY])
        yield runs.starts[1:].take(rows[:, _RUN]) - repeats, rows[:, _COMMON]


class _RunLengthText:
    """A run-length encoded text.

    ``starts`` and ``buckets`` hold the position and bucket of each run's first suffix, and
    ``valleys`` lists the runs that start with an LMS suffix. ``symbol_of``, ``repeats_of`` and
    ``falls`` hold each bucket's symbol, repeat count and L-type flag.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, workspace: Workspace):
        self.workspace = workspace
        self.dtype = np.int32 if len(text) < 1 << 30 else np.int64
        self.starts = workspace.collect(
            chunk.astype(self.dtype) for chunk in self._starts(text)
        )
        self.count = len(self.starts) - 1
        bucket_offsets = workspace.zeros(n_symbols + 1, self.dtype)
        for block in workspace.slices(self.count):
            np.maximum.at(
                bucket_offsets[1:],
                text.take(self.starts[block]),
                2 * self.lengths(block),
            )
        for block in workspace.slices(n_symbols):
            bucket_offsets[1:][block] = (
                bucket_offsets[block.start] + bucket_offsets[1:][block].cumsum()
            )
        self._describe_buckets(bucket_offsets)
        self._assign_buckets(text, bucket_offsets)
        run_id_blocks = (self._numbers(block) for block in workspace.slices(self.count))
        self.valleys = workspace.collect(
            run_ids[self._is_valley(run_ids)] for run_ids in run_id_blocks
        )

    def lengths(self, run_ids: np.ndarray | slice) -> np.ndarray:
        return self.starts[1:][run_ids] - self.starts[run_ids]

    def tuples(
        self, sign: int, keys: np.ndarray, run_ids: np.ndarray, lcp: np.ndarray | int
    ) -> np.ndarray:
        rows = np.empty((len(keys), 4), self.dtype)
        rows[:, _KEY], rows[:, _RUN], rows[:, _COMMON] = keys, run_ids, lcp
        left_keys = sign * self.buckets.take(run_ids - 1, mode="clip")
        rows[:, _LEFT] = np.where(
            sign * self.buckets.take(run_ids) == keys, left_keys, keys
        )
        return rows

    def _is_valley(self, run_ids: np.ndarray) -> np.ndarray:
        prev_buckets, next_buckets = (
            self.buckets.take(run_ids + offset, mode="clip") for offset in (-1, 1)
        )
        return self.buckets.take(run_ids) < np.minimum(prev_buckets, next_buckets)

    def _numbers(self, block: slice) -> np.ndarray:
        return np.arange(block.start, block.stop, dtype=self.dtype)

    def _starts(self, text: np.ndarray) -> Iterator[np.ndarray]:
        yield np.array([0])
        for block in self.workspace.slices(len(text) - 1):
            yield np.flatnonzero(text[1:][block] != text[block]) + block.start + 1
        yield np.array([len(text)])

    def _describe_buckets(self, bucket_offsets: np.ndarray) -> None:
        """Build the per-bucket lookup tables.

        Each symbol has L-type buckets for 1, 2, 3... repeats, then S-type buckets for ...3, 2, 1.
        """
        n_buckets = int(bucket_offsets[-1])
        self.symbol_of = self.workspace.zeros(n_buckets, self.dtype)
        self.repeats_of = self.workspace.zeros(n_buckets, self.dtype)
        self.falls = self.workspace.zeros(n_buckets, bool)
        for block in self.workspace.slices(n_buckets):
            bucket = self._numbers(block)
            symbol = self.symbol_of[block] = (
                bucket_offsets.searchsorted(bucket, "right") - 1
            )
            offset_from_start = bucket - bucket_offsets[symbol]
            offset_from_end = bucket_offsets[symbol + 1] - bucket
            self.repeats_of[block] = np.minimum(offset_from_start + 1, offset_from_end)
            self.falls[block] = offset_from_start < offset_from_end

    def _assign_buckets(self, text: np.ndarray, bucket_offsets: np.ndarray) -> None:
        self.buckets = self.workspace.zeros(self.count, self.dtype)
        for block in self.workspace.slices(self.count):
            symbol = text.take(self.starts[block])
            length = self.lengths(block)
            is_s_type = symbol < text.take(self.starts[1:][block], mode="clip")
            bucket_start = bucket_offsets.take(symbol)
            bucket_end = bucket_offsets[1:].take(symbol)
            self.buckets[block] = np.where(
                is_s_type, bucket_end - length, bucket_start + length - 1
            )


class _InductionPass:
    """An induced-sorting pass that drains a queue in one direction and yields the tuples in order.

    The LCP of two suffixes in the same bucket is the length of their first run plus the LCP of the
    two suffixes that induced them (their inducers), which is the minimum LCP popped between those.
    """

    def __init__(
        self, runs: _RunLengthText, queue: ExternalPriorityQueue, sign: int, cap: int
    ):
        self._runs = runs
        self._queue = queue
        self._sign = sign
        self._cap = cap
        self._last_key = 0
        # Number of tuples popped so far. Their sequence numbers start at 1.
        self._n_left = 0
        self._last_with_common = np.zeros(cap + 1, runs.dtype)
        self._last_sender = runs.workspace.zeros(len(runs.symbol_of), runs.dtype)

    def __iter__(self) -> Iterator[np.ndarray]:
        batch_size = _MIN_BATCH_SIZE
        while len(pending := self._queue.peek(batch_size)):
            rows = self._advance(pending)
            seq_numbers = np.arange(
                self._n_left + 1, self._n_left + len(rows) + 1, dtype=rows.dtype
            )
            np.maximum.at(self._last_with_common, rows[:, _COMMON], seq_numbers)
            self._n_left += len(rows)
            batch_size = max(_MIN_BATCH_SIZE, 7 * batch_size // 8, 2 * len(rows))
            yield rows

    def _advance(self, pending: np.ndarray) -> np.ndarray:
        """Pop the rows that sort before every suffix they induce, and push the induced suffixes."""
        runs = self._runs
        (inducers,) = (pending[:, _LEFT] > pending[:, _KEY]).nonzero()
        if not len(inducers):
            return self._pop(len(pending))
        left_runs = pending[:, _RUN].astype(np.intp) - 1
        lengths = runs.lengths(left_runs[inducers]).astype(np.intp)
        min_keys = pending[:, _LEFT][inducers] - lengths + 1
        n_ready = pending[:, _KEY].searchsorted(runs.dtype(min_keys.min()), "right")
        max_inducers = lengths.cumsum().searchsorted(runs.workspace.block) + 1
        rows = self._pop(
            int(min([n_ready, *inducers[max_inducers : max_inducers + 1]]))
        )

        popped = slice(inducers.searchsorted(len(rows)))
        index_bits = len(rows).bit_length()
        packed = concat_ranges(min_keys[popped], lengths[popped]) << index_bits
        packed += inducers[popped].repeat(lengths[popped])
        packed.sort()
        keys = packed >> index_bits
        inducers = packed & ((1 << index_bits) - 1)
        buckets = self._sign * keys
        inducer_lcp = self._least_since_last_sender(rows[:, _COMMON], buckets, inducers)
        lcp = np.minimum(inducer_lcp + runs.repeats_of[buckets], self._cap)
        self._queue.push(runs.tuples(self._sign, keys, left_runs[inducers], lcp))
        return rows

    def _pop(self, count: int) -> np.ndarray:
        """Pop rows and set the LCP at bucket boundaries.

        Adjacent suffixes from different buckets share at most the shorter of their first runs.
        """
        rows = self._queue.pop(count)
        buckets = self._sign * np.concatenate([[self._last_key], rows[:, _KEY]])
        (bucket_starts,) = (buckets[1:] != buckets[:-1]).nonzero()
        visited_buckets = np.concatenate([buckets[bucket_starts], buckets[-1:]])
        symbols = self._runs.symbol_of[visited_buckets]
        repeats = self._runs.repeats_of[visited_buckets]
        boundary_lcp = np.minimum(repeats[:-1], repeats[1:]) * (
            symbols[:-1] == symbols[1:]
        )
        rows[:, _COMMON][bucket_starts] = np.minimum(boundary_lcp, self._cap)
        if not self._n_left:
            rows[0, _COMMON] = 0
        self._last_key = int(rows[-1, _KEY])
        return rows

    def _least_since_last_sender(
        self, lcp: np.ndarray, buckets: np.ndarray, inducers: np.ndarray
    ) -> np.ndarray:
        """For each inducer, return the minimum LCP since the previous inducer into that bucket."""
        lcp = np.concatenate([lcp, lcp[:1]]).astype(np.min_scalar_type(self._cap))
        min_lcp = np.empty(len(inducers), np.int64)
        min_lcp[1:] = np.minimum.reduceat(lcp, inducers + 1)[:-1]
        (boundaries,) = np.concatenate(
            [[True], buckets[1:] != buckets[:-1], [True]]
        ).nonzero()
        bucket_starts = boundaries[:-1]
        target_buckets = buckets[boundaries[:-1]]
        last_seq_by_lcp_bound = np.maximum.accumulate(self._last_with_common)
        earlier_batches_min = last_seq_by_lcp_bound.searchsorted(
            self._last_sender[target_buckets], "right"
        )
        current_batch_min = np.minimum.accumulate(lcp)[inducers[bucket_starts]]
        min_lcp[bucket_starts] = np.minimum(earlier_batches_min, current_batch_min)
        self._last_sender[target_buckets] = inducers[boundaries[1:] - 1] + (
            self._n_left + 1
        )
        return min_lcp


def _reverse_sort_direction(rows: np.ndarray) -> np.ndarray:
    """Convert sorted tuples for a pass in the opposite direction. Modifies ``rows`` in place."""
    rows[:, _KEY] *= -1
    rows[:, _LEFT] *= -1
    rows[:-1, _COMMON] = rows[1:, _COMMON]
    return rows[::-1]


def _rank_lms_substrings(runs: _RunLengthText) -> np.ndarray:
    """Rank each LMS substring (one LMS position to the next) by the number of smaller ones.

    Each pass sorts the substrings that still have unread runs by their current rank and their next
    few runs, packed into one key.
    """
    workspace = runs.workspace
    n_lms = len(runs.valleys)
    ranks = workspace.zeros(n_lms, runs.dtype)
    run_offset = 0
    bucket_bits = len(runs.symbol_of).bit_length()
    pending = workspace.collect(
        np.arange(b.start, b.stop) for b in workspace.slices(n_lms)
    )
    while len(pending):
        runs_per_key = (63 - (n_lms.bit_length() if run_offset else 0)) // bucket_bits
        if not runs_per_key:
            raise OverflowError("The text is too long for keys of 64 bits.")
        queue = ExternalPriorityQueue(workspace, np.zeros((0, 2), np.int64))
        next_pending = SpillableArray(workspace)
        for block in workspace.slices(len(pending)):
            lms_ids = pending[block]
            first_run = runs.valleys[lms_ids].astype(np.intp) + run_offset
            next_lms_run = runs.valleys.take(lms_ids + 1, mode="clip")
            last_run = np.where(lms_ids + 1 < n_lms, next_lms_run, runs.count)
            keys = ranks[lms_ids].astype(np.int64)
            for run_ids in first_run + np.arange(runs_per_key)[:, None]:
                in_bounds = (run_ids <= last_run) & (run_ids < runs.count)
                keys = (keys << bucket_bits) + (
                    runs.buckets.take(run_ids, mode="clip") + 1
                ) * in_bounds
            queue.push(np.column_stack([keys, lms_ids]).take(keys.argsort(), axis=0))
            next_pending.append(lms_ids[first_run + runs_per_key <= last_run])
        _refine_ranks(ranks, queue, runs_per_key * bucket_bits, workspace.block)
        pending = next_pending.finish()
        run_offset = run_offset + runs_per_key
    return ranks


def _refine_ranks(
    ranks: np.ndarray, queue: ExternalPriorityQueue, rank_shift: int, block_size: int
) -> None:
    """Add to each rank the number of ``(key, lms_id)`` rows with the same rank and a lower key."""
    n_seen = 0
    last_key = -1
    rank_starts = [0]
    key_starts = [0]
    while len(rows := queue.pop(block_size)):
        keys = np.concatenate([[last_key], rows[:, 0]])
        changed_bits = keys[1:] ^ keys[:-1]
        positions = np.arange(n_seen, n_seen + len(rows))
        rank_starts = np.maximum.accumulate(
            np.where(changed_bits >> rank_shift, positions, rank_starts[-1])
        )
        key_starts = np.maximum.accumulate(
            np.where(changed_bits, positions, key_starts[-1])
        )
        ranks[rows[:, 1]] = (keys[1:] >> rank_shift) + key_starts - rank_starts
        n_seen, last_key = n_seen + len(rows), keys[-1]


def _sort_lms_suffixes_descending(
    text: np.ndarray, runs: _RunLengthText, cap: int
) -> Iterator[np.ndarray]:
    """Yield the LMS suffix tuples in descending order by recursing on the LMS substring ranks."""
    yield np.zeros((0, 4), runs.dtype)
    if not len(runs.valleys):
        return
    reduced_text = _rank_lms_substrings(runs)
    if len(reduced_text) > _BASE_CASE_BLOCKS * runs.workspace.block:
        sorted_batches = iter_suffixes_descending(
            reduced_text, len(reduced_text), cap, runs.workspace
        )
    else:
        suffix_array, lcp_array = _sort_by_prefix_doubling(reduced_text)
        sorted_batches = (
            (suffix_array[block], lcp_array[block])
            for block in runs.workspace.slices(len(reduced_text))
        )
    prev_position = len(text)
    for lms_ids, reduced_lcp in sorted_batches:
        run_ids = runs.valleys.take(lms_ids).astype(np.intp)
        positions = runs.starts[run_ids].astype(np.intp)
        known_lcp = (
            runs.starts.take(runs.valleys.take(lms_ids + reduced_lcp)) - positions
        )
        lcp = _extend_lcp(
            text, positions, np.append(prev_position, positions[:-1]), known_lcp, cap
        )
        prev_position = positions[-1]
        yield runs.tuples(_DOWN, -runs.buckets[run_ids], run_ids, lcp)


def _sort_by_prefix_doubling(reduced_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the descending suffix array and the LCP array of a short reduced text.

    Each round derives the ranks of prefixes twice as long as those of the previous round. The last
    symbol is unique, so no tie reaches the end of the text.
    """
    ranks_by_level = [reduced_text]
    tied = np.arange(len(reduced_text))
    while len(
        tied := tied[
            np.bincount(ranks_by_level[-1][tied])[ranks_by_level[-1][tied]] > 1
        ]
    ):
        ranks = ranks_by_level[-1]
        prefix_length = 1 << len(ranks_by_level) - 1
        pairs = (
            ranks[tied].astype(np.int64) * len(reduced_text)
            + ranks[tied + prefix_length]
        )
        pair_order = pairs.argsort()
        tied = tied[pair_order]
        pairs = pairs[pair_order]
        new_ranks = ranks.copy()
        new_ranks[tied] += pairs.searchsorted(pairs) - ranks[tied].searchsorted(
            ranks[tied]
        )
        ranks_by_level.append(new_ranks)
    suffix_array = ranks_by_level.pop().argsort()[::-1]
    lcp = np.zeros(len(reduced_text), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (
            ranks[suffix_array[1:] + lcp[1:]] == ranks[suffix_array[:-1] + lcp[1:]]
        ) << level
    return suffix_array, lcp


def _extend_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray,
    cap: int,
) -> np.ndarray:
    """Extend ``known_lcp``, which covers whole LMS substrings, into the first one that differs."""
    max_lcp = np.minimum(len(text) - np.maximum(left, right), cap)
    lcp = np.minimum(known_lcp, max_lcp)
    (active,) = (lcp < max_lcp).nonzero()
    while len(active):
        offsets = lcp[active]
        is_match = text[left[active] + offsets] == text[right[active] + offsets]
        lcp[active] = offsets + is_match
        active = active.compress(is_match & (offsets + 1 < max_lcp[active]))
    return lcp
