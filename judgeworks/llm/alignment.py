"""Verify near duplicates by aligning their shingle sequences.

The *similarity* of two sequences is ``m / (len(a) + len(b) - m)``, where ``m`` is the length of
their longest common subsequence (LCS). It equals the Jaccard similarity of the shingles when their
order is preserved, and is lower when passages have been reordered.
"""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_STRIP = 1024
_MAX_MATRIX_CELLS = 1 << 22


class AlignmentCandidate(NamedTuple):
    """A text to compare, with its known component label, shingles and labelled shingles."""

    label: Hashable
    shingles: np.ndarray
    labelled: np.ndarray


def min_required_matches(
    total_length: np.ndarray | int, threshold: float
) -> np.ndarray:
    """Return the minimum matches for two sequences of this total length to reach ``threshold``."""
    return np.ceil(total_length * threshold / (1 + threshold) - 1e-7).astype(np.int64)


def has_alignment(left: Sequence[int], right: Sequence[int], min_matches: int) -> bool:
    """Return whether the sequences have an alignment with at least ``min_matches`` matches.

    Such an alignment skips a bounded number of elements on each side, so this uses a banded,
    bit-parallel LCS. Rows are processed in strips, with each row of the band packed into an integer.
    """
    shared = set(left).intersection(right)
    left, right = ([item for item in side if item in shared] for side in (left, right))
    left_slack = len(left) - min_matches
    right_slack = len(right) - min_matches
    if min(left_slack, right_slack) < 0 or left == right:
        return min(left_slack, right_slack) >= 0
    # ``delta_bits`` has a bit set for each column at which the LCS length increases.
    prefix_matches, delta_bits, band_start = 0, 0, 0
    for strip_start in range(0, len(left), _STRIP):
        strip = left[strip_start : strip_start + _STRIP]
        shift = max(strip_start - left_slack, 0) - band_start
        prefix_matches += (delta_bits & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = right[band_start : strip_start + len(strip) + right_slack]
        match_masks = dict.fromkeys(strip, 0)
        for column, item in enumerate(band):
            if item in match_masks:
                match_masks[item] |= 1 << column
        band_mask = (1 << len(band)) - 1
        zero_delta_bits = band_mask & ~(delta_bits >> shift)
        for item in strip:
            match_bits = zero_delta_bits & match_masks[item]
            zero_delta_bits = (
                (zero_delta_bits + match_bits) | (zero_delta_bits - match_bits)
            ) & band_mask
        delta_bits = band_mask & ~zero_delta_bits
    return prefix_matches + delta_bits.bit_count() >= min_matches


def find_spanning_edges(
    candidates: Sequence[AlignmentCandidate], threshold: float
) -> Iterator[tuple]:
    """Yield label pairs that form a spanning forest connecting all similar candidates.

    A pair is aligned only if it is not yet connected and shares enough shingles.
    """
    label_ids: dict[Hashable, int] = {}
    components = np.array(
        [
            label_ids.setdefault(candidate.label, len(label_ids))
            for candidate in candidates
        ]
    )
    if len(label_ids) == 1:
        return
    lengths = np.array([len(candidate.shingles) for candidate in candidates])
    min_matches = min_required_matches(lengths[:, None] + lengths, threshold)
    has_enough_overlap = np.triu(
        _count_shared_shingles(candidates, lengths) >= min_matches, 1
    )
    for a in np.flatnonzero(has_enough_overlap.any(axis=1)):
        for b in np.flatnonzero(has_enough_overlap[a] & (components != components[a])):
            if components[a] == components[b]:
                continue
            left = candidates[a].shingles.tolist()
            right = candidates[b].shingles.tolist()
            if has_alignment(left, right, int(min_matches[a, b])):
                components[components == components[b]] = components[a]
                yield candidates[a].label, candidates[b].label


def _count_shared_shingles(
    candidates: Sequence[AlignmentCandidate], lengths: np.ndarray
) -> np.ndarray:
    """Count the labelled shingles shared by each pair, an upper bound on its alignment matches."""
    shingle_ids, _ = pd.factorize(
        np.concatenate([candidate.labelled for candidate in candidates])
    )
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    rows = np.arange(len(candidates)).repeat(lengths)[shared_mask]
    columns = is_shared.cumsum()[shingle_ids[shared_mask]] - 1
    n_columns = int(is_shared.sum())
    block_width = _MAX_MATRIX_CELLS // len(candidates)
    overlaps = np.zeros((len(candidates), len(candidates)))
    for block_start in range(0, n_columns, block_width):
        in_block = (columns >= block_start) & (columns < block_start + block_width)
        incidence = np.zeros(
            (len(candidates), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
