"""Minimizer anchors: a key for every window of a text, such that identical windows share a key.

A window's anchor is the minimum hash of its n-grams. Adjacent windows usually share an anchor, so
a text splits into a small number of *segments* of windows, which can be partitioned by anchor.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from judgeworks.llm.texts import Texts, concat_ranges, mix_hash64

_HASH_TABLE_SIZE = 1 << 20
_MAX_FREQUENT_NGRAMS = _HASH_TABLE_SIZE // 8
_MAX_WINDOWS = 1024


class Segments(NamedTuple):
    """The text index, first window offset, window count and anchor of each segment.

    ``recurring`` flags segments whose anchor occurs more than once. Only those can contain
    duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurring: np.ndarray


@dataclass(frozen=True)
class Anchoring:
    """Selects anchors for windows of ``length`` bytes, deprioritising ``frequent`` n-grams.

    This avoids skew: a phrase found in a third of all documents does not anchor the many different
    windows around it. The flags affect only load balancing, never which matches are found.
    """

    length: int
    frequent: np.ndarray

    @classmethod
    def from_sample(cls, sample: Texts, length: int, min_count: int = 4) -> "Anchoring":
        """Flag the sample's most frequent n-grams that occur at least ``min_count`` times."""
        hashes = np.sort(_hash_ngrams(sample.data, _ngram_length(length)))
        shifted = hashes[min_count - 1 :]
        common, counts = np.unique(
            shifted[shifted == hashes[: len(shifted)]], return_counts=True
        )
        frequent = np.zeros(_HASH_TABLE_SIZE, bool)
        frequent[
            _hash_table_index(
                common[np.argsort(counts, kind="stable")[-_MAX_FREQUENT_NGRAMS:]]
            )
        ] = True
        return cls(length, frequent)

    def segments(self, texts: Texts) -> Segments:
        """Assign every window of every text to exactly one segment."""
        ngram_length = _ngram_length(self.length)
        ngrams_per_window = self.length - ngram_length + 1
        hashes = _hash_ngrams(texts.data, ngram_length)
        is_frequent = self.frequent.take(_hash_table_index(hashes))
        hashes >>= np.uint64(1)
        hashes[is_frequent] |= np.uint64(1 << 63)
        anchors = _sliding_minimum(hashes, ngrams_per_window)

        window_start_limits = np.maximum(
            texts.offsets[1:] - self.length + 1, texts.offsets[:-1]
        )
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.sort(
            np.concatenate([anchor_changes, texts.offsets, window_start_limits])
        )
        n_chunks = -(-np.diff(boundaries) // _MAX_WINDOWS)
        starts = boundaries[:-1].repeat(n_chunks) + _MAX_WINDOWS * concat_ranges(
            0 * n_chunks, n_chunks
        )
        ends = np.append(starts, boundaries[-1])[1:]
        text_ids = texts.offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < window_start_limits[text_ids]
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]

        ending_in_anchor = np.flatnonzero(hashes[ngrams_per_window - 1 :] == anchors)
        recurring = ending_in_anchor.searchsorted(ends) > ending_in_anchor.searchsorted(
            starts, "right"
        )
        segment_anchors = anchors[starts].view(np.int64)
        return Segments(
            text_ids,
            starts - texts.offsets[text_ids],
            ends - starts,
            segment_anchors,
            recurring,
        )


def _ngram_length(window_length: int) -> int:
    """Return the largest power of two that fits in a third of the window, and at least 1."""
    return 1 << max(window_length // 3, 1).bit_length() - 1


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    if len(data) < length:
        return np.zeros(0, np.uint64)
    width = min(length, 8)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        suffix_hashes = hashes[width:]
        hashes = mix_hash64(mix_hash64(hashes[:-width]))
        hashes += suffix_hashes
        width *= 2
    return mix_hash64(hashes)


def _hash_table_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_HASH_TABLE_SIZE - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
